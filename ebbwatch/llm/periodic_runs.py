"""Detect and collapse consecutively repeated word sequences in text.

A *run* is a maximal periodic sequence of words. A run of three or more periods contains a full
dyadic block, sized to the largest power of two not exceeding the period, that recurs one period
later. Each block is therefore looked up in the window that follows it, using range successor
queries over the suffix array (Kociumaka, Radoszewski, Rytter and Walen, 2015). Its occurrences
there form an arithmetic progression, which yields a few candidate periods, and each candidate is
extended in both directions. The number of queries is linear, regardless of run length.

Documents are processed in batches within their input partitions, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.pieces import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
    expand_run_indices,
)
from ebbwatch.llm.suffix_index import SuffixIndex
from ebbwatch.llm.tasks import make_arrow_udf, iter_slices

MIN_WORDS = 24
MIN_REPEATS = 3
# Maximum bytes of text indexed at once, unless a single document is larger.
INDEX_BYTES = 512 << 10

_RESULT_SCHEMA = (
    "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
)


def collapse_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    keep_spacing: bool = False,
) -> DataFrame:
    """Add the ``runs`` in ``text``, and a ``collapsed`` text keeping only each run's first period.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start``, a ``length``
    and its smallest ``period``, all in words, and must span at least ``min_words`` words and
    ``min_repeats`` periods. Runs may overlap or nest, and are sorted by start and then period. A
    word is dropped if it lies in any run after that run's first period, and the remaining words are
    joined by single spaces. With ``keep_spacing``, only the whitespace before a dropped word is
    removed, so line breaks and indentation are preserved and a text without runs is unchanged.

    All rows are preserved, including duplicates, and empty input produces an empty table. A null
    text is treated as empty. Texts of any length are searched in full, using about 200 bytes of
    memory per word. Other columns pass through, null or not, unless an added column has the same
    name.
    """
    if min_repeats < MIN_REPEATS or min_words < min_repeats:
        raise ValueError(
            f"a run needs at least {MIN_REPEATS} repeats, and as many words"
        )

    def periodic_runs(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in iter_slices(texts, INDEX_BYTES))
        results = [
            _collapse_batch(batch, min_words, min_repeats, keep_spacing)
            for batch in batches
        ]
        return pa.concat_arrays(results)

    result_col = make_arrow_udf(docs.sparkSession, periodic_runs, _RESULT_SCHEMA)(
        "text"
    )
    return docs.withColumns({name: result_col[name] for name in ("runs", "collapsed")})


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_batch(
    texts: pa.Array, min_words: int, min_repeats: int, keep_spacing: bool = False
) -> pa.StructArray:
    words, offsets = split_words(texts)
    # Unique sentinels before and after each text stop matches from crossing text boundaries.
    sentinel_pos = offsets + np.arange(len(offsets))
    word_text_ids, _ = expand_run_indices(np.diff(offsets))
    symbols = np.insert(
        word_text_ids << 32 | words.indices.to_numpy(), offsets, -1 - sentinel_pos
    )
    start, end, period = find_runs(symbols, min_words, min_repeats)

    run_text_ids = np.searchsorted(sentinel_pos, start) - 1
    fields = {
        "start": start - sentinel_pos[run_text_ids] - 1,
        "length": end - start,
        "period": period,
    }
    runs = pa.StructArray.from_arrays(fields.values(), fields)

    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, start + period - run_text_ids - 1, 1)
    np.add.at(coverage_deltas, end - run_text_ids - 1, -1)
    keep_mask = np.cumsum(coverage_deltas)[:-1] == 0
    columns = {
        "runs": pa.ListArray.from_arrays(np.searchsorted(start, sentinel_pos), runs),
        "collapsed": (
            _remove_dropped_words(texts, keep_mask)
            if keep_spacing
            else _join_kept_words(words, offsets, keep_mask)
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


def _join_kept_words(
    words: pa.DictionaryArray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    kept_words = words.filter(keep_mask).dictionary_decode()
    words_per_text = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], kept_words
    )
    return pc.binary_join(words_per_text, pa.scalar(" ", kept_words.type))


def _remove_dropped_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the dropped words and their preceding whitespace from the texts.

    A text's trailing whitespace is attached to the first word of a later text, which is always kept.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.r_[is_space, True]
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    byte_mask = np.repeat(
        np.r_[keep_mask, True], np.diff(np.r_[0, word_ends, len(data)])
    )
    return from_byte_buffer(
        data[byte_mask], lengths_to_offsets(byte_mask)[offsets]
    ).view(pa.string())


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return run starts, ends and smallest periods as three rows, sorted by start and period.

    The first and last elements of ``symbols`` must be unique sentinels.
    """
    index = SuffixIndex(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]
    for blocks, period in _iter_candidate_periods(
        index, (min_length // 3).bit_length() - 1
    ):
        start = blocks - index.agree_before(blocks, blocks + period)
        end = blocks + period + index.agree_after(blocks, blocks + period)
        is_run = end - start >= np.maximum(min_length, min_repeats * period)
        run_batches.append(np.stack([start, end, period])[:, is_run])

    # Deduplicate: a run may also be found at multiples of its period, always with the same bounds.
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_candidate_periods(
    index: SuffixIndex, first_level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks and their recurrence distances, including a block and period for every run."""
    for level in range(first_level, len(index.ranks)):
        block_size = 1 << level
        blocks = np.arange(0, len(index.suffixes), block_size)
        ranges = index.rows_of_blocks(level, blocks)
        is_repeated = ranges[1] - ranges[0] > 1
        blocks = blocks[is_repeated]
        ranges = ranges[:, is_repeated]
        if level == first_level:
            # A period shorter than the smallest blocks is the distance to their next occurrence.
            distance = index.next_occurrence(ranges, blocks + 1) - blocks
            yield blocks[distance < block_size], distance[distance < block_size]

        first_match = index.next_occurrence(ranges, blocks + block_size)
        in_window = first_match - blocks < 2 * block_size
        blocks = blocks[in_window]
        ranges = ranges[:, in_window]
        first_match = first_match[in_window]
        yield blocks, first_match - blocks

        step = index.next_occurrence(ranges, first_match + 1) - first_match
        in_window = first_match + step - blocks < 2 * block_size
        yield from _iter_progression_periods(
            index,
            block_size,
            blocks[in_window],
            first_match[in_window],
            step[in_window],
        )


def _iter_progression_periods(
    index: SuffixIndex,
    block_size: int,
    blocks: np.ndarray,
    first_match: np.ndarray,
    step: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the two candidate periods for a block that recurs every ``step`` from ``first_match``.

    The block and those occurrences lie in segments of period ``step``. A longer period must align
    either the starts or the ends of the two segments.
    """

    def find_segment_bounds(pos: np.ndarray) -> np.ndarray:
        return pos + np.stack(
            [-index.agree_before(pos, pos + step), index.agree_after(pos, pos + step)]
        )

    for period in find_segment_bounds(first_match) - find_segment_bounds(blocks):
        in_range = (period >= block_size) & (period < 2 * block_size)
        yield blocks[in_range], period[in_range]
