"""Exact substring deduplication: remove every substring that also occurs elsewhere in the corpus.

1. Each text is split into :mod:`passages <.anchors>`. A passage with a globally unique anchor has
   no duplicates, so anchors are shuffled first, and content only for the remaining passages.
2. Passages are grouped by anchor. Oversized groups are split again with longer anchors, and
   identical passages are counted rather than collected, so every group fits in a task.
3. Each task builds the :mod:`BWT <.collection_bwt>` of its passages, column by column. The longest
   common prefix (LCP) array identifies equal windows. A passage with duplicates is inserted twice.
4. Repeated windows are joined back to every occurrence of their passage and merged per text.

A BWT symbol is eight bytes, aligned to the anchor. Equal windows have equal anchor offsets and so
share an alignment; this takes an eighth as many rounds, each an eighth as long.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.anchors import WORD_BYTES, split_passages, sliding_uint64_view
from ebbwatch.llm.collection_bwt import (
    RoundSpillStore,
    build_bwt,
    round_files,
    compute_suffix_ranks,
)
from ebbwatch.llm.pieces import (
    gather_slices,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    expand_run_indices,
)
from ebbwatch.llm.spans import let, record
from ebbwatch.llm.tasks import (
    slice_batches,
    map_batches,
    map_tiles,
    materialize_and_clean_shuffles,
)
from ebbwatch.runtime import (
    broadcast_if_small,
    new_scratch_folder,
    ensure_min_partitions,
)
from ebbwatch.sources.folders import qualify_path

MIN_BYTES = 200
MIN_BYTES_RANGE = range(3 * WORD_BYTES, 1025)
MAX_GROUP_PASSAGES = 4096
NUM_SALT_BUCKETS = 64

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_ROW_KEY_COLUMNS = ("row_key", "row_check")
# ``further`` is the number of extra bytes covered by consecutive repeats of a passage ("ababab").
_PASSAGE_SCHEMA = (
    "row_key bigint, row_check bigint, start bigint, further bigint, anchor bigint, offset int, "
    "content binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_size: int = MAX_GROUP_PASSAGES,
) -> DataFrame:
    """Add ``spans``, the maximal repeated byte ranges of ``text``, and ``kept``, the other bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in any text, overlapping or not. All occurrences are removed, so ``kept`` may contain
    partial characters; use :func:`remove_byte_spans` for valid text. ``max_group_size`` bounds task
    memory and does not affect the result.

    No rows are dropped. Null text is treated as empty, and texts of any length are searched in
    full. Identical rows count as duplicates of each other. ``doc_id`` only distributes duplicates
    across tasks and may be null or non-unique. Other columns are preserved unless they share a name
    with an added column. Empty input returns an empty DataFrame.
    """
    if min_bytes not in MIN_BYTES_RANGE:
        raise ValueError(f"min_bytes must be in {MIN_BYTES_RANGE}, not {min_bytes}")
    content = F.coalesce(docs["text"], F.lit("")).cast("binary")
    keys = [
        F.xxhash64(F.lit(name), docs["doc_id"], content) for name in _ROW_KEY_COLUMNS
    ]
    texts = docs.select(*keys, content).toDF(*_ROW_KEY_COLUMNS, "content")
    texts = ensure_min_partitions(texts.where(F.octet_length("content") >= min_bytes))

    passages = _group_passages_by_anchor(texts, min_bytes, max_group_size)
    spans_df = materialize_and_clean_shuffles(
        _merged(_find_repeated_spans(passages, min_bytes))
    )

    join_condition = [
        key == spans_df[name] for key, name in zip(keys, _ROW_KEY_COLUMNS, strict=True)
    ]
    spans = F.coalesce(spans_df["spans"], F.array().cast(SPANS_TYPE))
    other_columns = [docs[f"`{name}`"] for name in docs.drop("spans", "kept").columns]
    joined = docs.join(spans_df, join_condition, "left").select(
        *other_columns, spans.alias("spans")
    )
    return joined.withColumn("kept", _remove_spans(content, F.col("spans")))


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps a byte span. Null text returns null."""

    def remove_characters(content: Column) -> Column:
        def char_boundary(offset: Column, step: int) -> Column:
            def is_continuation_byte(pos: Column) -> Column:
                return F.substring(content, pos + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )

            # A UTF-8 character has at most three continuation bytes.
            positions = [offset + step * distance for distance in range(4)]
            return F.coalesce(
                *(F.when(~is_continuation_byte(pos), pos) for pos in positions), offset
            )

        def expand_span(span: Column) -> Column:
            return record(
                start=char_boundary(span.start, -1), end=char_boundary(span.end, 1)
            )

        return _remove_spans(content, F.transform(spans, expand_span)).cast("string")

    return F.when(text.isNotNull(), let(text.cast("binary"), remove_characters))


def _group_passages_by_anchor(
    texts: DataFrame, window: int, max_group_size: int
) -> DataFrame:
    """Return candidate passages, with at most ``max_group_size`` distinct passages per anchor.

    Splitting always terminates: once ``choices`` reaches 1, the anchor is the whole window.
    """
    choices = window - window // 3 + 1
    candidates = texts.join(
        materialize_and_clean_shuffles(_find_shared_anchors(texts, window, choices)),
        "row_key",
    )
    pending = candidates.withColumns(dict.fromkeys(["start", "further"], F.lit(0)))
    completed = []
    while True:
        passages = map_batches(
            pending, partial(_split_passage_batches, window, choices), _PASSAGE_SCHEMA
        )
        digest = F.substring(F.unhex(F.sha2("content", 256)), 1, 16)
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(NUM_SALT_BUCKETS))
        passages = materialize_and_clean_shuffles(
            passages.withColumns({"digest": digest, "lane": salt})
        )
        sizes = passages.groupBy("anchor").agg(
            F.count_distinct(F.hash("digest")).alias("size")
        )
        hot_anchors = materialize_and_clean_shuffles(
            sizes.where(F.col("size") > max_group_size).select("anchor")
        )
        if choices == 1 or not (count := hot_anchors.count()):
            return reduce(DataFrame.unionByName, completed, passages)
        hot_anchors = broadcast_if_small(hot_anchors, count)
        completed.append(passages.join(hot_anchors, "anchor", "left_anti"))
        pending = passages.join(hot_anchors, "anchor", "left_semi")
        choices = max(choices // 4, 1)


def _find_shared_anchors(texts: DataFrame, window: int, choices: int) -> DataFrame:
    """Collect each text's anchors that occur more than once in the corpus into ``shared``.

    An anchor repeated within a batch is already known to be shared. Its later occurrences are
    partitioned by text as well as by anchor, so that frequent anchors do not cause skew.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            for passages in split_passages(
                *to_byte_buffer(batch["content"]), window, choices
            ):
                _, first_indices, counts = np.unique(
                    passages.anchor, return_index=True, return_counts=True
                )
                occurrences = np.zeros(len(passages.anchor), np.int32)
                occurrences[first_indices] = counts
                columns = [
                    batch["row_key"].take(passages.text),
                    passages.anchor,
                    occurrences,
                ]
                yield pa.record_batch(columns, ["row_key", "anchor", "seen"])

    anchors = map_batches(
        texts, extract_anchors, "row_key bigint, anchor bigint, seen int"
    )
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("seen") == 0, F.col("row_key"))
    )
    shared = anchors.withColumn("seen", F.sum("seen").over(anchor_window)).where(
        F.col("seen") != 1
    )
    return shared.groupBy("row_key").agg(F.collect_set("anchor").alias("shared"))


def _split_passage_batches(
    window: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts or earlier passages into passages, filtering on ``shared`` anchors if present."""
    for batch in slice_batches(batches, "content"):
        data, offsets = to_byte_buffer(batch["content"])
        for passages in split_passages(data, offsets, window, choices):
            if "shared" in batch.schema.names:
                is_shared = pc.is_in(passages.anchor, batch["shared"].flatten())
                passages = passages.where(is_shared.to_numpy(zero_copy_only=False))
            if not len(passages.text):
                continue
            content = from_byte_buffer(
                gather_slices(data, passages.first, passages.length),
                lengths_to_offsets(passages.length),
            )
            is_adjacent = (
                passages.first[1:]
                == (passages.first + passages.length - window + 1)[:-1]
            )
            is_repeat = is_adjacent & pc.equal(content[1:], content[:-1]).to_numpy(
                zero_copy_only=False
            )
            repeat_bytes = (
                passages.first[np.r_[~is_repeat, True]]
                - passages.first[np.r_[True, ~is_repeat]]
            )
            passages = passages.where(np.r_[True, ~is_repeat])
            content = content.filter(np.r_[True, ~is_repeat])
            source_rows = batch.select([*_ROW_KEY_COLUMNS, "start", "further"]).take(
                passages.text
            )
            yield pa.record_batch(
                {
                    **{name: source_rows[name] for name in _ROW_KEY_COLUMNS},
                    "start": source_rows["start"].to_numpy()
                    + passages.first
                    - offsets[passages.text],
                    "further": source_rows["further"].to_numpy() + repeat_bytes,
                    "anchor": passages.anchor,
                    "offset": passages.offset.astype(np.int32),
                    "content": content,
                }
            )


def _find_repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return the byte ranges covered by runs of repeated windows, for every passage occurrence.

    Occurrences are salted by ``lane`` to avoid hot keys when the results are joined back.
    """
    spark = passages.sparkSession
    distinct = passages.groupBy(
        F.col("anchor").alias("tile"), "digest", "offset", "content"
    ).agg(
        ((F.count("*") > 1) | (F.max("further") > 0)).alias("has_copy"),
        F.bit_or(F.expr("shiftleft(1L, lane)")).alias("lanes"),
    )
    search = partial(
        _search_groups, window, qualify_path(spark, new_scratch_folder(spark, "rounds"))
    )
    matches = map_tiles(
        distinct, search, "digest binary, lane int, low bigint, high bigint"
    )
    start = F.col("start")
    span = F.struct(start + F.col("low"), start + F.col("high") + F.col("further"))
    return passages.join(matches, ["digest", "lane"]).select(
        *_ROW_KEY_COLUMNS, span.alias("span")
    )


def _search_groups(
    window: int, folder: str, groups: pa.Table, _: list[slice]
) -> pa.RecordBatch:
    """Search whole passage groups together, emitting each repeated range per occupied salt bucket."""
    collection = groups.take(
        np.r_[: len(groups), np.flatnonzero(groups["has_copy"].to_numpy())]
    )
    data, offsets = to_byte_buffer(collection["content"].combine_chunks())
    with round_files(folder) as store:
        is_repeated = find_repeated_windows(
            data, offsets, collection["offset"].to_numpy(), window, store
        )
    run_boundaries = np.flatnonzero(
        np.diff(is_repeated[: offsets[len(groups)]], prepend=False)
    )
    starts = run_boundaries[::2]
    ends = run_boundaries[1::2] + window - 1
    passage_idx = np.searchsorted(offsets, starts, side="right") - 1
    salt_masks = (
        groups["lanes"].to_numpy()[passage_idx, None].astype("<i8").view(np.uint8)
    )
    run_idx, salts = np.nonzero(np.unpackbits(salt_masks, axis=1, bitorder="little"))
    return pa.record_batch(
        {
            "digest": groups["digest"].combine_chunks().take(passage_idx[run_idx]),
            "lane": salts.astype(np.int32),
            "low": (starts - offsets[passage_idx])[run_idx],
            "high": (ends - offsets[passage_idx])[run_idx],
        }
    )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    window: int,
    store: RoundSpillStore,
) -> np.ndarray:
    """Flag each byte position whose window equals another window with the same symbol alignment.

    A window consists of unaligned head bytes, full symbols and unaligned tail bytes. The full
    symbols place it in an LCP interval, within which only the head and tail bytes can differ.
    """
    lengths = np.diff(offsets)
    left_padding = -anchor_offsets % WORD_BYTES
    symbol_counts = -(-(left_padding + lengths) // WORD_BYTES)
    passage_idx, symbol_idx = expand_run_indices(symbol_counts)
    symbol_starts = (offsets[:-1] - left_padding)[passage_idx] + symbol_idx * WORD_BYTES
    words = sliding_uint64_view(np.pad(data, WORD_BYTES))
    codes = _dense_ids(words[symbol_starts + WORD_BYTES]) + 1

    bwt = build_bwt(codes, lengths_to_offsets(symbol_counts), store)
    ranks = compute_suffix_ranks(bwt, lengths_to_offsets(symbol_counts))

    is_repeated = np.zeros(len(data), bool)
    bytes_before = symbol_starts - offsets[passage_idx]
    bytes_after = offsets[passage_idx + 1] - symbol_starts
    for head in range(WORD_BYTES):
        full_symbols, tail = divmod(window - head, WORD_BYTES)
        in_bounds = np.flatnonzero(
            (bytes_before >= head) & (bytes_after >= window - head)
        )
        starts = symbol_starts[in_bounds] - head
        group_ids = np.cumsum(bwt.common < full_symbols)[ranks[in_bounds]]
        for num_bytes, positions in ((head, starts), (tail, starts + window - tail)):
            unaligned = words[positions + WORD_BYTES] & np.uint64(
                (1 << 8 * num_bytes) - 1
            )
            group_ids = _dense_ids(group_ids << 32 | _dense_ids(unaligned))
        is_repeated[starts] = np.bincount(group_ids)[group_ids] > 1
    return is_repeated


def _dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as consecutive integer ids starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one array per text.

    A merged range ends wherever the n-th smallest end precedes the next start, so starts and ends
    can be sorted independently.
    """
    grouped = spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_set("span").cast(SPANS_TYPE).alias("all")
    )
    ordered = grouped.withColumns(
        {"starts": F.sort_array("all.start"), "ends": F.sort_array("all.end")}
    )

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(F.get("starts", i) > F.get("ends", i - 1), F.lit(True))

    starts = F.filter("starts", lambda _, i: has_gap_before(i))
    ends = F.filter("ends", lambda _, i: has_gap_before(i + 1))
    return ordered.select(
        *_ROW_KEY_COLUMNS, F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``content`` that lie outside the spans."""

    def concat_gaps(data: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.octet_length(data))
        return F.array_join(F.zip_with(gap_starts, gap_ends, slice_gap), "").cast(
            "binary"
        )

    # Wrap the content in an array so that it is cast to binary once rather than once per gap.
    return F.transform(F.array(content), concat_gaps)[0]
