"""Build the Burrows-Wheeler transform (BWT) and LCP array of many short strings, column by column.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). There is one row per suffix of
each string, in sorted order. A row stores the symbol preceding its suffix and the length of the
longest common prefix (LCP) with the previous row. Each round extends the latest suffix of every
string by one symbol. The LF mapping avoids any suffix comparisons: the k-th occurrence of a symbol
in the BWT corresponds to the k-th suffix that starts with it. Between rounds, rows are spilled to a
file that the next round reads once, sequentially.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

# Precedes the first symbol of each string. All input symbols must be larger.
SENTINEL = 0
_ROW_MASK = (1 << 32) - 1


class CollectionBwt(NamedTuple):
    """The BWT symbols, the LCP array and the row index of each string's empty suffix."""

    symbols: np.ndarray
    common: np.ndarray
    empty_rows: np.ndarray


class RoundSpillStore:
    """Spills rows to a file between rounds. The file is deleted once it has been read."""

    def __init__(self, files: fs.FileSystem, folder: str):
        self._files, self._path = files, f"{folder}/rows"

    def write(self, symbols: np.ndarray, lcp: np.ndarray) -> None:
        """Write a round's symbols and LCP array to the spill file."""
        with self._files.open_output_stream(self._path) as stream:
            stream.write(symbols)
            stream.write(lcp)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Read and delete the spill file, returning its symbols and LCP array."""
        with self._files.open_input_file(self._path) as stream:
            content = stream.read_buffer()
        self._files.delete_file(self._path)
        symbols = np.frombuffer(content, np.uint32, len(content) // 6)
        return symbols, np.frombuffer(content, np.uint16, offset=symbols.nbytes)


@contextmanager
def round_files(parent: str) -> Iterator[RoundSpillStore]:
    """Yield a spill store in a temporary directory under the absolute path ``parent``.

    The directory is unique, so task attempts never share files.
    """
    uri = quote(parent, safe=":/@").replace("s3a://", "s3://", 1)
    filesystem, spill_dir = fs.FileSystem.from_uri(f"{uri}/{uuid.uuid4().hex}")
    filesystem.create_dir(spill_dir)
    try:
        yield RoundSpillStore(filesystem, spill_dir)
    finally:
        filesystem.delete_dir(spill_dir)


def build_bwt(
    codes: np.ndarray, offsets: np.ndarray, store: RoundSpillStore
) -> CollectionBwt:
    """Build the BWT and LCP array of the strings in ``codes``, delimited by ``offsets``.

    Codes must be positive and each string shorter than 65,536 symbols. A string is inserted in the
    round of its last column, which keeps the early spill files small. Equal suffixes sort in
    insertion order: longer strings first, then input order.
    """
    lengths = np.diff(offsets)
    insertion_order = np.argsort(-lengths, kind="stable")
    active_counts = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
    starts = offsets[insertion_order]

    string_ids = rows = np.zeros(0, np.int64)
    store.write(np.zeros(0, np.uint32), np.zeros(0, np.uint16))
    for column, num_active in reversed(list(enumerate(active_counts.tolist()))):
        symbols, lcp = store.take()
        ranks, prev_lcp, next_lcp = _extend_suffixes(symbols, lcp, rows)
        extended_rows = ranks + num_active
        new_ids = np.arange(len(string_ids), num_active)
        rows = np.r_[extended_rows, new_ids]
        string_ids = np.r_[string_ids, new_ids]

        is_existing = np.ones(len(symbols) + num_active + 1, bool)
        is_existing[rows] = is_existing[-1] = False
        symbols = _scatter_by_mask(symbols, is_existing)
        lcp = _scatter_by_mask(lcp, is_existing)
        symbols[rows] = codes[starts[string_ids] + column - 1] if column else SENTINEL
        lcp[extended_rows], lcp[extended_rows + 1] = prev_lcp, next_lcp
        store.write(symbols[:-1], lcp[:-1])

        descending_order = np.argsort(-rows)
        rows = rows[descending_order]
        string_ids = string_ids[descending_order]
    return CollectionBwt(*store.take(), np.argsort(insertion_order))


def _scatter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    scattered = np.zeros(len(mask), values.dtype)
    scattered[mask] = values
    return scattered


def _extend_suffixes(
    symbols: np.ndarray, lcp: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend each row's symbol to its suffix; return the new rank and the previous and next LCP.

    The new neighbours come from the nearest rows with the same symbol, and each LCP is one more
    than the minimum over the rows in between. ``rows`` must be in descending order so that
    ``reduceat`` does not scan the gaps between consecutive ranges.
    """
    keys = np.left_shift(symbols, 32, dtype=np.int64)
    keys |= np.arange(len(symbols))
    row_keys = keys[rows, None]
    keys.sort()
    ranks = np.searchsorted(keys, row_keys)
    neighbours = keys.take(ranks + (-1, 0, 1), mode="clip")
    neighbours = (
        np.where(neighbours >> 32 == row_keys >> 32, neighbours, row_keys) & _ROW_MASK
    )
    min_lcp = np.minimum.reduceat(np.pad(lcp, (0, 1)), neighbours.ravel() + 1).reshape(
        -1, 3
    )
    prev_lcp = np.where(neighbours[:, 0] < rows, min_lcp[:, 0] + 1, 0)
    next_lcp = np.where(neighbours[:, 2] > rows, min_lcp[:, 1] + 1, 0)
    return ranks.ravel(), prev_lcp, next_lcp


def compute_suffix_ranks(bwt: CollectionBwt, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by traversing each string backwards with the LF mapping."""
    lf_mapping = np.empty(len(bwt.symbols), np.int64)
    lf_mapping[np.argsort(bwt.symbols, kind="stable")] = np.arange(len(lf_mapping))
    ranks = np.empty(offsets[-1], np.int64)
    rows = bwt.empty_rows
    positions = offsets[1:]
    starts = offsets[:-1]
    while (active := positions > starts).any():
        rows = lf_mapping[rows[active]]
        positions = positions[active] - 1
        starts = starts[active]
        ranks[positions] = rows
    return ranks
