"""Utilities for Arrow arrays of text pieces (such as words) and their token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 64 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate short, possibly overlapping slices of ``data``, zero-padding past its end."""
    max_length = int(lengths.max(initial=1))
    low = int(starts.min(initial=len(data)))
    high = int(starts.max(initial=0)) + max_length
    windows = sliding_window_view(np.pad(data[low:high], (0, max_length)), max_length)[
        starts - low
    ]
    return windows[
        np.arange(max_length, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    ]


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each sequence of token ids as little-endian unsigned 32-bit integers."""
    return from_byte_buffer(ids.astype("<u4", copy=False), 4 * offsets)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning dictionary-encoded words and per-text offsets."""
    words_per_text = pc.ascii_split_whitespace(texts.fill_null(""))
    words = words_per_text.values
    offsets = words_per_text.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return words.filter(is_non_empty).dictionary_encode(), offsets - num_empty_before


def hash_pieces(pieces: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each piece that is stable across processes."""
    values = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(pieces))


def gather_token_ids(
    ids_by_piece: pa.ListArray, piece_indices: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map piece indices to flattened token ids, and piece offsets to token offsets."""
    ids = ids_by_piece.take(piece_indices)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


class PieceCache:
    """Per-worker cache of token ids by piece. Resets to the latest batch above ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each of ``unique_pieces``, encoding only cache misses."""
        unique_pieces = unique_pieces.cast(pa.binary())
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices

        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + 4096])
            for start in range(0, len(misses), 4096)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])

        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = unique_pieces, ids
        return ids
