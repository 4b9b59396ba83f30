"""Split texts into overlapping passages so that identical windows share an anchor hash.

A *window* is any substring of a fixed number of bytes. Its *anchor* (minimizer) is the k-gram in
it with the smallest hash, with ties going to the leftmost (winnowing; Schleimer, Wilkerson and
Aiken, 2003). The anchor depends only on the window's content. Consecutive windows that share an
anchor form a *passage*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WORD_BYTES = 8
WINDOWS_PER_BLOCK = 1 << 13
PASSAGE_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 16) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """A columnar batch of passages: text index, start offset in the concatenated texts, length,
    anchor hash and anchor offset within the passage."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray

    def where(self, selector: np.ndarray) -> "Passages":
        """Select passages by boolean mask or index array."""
        return Passages(*(column[selector] for column in self))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a span to ``target_width``, at most doubling it each time."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * _HASH_MULTIPLIER


def _find_block_anchors(
    data: np.ndarray, window_size: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each position and the anchor position of each window."""
    hashes = _mix_hash(sliding_uint64_view(data) + _HASH_MULTIPLIER)
    for step in _doubling_steps(WORD_BYTES, window_size - num_candidates + 1):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, num_candidates):
        minima = np.minimum(minima[:-step], minima[step:])
    return hashes.view(np.int64), (minima & _POSITION_MASK).view(np.int64)


def _iter_anchor_changes(
    data: np.ndarray, window_size: int, num_candidates: int
) -> Iterator[np.ndarray]:
    """Yield batches of anchor changes as three rows: window start, anchor position, anchor hash.

    The last column of a batch is a sentinel that only marks where the preceding run ends.
    """
    num_windows = len(data) - window_size + 1
    buffer = []
    count = 0
    for start in range(0, num_windows, WINDOWS_PER_BLOCK):
        hashes, pos = _find_block_anchors(
            data[start : start + WINDOWS_PER_BLOCK + window_size],
            window_size,
            num_candidates,
        )
        changed = np.flatnonzero(np.concatenate([[start == 0], pos[1:] != pos[:-1]]))
        buffer.append(
            np.stack([start + changed, start + pos[changed], hashes[pos[changed]]])
        )
        count += len(changed)
        if count > PASSAGE_BATCH_SIZE:
            changes = np.hstack(buffer)
            buffer, count = [changes[:, -1:]], 1
            yield changes
    if buffer:
        yield np.hstack([*buffer, [[num_windows], [0], [0]]])


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> Iterator[Passages]:
    """Split the texts delimited by ``offsets`` into passages, yielded in order and in batches.

    Each window belongs to exactly one passage and has ``num_candidates`` possible anchor
    positions. Fewer candidates mean a longer anchor.
    """
    window_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    for changes, positions, hashes in _iter_anchor_changes(
        data, window_size, num_candidates
    ):
        bounds = np.sort(
            np.r_[changes, offsets, window_stops].clip(changes[0], changes[-1])
        )
        starts = bounds[:-1]
        window_counts = np.diff(bounds)
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        change_idx = np.searchsorted(changes, starts, side="right") - 1
        passages = Passages(
            text_idx,
            starts,
            window_counts + window_size - 1,
            hashes[change_idx],
            positions[change_idx] - starts,
        )
        yield passages.where((window_counts > 0) & (starts < window_stops[text_idx]))
