"""Simple-8b word-aligned encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes.

The top four bits of a 64-bit word select how its other 60 are split into equal lanes, lowest lane
first. A lane of all ones is an escape: its id is the next entry of an exception list, so that a
rare large id does not widen neighboring lanes. No word spans two blocks of ``BLOCK_IDS`` ids, and
every block's offsets are stored, so that any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

# Lanes per word and bits per lane, indexed by selector. Zero-width lanes encode zeros.
LANES = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK_IDS = 1024
MAX_ESCAPE_SHARE = 1 / 32

_ALL_ONES = [(1 << width) - 1 for width in WIDTHS]
_NARROWEST_ESCAPE = WIDTHS.index(1)
_NO_SELECTOR = len(WIDTHS)


class Packed(NamedTuple):
    """Encoded ids. Each offset array has one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    """Encode ids greedily, packing as many consecutive ids as fit into each word."""
    ids = ids.astype(np.uint32, copy=False)
    min_selectors = sum((ids >= max(mask, 1)).view(np.uint8) for mask in _ALL_ONES[:-1])
    cumulative_counts = np.cumsum(np.bincount(min_selectors, minlength=len(WIDTHS)))
    cutoff_selector = int(
        np.searchsorted(cumulative_counts, (1 - MAX_ESCAPE_SHARE) * len(ids))
    )
    escaped = np.flatnonzero(min_selectors > max(cutoff_selector, _NARROWEST_ESCAPE))
    min_selectors[escaped] = _NARROWEST_ESCAPE
    lane_values = ids.astype(np.uint64)
    lane_values[escaped] = _ALL_ONES[-1]

    best_selectors = _densest_selectors(min_selectors)
    starts = _word_starts(best_selectors, len(ids))
    selectors = best_selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        word = np.full(len(word_idx), selector << 60, np.uint64)
        for lane in range(LANES[selector] if WIDTHS[selector] else 0):
            word |= (
                lane_values[offsets + lane] & _ALL_ONES[selector]
            ) << lane * WIDTHS[selector]
        words[word_idx] = word

    block_offsets = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    escapes = ids[escaped].astype("<u4")
    return Packed(
        words,
        escapes,
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escaped, block_offsets),
    )


def _densest_selectors(min_selectors: np.ndarray) -> np.ndarray:
    """Return the valid selector with the most lanes for a word starting at each position."""
    padded = np.pad(
        min_selectors,
        (0, -len(min_selectors) % BLOCK_IDS),
        constant_values=_NO_SELECTOR,
    )
    window_max = padded.reshape(-1, BLOCK_IDS)
    best_selectors = np.full(window_max.shape, len(WIDTHS) - 1, np.uint8)
    for selector in reversed(range(len(WIDTHS) - 1)):
        # A selector has at most twice the lanes of the next, so two shifted windows cover it.
        step = LANES[selector] - LANES[selector + 1]
        window_max[:, :-step] = np.maximum(window_max[:, :-step], window_max[:, step:])
        window_max[:, -step:] = _NO_SELECTOR
        fits = window_max <= selector
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors.ravel()


def _word_starts(best_selectors: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the index of each word's first id, scanning all blocks in lockstep."""
    is_word_start = np.zeros(num_ids, bool)
    cursor = np.arange(0, num_ids, BLOCK_IDS)
    while len(cursor):
        is_word_start[cursor] = True
        cursor = cursor + LANES[best_selectors[cursor]]
        cursor = cursor[(cursor % BLOCK_IDS > 0) & (cursor < num_ids)]
    return np.flatnonzero(is_word_start)


def unpack(packed: Packed, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``, or in all blocks by default."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    escapes = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    lanes = LANES[selectors]
    starts = np.cumsum(lanes) - lanes
    ids = np.zeros(lanes.sum(), np.uint32)
    is_escaped = np.zeros(len(ids), bool)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        offsets, word = starts[word_idx], words[word_idx]
        for lane in range(LANES[selector] if WIDTHS[selector] else 0):
            values = (word >> lane * WIDTHS[selector]) & _ALL_ONES[selector]
            ids[offsets + lane] = values
            is_escaped[offsets[values == _ALL_ONES[selector]] + lane] = True
    ids[is_escaped] = escapes
    return ids
