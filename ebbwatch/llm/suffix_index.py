"""A suffix array for finding the next occurrence of any block of the indexed sequence.

All queries are vectorized, so one call handles a whole batch of documents.
"""

import numpy as np

NOT_FOUND = np.iinfo(np.int32).max


class WaveletTree:
    """Answers range successor queries over an array of non-negative integers.

    Uses the wavelet matrix layout: each level stores its nodes contiguously, those with a 0 bit
    first (Claude and Navarro, 2012).
    """

    def __init__(self, values: np.ndarray):
        self._largest = int(values.max(initial=0))
        self._levels = []
        for bit in reversed(range(self._largest.bit_length())):
            is_one = (values >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_one, (0, 64 - len(values) % 64)), bitorder="little"
            )
            words = words.view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    bit,
                    words,
                    np.cumsum(popcounts) - popcounts,
                    len(values) - popcounts.sum(),
                )
            )
            values = np.concatenate([values[~is_one], values[is_one]])

    def _children(
        self, level: int, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map ranges to their 0-bit and 1-bit child ranges on the next level."""
        _, words, ones_before, num_zeros = self._levels[level]
        prefix_mask = (np.uint64(1) << (ranges & 63).astype(np.uint64)) - np.uint64(1)
        ones = ones_before[ranges >> 6] + np.bitwise_count(
            words[ranges >> 6] & prefix_mask
        )
        return ranges - ones, num_zeros + ones

    def successor(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``bound`` in ``values[low:high]``, or ``NOT_FOUND``."""
        ranges = np.stack([low, high]).astype(np.int64)
        rank = np.zeros(len(low), np.int64)
        for level, (bit, *_) in enumerate(self._levels):
            left, right = self._children(level, ranges)
            goes_right = bound >> bit & 1
            rank += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, right, left)
        exists = (bound <= self._largest) & (rank < high - low)

        ranges = np.stack([low, high]).astype(np.int64)
        value = np.zeros(len(low), np.int64)
        for level, (bit, *_) in enumerate(self._levels):
            left, right = self._children(level, ranges)
            goes_right = rank >= left[1] - left[0]
            rank -= goes_right * (left[1] - left[0])
            value += goes_right << bit
            ranges = np.where(goes_right, right, left)
        return np.where(exists, value, NOT_FOUND)


class SuffixIndex:
    """The suffix array of a sequence that starts and ends with unique sentinel symbols.

    Built by prefix doubling, retaining every level: ``ranks[k][i]`` is the first row of the
    suffixes that share their first 2^k symbols with the suffix at ``i``. Doubling stops at the
    first level where all blocks are unique.
    """

    def __init__(self, symbols: np.ndarray):
        rows = np.arange(len(symbols))
        self.suffixes, self.ranks = rows.copy(), []
        rank = np.zeros(len(symbols), np.int32)
        keys = symbols
        while len(rows):
            order = np.argsort(keys)
            positions = self.suffixes[rows][order]
            keys = keys[order]
            is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
            rank = rank.copy()
            self.suffixes[rows], rank[positions] = positions, np.maximum.accumulate(
                rows * is_boundary[:-1]
            )
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            rows = rows[is_tied]
            positions = positions[is_tied]
            keys = (
                rank[positions].astype(np.int64) << 32
                | rank[positions + (1 << len(self.ranks))]
            )
            self.ranks.append(rank)
        self._tree = WaveletTree(self.suffixes.astype(np.int32))

    def rows_of_blocks(self, level: int, starts: np.ndarray) -> np.ndarray:
        """Return the half-open row range of the suffixes that begin with each block."""
        rank = self.ranks[level]
        return np.stack([rank[starts], rank[starts] + np.bincount(rank)[rank[starts]]])

    def next_occurrence(
        self, row_ranges: np.ndarray, min_start: np.ndarray
    ) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_start``, given its row range."""
        return self._tree.successor(*row_ranges, min_start)

    def agree_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at two distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            lengths += (rank[left + lengths] == rank[right + lengths]) << level
        return lengths

    def agree_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending before two positions."""
        lengths = np.zeros(len(earlier), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            lookback = np.minimum(lengths + (1 << level), earlier)
            lengths += (rank[earlier - lookback] == rank[later - lookback]) << level
        return lengths
