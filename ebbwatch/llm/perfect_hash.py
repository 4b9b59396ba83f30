"""Hash-and-displace minimal perfect hashing (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from itertools import count

import numpy as np

_UINT64_MASK = (1 << 64) - 1


def _compute_slot(hashes, pilots, size: int):
    """Compute the slot for a hash and pilot, identically for Python ints and unsigned arrays."""
    mixed = (
        hashes ^ (pilots * 0x9E3779B97F4A7C15 & _UINT64_MASK)
    ) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    return (mixed >> 32) % size


class PerfectHash:
    """Maps n distinct 64-bit hashes one-to-one onto the slots 0 to n - 1.

    Unknown hashes also map to a slot, so callers must check the key they stored there.
    """

    def __init__(self, hashes: np.ndarray):
        size = len(hashes)
        if len(set(hashes.tolist())) != size or not size:
            raise ValueError("a perfect hash needs one or more distinct keys")
        buckets = defaultdict(list)
        for key in hashes.tolist():
            buckets[key % size].append(key)

        # Each bucket stores the pilot that maps its keys to free slots, or ~slot if it has one key.
        self._pilots = np.zeros(size, np.int32)
        free_slots = set(range(size))
        for bucket, keys in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(keys) == 1:
                self._pilots[bucket] = ~free_slots.pop()
                continue
            for pilot in count():
                slots = {_compute_slot(key, pilot, size) for key in keys}
                if len(slots) == len(keys) and slots <= free_slots:
                    self._pilots[bucket] = pilot
                    free_slots -= slots
                    break

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash."""
        size = len(self._pilots)
        pilots = self._pilots[hashes % size]
        displaced = _compute_slot(hashes, pilots.astype(np.uint64), size).astype(
            np.int64
        )
        return np.where(pilots < 0, ~pilots, displaced)
