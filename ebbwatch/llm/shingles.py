"""Word shingles and their b-bit MinHash signatures (Broder, 1997; Li and König, 2010)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from ebbwatch.llm.pieces import hash_pieces, split_words

SYMBOL = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 2048
_SMALL_PAIR_COUNT = 4096


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * 0xBF58476D1CE4E5B9
    return mixed ^ mixed >> 31


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``ngram_size`` words yields one shingle of all its words; a null or wordless text yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_pieces(words.dictionary)[words.indices.to_numpy()]
    starts, lengths = offsets[:-1], np.diff(offsets)
    ngram_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        short_starts = starts[(lengths > 0) & (lengths <= shift)]
        short_hashes = ngram_hashes[short_starts]
        ngram_hashes[:-shift] = _mix_hashes(ngram_hashes[:-shift]) + word_hashes[shift:]
        ngram_hashes[short_starts] = short_hashes

    sets = []
    for start, end in pairwise(offsets.tolist()):
        shingles = np.sort(
            ngram_hashes[start : max(end - ngram_size + 1, min(start + 1, end))]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        sets.append(
            shingles[np.r_[True, ~is_duplicate]] if is_duplicate.any() else shingles
        )
    return sets


def minhash_signatures(
    sets: Sequence[np.ndarray], num_perm: int, seed: int
) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under each of ``num_perm`` permutations."""
    odd_hashes = [xxh32_intdigest(str(i).encode(), seed) | 1 for i in range(num_perm)]
    multipliers = np.array(odd_hashes, np.uint32)[:, None]
    min_hashes = np.full((len(sets), num_perm), 0xFFFFFFFF, np.uint32)
    for row, shingles in zip(min_hashes, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(row, permuted.min(axis=1), out=row)
    return min_hashes.astype(SYMBOL)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing symbols for every pair of a ``left`` and a ``right`` signature."""
    count_dtype = np.min_scalar_type(left.shape[1])
    if len(left) * len(right) <= _SMALL_PAIR_COUNT:
        return (left[:, None] != right).sum(axis=2, dtype=count_dtype)
    distances = np.zeros((len(left), len(right)), count_dtype)
    right_columns = np.ascontiguousarray(right.T)
    for start in range(0, len(left), 128):
        block = distances[start : start + 128]
        for left_col, right_col in zip(
            left[start : start + 128].T, right_columns, strict=True
        ):
            block += (left_col[:, None] != right_col).view(np.uint8)
    return distances


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    candidates: np.ndarray,
    components: np.ndarray,
    threshold_pct: int,
) -> list[tuple[int, int]]:
    """Merge the components of candidate pairs whose exact Jaccard similarity meets the threshold.

    Returns one edge per merge. Pairs already in the same connected component are not compared.
    """
    components, edges = components.copy(), []
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    distinct, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(distinct), bool)
    for i in range(len(sets) - 1):
        neighbors = np.flatnonzero(candidates[i] & (components != components[i]))
        neighbors = neighbors[neighbors > i]
        if not len(neighbors):
            continue
        in_current_set[encoded_sets[i]] = True
        hits = in_current_set[
            np.concatenate([encoded_sets[j] for j in neighbors.tolist()])
        ]
        in_current_set[encoded_sets[i]] = False
        intersections = np.add.reduceat(
            hits, np.cumsum(sizes[neighbors]) - sizes[neighbors], dtype=np.int64
        )
        similar = neighbors[
            100 * intersections
            >= threshold_pct * (sizes[i] + sizes[neighbors] - intersections)
        ]
        if len(similar):
            root, *merged = sorted({int(components[i]), *components[similar].tolist()})
            components[np.isin(components, merged)] = root
            edges += [(component, root) for component in merged]
    return edges
