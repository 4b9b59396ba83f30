"""A flat proximity graph with robust pruning (Vamana; Subramanya et al., 2019) over one shard.

Nodes are float32 unit vectors. ``edges`` holds one adjacency row per node, padded with ``NO_NODE``.
All operations are vectorised across nodes or queries.
"""

from collections.abc import Iterator

import numpy as np

NO_NODE = -1

_MAX_BATCH_VALUES = 1 << 21
_TARGET_BATCH_SIZE = 512
# Approximate cost of one standalone cosine similarity relative to one in a matrix product.
_PAIR_COST = 32


def iter_batch_slices(count: int, values_per_item: int) -> Iterator[slice]:
    """Slice ``count`` items into batches, sized by ``values_per_item`` to limit memory use."""
    batch_size = max(1, _MAX_BATCH_VALUES // values_per_item)
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def find_medoid(units: np.ndarray) -> int:
    """Return the node with the smallest sum of squared distances to all other nodes."""
    return int((units @ units.sum(axis=0)).argmax())


def build_padded_rows(
    row_idx: np.ndarray, values: np.ndarray, rows: int, width: int
) -> np.ndarray:
    """Group values by row index, keeping the first ``width`` and padding with ``NO_NODE``."""
    order = np.argsort(row_idx, kind="stable")
    row_idx, values = row_idx[order], values[order]
    col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    in_bounds = col_idx < width
    padded = np.full((rows, min(width, col_idx.max(initial=0) + 1)), NO_NODE)
    padded[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return padded


def greedy_search(
    units: np.ndarray,
    edges: np.ndarray,
    start: int,
    targets: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes expanded by a best-first search from ``start`` for each target.

    A search stops once it has expanded the ``beam_width`` nearest nodes seen so far.
    """
    active = np.arange(len(targets))
    beam = np.full((len(targets), 1), start)
    scores, pending = targets @ units[start, :, None], np.ones(beam.shape, bool)
    unseen = np.ones((len(targets), len(units) + 1), bool)
    unseen[:, [start, NO_NODE]] = False
    visited = []
    while len(active):
        rows, best = np.arange(len(active)), pending.argmax(axis=1)
        pending[rows, best] = False
        visited.append(np.full(len(targets), NO_NODE))
        visited[-1][active] = beam[rows, best]

        neighbours = edges[beam[rows, best]]
        is_new = unseen[active[:, None], neighbours]
        unseen[active[:, None], neighbours] = False
        cosines = np.where(
            is_new, (units[neighbours] @ targets[active, :, None])[..., 0], -np.inf
        )
        top_k = np.argsort(-np.hstack([scores, cosines]))[:, :beam_width]
        beam, scores, pending = (
            np.hstack(pair)[rows[:, None], top_k]
            for pair in ((beam, neighbours), (scores, cosines), (pending, is_new))
        )
        has_pending = pending.any(axis=1)
        active, beam, scores, pending = (
            a[has_pending] for a in (active, beam, scores, pending)
        )
    return np.stack(visited, axis=1)


def robust_prune(
    units: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from its candidates, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    The remaining edges point in different directions, so greedy search avoids local minima.
    """
    pruned = np.full((len(nodes), degree), NO_NODE)
    for batch in iter_batch_slices(len(nodes), candidates.shape[1] * units.shape[1]):
        ids = candidates[batch]
        # Cosine distance is half the squared Euclidean distance, so it preserves order and ratios.
        distances = 1 - (units[ids] @ units[nodes[batch], :, None])[..., 0]
        distances[ids == NO_NODE] = np.inf
        order = np.argsort(distances)
        ids, distances = (
            np.take_along_axis(values, order, axis=1) for values in (ids, distances)
        )
        vectors = units[ids]
        keep_mask = (
            alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) > distances[:, None]
        )

        eligible = ids != NO_NODE
        out_degree = np.zeros(len(ids), int)
        for column in range(eligible.sum(axis=1).max()):
            selected = np.flatnonzero(eligible[:, column] & (out_degree < degree))
            pruned[batch.start + selected, out_degree[selected]] = ids[selected, column]
            out_degree[selected] += 1
            eligible[selected] &= keep_mask[selected, column]
    return pruned


def build_graph(
    units: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the graph from the medoid, inserting growing batches in seeded random order."""
    edges = np.full((len(units), degree), NO_NODE)
    start = find_medoid(units)
    pending = np.random.default_rng(seed).permutation(
        np.delete(np.arange(len(units)), start)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(units) - len(pending), _TARGET_BATCH_SIZE)]
        )
        visited = greedy_search(units, edges, start, units[batch], beam_width)
        edges[batch] = robust_prune(units, batch, visited, degree, alpha)

        rank, src_idx = np.nonzero(edges[batch].T != NO_NODE)
        dst, dst_idx = np.unique(edges[batch[src_idx], rank], return_inverse=True)
        reverse_edges = build_padded_rows(dst_idx, batch[src_idx], len(dst), degree)
        edges[dst] = robust_prune(
            units, dst, np.hstack([edges[dst], reverse_edges]), degree, alpha
        )
    return edges


def _in_range(
    units: np.ndarray, targets: np.ndarray, reached: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the ``reached`` (node, target) pairs that meet ``min_cosine``."""
    matches = np.zeros_like(reached)
    nodes = np.flatnonzero(reached.any(axis=1))
    if _PAIR_COST * np.count_nonzero(reached) > len(nodes) * len(targets):
        matches[nodes, : len(targets)] = units[nodes] @ targets.T >= min_cosine
        return matches & reached
    node_idx, target_idx = np.nonzero(reached)
    for batch in iter_batch_slices(len(node_idx), units.shape[1]):
        cosines = np.einsum(
            "nd,nd->n", units[node_idx[batch]], targets[target_idx[batch]]
        )
        matches[node_idx[batch], target_idx[batch]] = cosines >= min_cosine
    return matches


def range_search(
    units: np.ndarray,
    edges: np.ndarray,
    targets: np.ndarray | None,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a (target, node) mask of the matches found with similarity at least ``min_cosine``.

    A greedy search from the medoid finds the initial matches, which are expanded breadth-first
    along edges in both directions until no new ones are found. If ``targets`` is None, the nodes
    themselves are the targets. A node that its own search fails to reach, such as an outlier of a
    dense cluster, falls back to a brute-force comparison with all nodes.
    """
    self_search = targets is None
    targets = units if self_search else targets
    nodes = np.arange(len(units))
    start = find_medoid(units)
    src, rank = np.nonzero(edges != NO_NODE)
    dst = edges[src, rank]
    all_src = np.r_[nodes, src, dst]
    all_dst = np.r_[nodes, dst, src]
    order = np.argsort(all_src)
    neighbours = all_dst[order]
    neighbour_offsets = np.searchsorted(all_src[order], nodes)

    matches = np.zeros((len(units), len(targets)), bool)
    for offset in range(0, len(targets), _TARGET_BATCH_SIZE):
        batch = targets[offset : offset + _TARGET_BATCH_SIZE]
        columns = np.arange(len(batch))
        pending = np.zeros((len(units) + 1, _TARGET_BATCH_SIZE), bool)
        pending[
            greedy_search(units, edges, start, batch, beam_width), columns[:, None]
        ] = True
        if self_search:
            pending[:, columns[~pending[offset + columns, columns]]] = True
        seen = pending = pending[:NO_NODE]
        while pending.any():
            frontier = _in_range(units, batch, pending, min_cosine)
            matches[:, offset : offset + len(batch)] |= frontier[:, : len(batch)]
            # Pack one bit per target to advance every frontier in a single pass over the edges.
            bits = np.packbits(frontier, axis=1).view(np.uint64)
            reached = np.bitwise_or.reduceat(bits[neighbours], neighbour_offsets)
            pending = np.unpackbits(reached.view(np.uint8), axis=1).view(bool) & ~seen
            seen = seen | pending
    return matches.T
