"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard."""

import math
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.vectors import Vectors, chord_distance

_VANTAGE_CANDIDATES = 8
_ROUNDING_TOLERANCE = 1e-7


class TopKNeighbours:
    """Running top ``k`` neighbours per query, by descending cosine similarity, then ascending id.

    ``min_score`` is an optional per-query lower bound: a similarity that ``k`` neighbours found
    elsewhere have already reached.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: Vectors,
        k: int,
        min_score: np.ndarray | float = -np.inf,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.units = queries.units()
        self._unfilled = np.reshape(min_score, (-1, 1)) - _ROUNDING_TOLERANCE
        self.scores = np.full((len(queries), k), self._unfilled)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and rank indices of the populated entries in ``ids`` and ``scores``."""
        return np.nonzero(self.scores > self._unfilled)

    def compare(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: Vectors, rows: slice
    ) -> None:
        """Update the given queries' top ``k`` with candidate ``rows``, excluding self-matches."""
        self.comparisons += len(query_idx) * len(ids[rows])
        approx_scores = (
            self.units[query_idx] @ vectors.values[rows].T / vectors.lengths[rows]
        )
        query_idx = query_idx[
            approx_scores.max(axis=1, initial=-1)
            >= self.scores[query_idx, -1] - _ROUNDING_TOLERANCE
        ]
        scores = self.queries.cosines(query_idx, vectors, rows)
        scores[self.query_ids[query_idx, None] == ids[rows]] = -np.inf

        candidate_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids[rows], scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(candidate_ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)


class VantageTree(NamedTuple):
    """A complete binary tree in which node n has children 2n + 1 and 2n + 2.

    Each node covers a contiguous range of rows. The first half lies within the node's radius of
    its vantage point, and the second half lies at or beyond that radius.
    """

    ids: np.ndarray
    vectors: Vectors
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, matrix: np.ndarray, leaf_rows: int, seed: int
    ) -> "VantageTree":
        """Build a tree by splitting each node at the median distance from its vantage point.

        The vantage point is the sampled candidate with the highest distance variance.
        """
        rng = np.random.default_rng(seed)
        unit_vectors = Vectors(matrix).units()
        order = np.argsort(ids)
        n_nodes = 2 ** max(0, math.ceil(math.log2(len(ids) / max(leaf_rows, 2)))) - 1
        vantages = np.empty((n_nodes, unit_vectors.shape[1]))
        radii = np.empty(n_nodes)
        row_ranges = [(0, len(ids))]
        for node in range(n_nodes):
            start, end = row_ranges[node]
            middle = (start + end) // 2
            points = unit_vectors[order[start:end]]
            candidates = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
            distances = chord_distance(candidates @ points.T)
            best = distances.var(axis=1).argmax()
            sort_idx = np.argsort(distances[best], kind="stable")
            order[start:end] = order[start:end][sort_idx]
            vantages[node], radii[node] = (
                candidates[best],
                distances[best, sort_idx[middle - start]],
            )
            row_ranges += [(start, middle), (middle, end)]
        return cls(ids[order], Vectors(matrix[order]), vantages, radii)

    def search(
        self, neighbours: TopKNeighbours, prune_factor: float, query_idx: np.ndarray
    ) -> None:
        """Search the tree for the queries in ``query_idx``, updating ``neighbours`` in place.

        A subtree is pruned if ``prune_factor`` times its distance lower bound exceeds the k-th best
        distance; a factor of 1 gives exact results. Each query first visits the leaf that contains
        it to get an initial pruning bound.
        """
        # Record each query's first leaf, since a query exactly on a radius can round to either side.
        initial_leaves = np.full(len(neighbours.queries), -1)

        def visit(
            node: int,
            rows: slice,
            active_idx: np.ndarray,
            lower_bound: np.ndarray,
            first_pass: bool,
        ) -> None:
            if first_pass:
                should_visit = lower_bound < 0
            else:
                should_visit = (
                    prune_factor * (lower_bound - _ROUNDING_TOLERANCE)
                    <= chord_distance(neighbours.scores[active_idx, -1])
                    + _ROUNDING_TOLERANCE
                )
            if not should_visit.any():
                return
            active_idx = active_idx[should_visit]
            lower_bound = lower_bound[should_visit]
            if node >= len(self.radii):
                neighbours.compare(
                    active_idx[initial_leaves[active_idx] != node],
                    self.ids,
                    self.vectors,
                    rows,
                )
                if first_pass:
                    initial_leaves[active_idx] = node
                return
            signed_dist = (
                chord_distance(neighbours.units[active_idx] @ self.vantages[node])
                - self.radii[node]
            )
            middle = (rows.start + rows.stop) // 2
            visit(
                2 * node + 1,
                slice(rows.start, middle),
                active_idx,
                np.maximum(lower_bound, signed_dist),
                first_pass,
            )
            visit(
                2 * node + 2,
                slice(middle, rows.stop),
                active_idx,
                np.maximum(lower_bound, -signed_dist),
                first_pass,
            )

        for first_pass in (True, False):
            visit(
                0,
                slice(0, len(self.ids)),
                query_idx,
                np.full(len(query_idx), -np.inf),
                first_pass,
            )

    def scan(self, neighbours: TopKNeighbours, query_idx: np.ndarray) -> None:
        """Run a brute-force search over all rows, as the ground truth for measuring recall."""
        for start in range(0, len(self.ids), 256):
            neighbours.compare(
                query_idx, self.ids, self.vectors, slice(start, start + 256)
            )
