"""Assign vectors to any number of overlapping clusters using residual quantisation.

Each codebook is a k-means fit on the residuals of the previous ones, and a cluster is a combination
of one centroid per codebook. Three codebooks of 256 centroids therefore define 16 million clusters,
while the training sample and the cost per vector stay small.
"""

import math
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.flat_graph import iter_batch_slices

_LLOYD_ITERATIONS = 8


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    points_sq = (points**2).sum(axis=1, keepdims=True)
    centroids_sq = (centroids**2).sum(axis=1)
    return points_sq - 2 * points @ centroids.T + centroids_sq


def _k_means(points: np.ndarray, count: int, min_distance: float) -> np.ndarray:
    """Fit centroids at least ``min_distance`` apart to avoid splitting near-duplicate groups."""
    centroids = points[:count]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        membership = (np.unique(labels)[:, None] == labels).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    too_close = _squared_distances(centroids, centroids) < min_distance**2
    return centroids[~np.tril(too_close, -1).any(axis=1)]


def codebook_sizes(num_clusters: int, max_centroids: int) -> list[int]:
    """Return the sizes of the fewest equal-sized codebooks that cover ``num_clusters`` clusters."""
    levels = max(1, math.ceil(math.log(num_clusters, max_centroids)))
    return [math.ceil(num_clusters ** (1 / levels))] * levels


class Clusters(NamedTuple):
    """A residual quantiser with one codebook of centroids per level."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, sizes: list[int], min_distance: float
    ) -> "Clusters":
        """Fit the codebooks on a sample whose rows are already in random order."""
        codebooks = []
        for size in sizes:
            codebooks.append(centroids := _k_means(sample, size, min_distance))
            sample = (
                sample - centroids[_squared_distances(sample, centroids).argmin(axis=1)]
            )
        return cls(codebooks)

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return each point's ``count`` approximately nearest cluster ids (all, if fewer exist)."""
        max_width = max(points.shape[1], *map(len, self.codebooks))
        batches = iter_batch_slices(len(points), count * max_width)
        return np.vstack([self._beam_search(points[batch], count) for batch in batches])

    def _beam_search(self, points: np.ndarray, count: int) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        cluster_ids = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None]
        for centroids in self.codebooks:
            distances = _squared_distances(
                residuals.reshape(-1, points.shape[1]), centroids
            )
            distances = distances.reshape(len(points), -1)
            top_k = np.argpartition(distances, min(count, distances.shape[1]) - 1)[
                :, :count
            ]
            beam_idx, centroid_idx = np.divmod(top_k, len(centroids))
            cluster_ids = cluster_ids[rows, beam_idx] * len(centroids) + centroid_idx
            residuals = residuals[rows, beam_idx] - centroids[centroid_idx]
        return cluster_ids
