"""Voronoi partitioning of a vector space, with lower bounds on query-to-region distances."""

from typing import NamedTuple

import numpy as np

from ebbwatch.llm.clusters import Clusters

_MIN_CENTRE_DISTANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-6


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1, keepdims=True) + (centres**2).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ centres.T, 0))


def fit_centres(sample: np.ndarray, max_regions: int) -> np.ndarray:
    """Fit up to ``max_regions`` cluster centres on a randomly ordered sample of unit vectors."""
    return Clusters.fit(sample, [max_regions], _MIN_CENTRE_DISTANCE).codebooks[0]


def nearest_centres(
    unit_vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and the distance to it."""
    distances = _pairwise_distances(unit_vectors, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


class Regions(NamedTuple):
    """Centres, radii and shard ranges of the non-empty regions."""

    centres: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    def home_shards(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Assign each query to a shard of its nearest region, selected by its value in ``salts``."""
        nearest_region, _ = nearest_centres(unit_vectors, self.centres)
        return (
            self.first_shards[nearest_region]
            + salts % self.shard_counts[nearest_region]
        )

    def least_distances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to any row in each region.

        A row lies within its region's radius, and beyond the hyperplane midway between its own
        centre and the query's nearest centre.
        """
        distances = _pairwise_distances(unit_vectors, self.centres)
        nearest_region = distances.argmin(axis=1)
        nearest_distance = distances.min(axis=1, keepdims=True)
        centre_distances = np.maximum(
            _pairwise_distances(self.centres[nearest_region], self.centres),
            _MIN_CENTRE_DISTANCE,
        )
        hyperplane_bound = (distances**2 - nearest_distance**2) / (2 * centre_distances)
        return np.maximum(
            np.maximum(distances - self.radii, hyperplane_bound) - _ROUNDING_TOLERANCE,
            0,
        )
