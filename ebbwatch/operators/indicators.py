"""Encode engaged contacts in the segment model's training feature space.

The ten indicators encode four bucket columns, which have only 3 * 7 * 2 * 2 = 84 combinations
(*patterns*). Counting contacts per segment and pattern is therefore lossless, and yields a few
hundred rows from which scaling, PCA, clusters and silhouette scores can be computed exactly.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.contacts import filter_engaged
from ebbwatch.operators.encoding import (
    align_features,
    label_encode,
    min_max_scale,
    one_hot,
    pca_project,
)
from ebbwatch.runtime import collect_bounded, materialize, create_small_dataframe

logger = logging.getLogger(__name__)

# The model's features in training order, mapped to the (column, bucket) that each one encodes.
INDICATORS = {
    "learning_none": ("learning_bucket", "0.0"),
    "learning_some": ("learning_bucket", ">0.0 - 1.0"),
    "email_full": ("email_bucket", "100_prcnt"),
    "email_above_average": ("email_bucket", "AboveAverage"),
    "email_high": ("email_bucket", "High"),
    "email_low": ("email_bucket", "Low"),
    "email_medium": ("email_bucket", "Medium"),
    "email_no": ("email_bucket", "No"),
    "meeting_some": ("meeting_bucket", ">0.0 - 1.0"),
    "event_some": ("event_bucket", ">0.0 - 1.0"),
}
NAMES = list(INDICATORS)
MAX_PATTERNS = 2 ** len(NAMES)

KMEANS_RESTARTS = 50


def _pattern(names: Sequence[str] = NAMES) -> Column:
    """Pack the indicators into an integer bitmask, with the first as the most significant bit."""
    bits = (
        f"int({name}) * {1 << position}"
        for position, name in enumerate(reversed(names))
    )
    return F.expr(" + ".join(bits)).alias("pattern")


def with_pattern(
    features: DataFrame, indicators: Mapping[str, Sequence[str]] = INDICATORS
) -> DataFrame:
    """Add a ``pattern`` bitmask that encodes each contact's buckets."""
    return one_hot(features, indicators).select(
        *features.columns, _pattern(list(indicators))
    )


def pattern_points(patterns: Iterable[int], width: int = len(NAMES)) -> np.ndarray:
    """Unpack bitmasks into a 0/1 feature matrix with one row per pattern."""
    return (np.array(list(patterns))[:, None] >> np.arange(width)[::-1] & 1).astype(
        float
    )


def has_indicator(name: str) -> Column:
    """Check whether the named indicator's bit is set in ``pattern``."""
    return F.bit_get("pattern", F.lit(len(NAMES) - 1 - NAMES.index(name))) == 1


def pattern_text() -> Column:
    """Format ``pattern`` as a binary string with one digit per indicator."""
    return F.lpad(F.bin("pattern"), len(NAMES), "0").alias("indicators")


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means++ once to convergence and return labels and squared distances."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < n_clusters and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * compute_squared_distances(
            points[seed_indices]
        ).min(axis=1)
    centroids, inertia = points[seed_indices], np.inf
    while True:
        distances = compute_squared_distances(centroids)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        if weights @ min_distances >= inertia:
            return labels, min_distances
        inertia = weights @ min_distances
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points, axis=0, weights=weights * (labels == cluster)
            )


def cluster_patterns(
    pattern_counts: Mapping[int, int], n_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's cluster and squared distance from the best weighted k-means restart."""
    points = pattern_points(pattern_counts)
    weights = np.array(list(pattern_counts.values()), float)
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_kmeans(points, weights, n_clusters, rng)
        for _ in range(KMEANS_RESTARTS)
    ]
    return min(runs, key=lambda run: (-len(set(run[0])), weights @ run[1]))


class IndicatorSpace:
    """Scaled indicators for a batch's engaged contacts. Construction scans the batch once."""

    def __init__(self, features: DataFrame):
        encoded_df = one_hot(filter_engaged(features), INDICATORS)
        self._contacts = align_features(
            encoded_df, NAMES, keep=["contact_id", "segment"]
        )
        self._counts = materialize(self._contacts.groupBy("segment", *NAMES).count())

    def coverage(self) -> DataFrame:
        """Count the contacts that have each training indicator set."""
        sums = [f"coalesce(sum({name} * count), 0) AS {name}" for name in NAMES]
        return self._counts.selectExpr(*sums).unpivot(
            [], NAMES, "indicator", "contacts"
        )

    def absent_indicators(self) -> list[str]:
        """Return the training indicators that are not set for any contact in the batch."""
        return [row.indicator for row in self.coverage().collect() if row.contacts == 0]

    def matrix(self) -> DataFrame:
        """Return each contact's segment, its code and scaled indicators; log absent indicators."""
        if absent := self.absent_indicators():
            logger.warning(
                "training indicators absent from the batch: %s", ", ".join(absent)
            )
        encoded_df = label_encode(
            self._scaled(self._contacts), "segment", "segment_code", self._counts
        )
        return encoded_df.select("contact_id", "segment", "segment_code", *NAMES)

    def principal_components(self, n_components: int = 2) -> DataFrame:
        """Project each contact onto the batch's top principal components."""
        contacts = self._scaled(self._contacts)
        counts = self._scaled(self._counts)
        return pca_project(contacts, NAMES, n_components, counts, "count").drop(*NAMES)

    def kmeans(self, n_clusters: int = 4, seed: int = 42) -> DataFrame:
        """Recluster the contacts, using the best k-means restart on the count-weighted patterns."""
        counts_df = self._scaled(self._counts).groupBy(_pattern()).agg(F.sum("count"))
        pattern_counts = dict(
            sorted(collect_bounded(counts_df, MAX_PATTERNS, "indicator patterns"))
        )
        clustering = (
            cluster_patterns(pattern_counts, n_clusters, seed) if pattern_counts else []
        )
        assignments = create_small_dataframe(
            counts_df.sparkSession,
            zip(
                pattern_counts, *(column.tolist() for column in clustering), strict=True
            ),
            "pattern int, cluster int, squared_distance double",
        )
        contacts = self._scaled(self._contacts).select(
            "contact_id", "segment", _pattern()
        )
        return contacts.join(F.broadcast(assignments), "pattern", "left").select(
            "contact_id",
            "segment",
            pattern_text(),
            "cluster",
            "squared_distance",
        )

    def _scaled(self, df: DataFrame) -> DataFrame:
        return min_max_scale(df, NAMES, self._counts)
