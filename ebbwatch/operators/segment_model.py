"""Segmentation model that clusters indicator patterns and maps each cluster to a segment label."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.engagement import SEGMENT_NAMES, UNLABELLED
from ebbwatch.operators.contacts import filter_engaged, is_engaged, with_segment
from ebbwatch.operators.indicators import (
    INDICATORS,
    MAX_PATTERNS,
    cluster_patterns,
    pattern_points,
    with_pattern,
)
from ebbwatch.runtime import collect_bounded

CLUSTER_LABELS = tuple(label for label in SEGMENT_NAMES if label != UNLABELLED)


@dataclass(frozen=True)
class SegmentModel:
    """Fitted cluster labels and centroids, with training metrics.

    ``kept_rows`` is the number of ``training_rows`` whose original label was unchanged.
    """

    indicators: Mapping[str, Sequence[str]]
    labels: Sequence[int]
    centres: Sequence[Sequence[float]]
    training_rows: int
    kept_rows: int
    squared_distance: float

    def relabel(self, features: DataFrame) -> DataFrame:
        """Assign each engaged contact the ``label`` and ``segment`` of the nearest centroid.

        The original values move to ``old_label`` and ``old_segment``, and ``pattern`` is added.
        Unengaged contacts keep their label. Labels are precomputed for every possible pattern, so
        each row needs only a lookup and no shuffle.
        """
        points = pattern_points(range(2 ** len(self.indicators)), len(self.indicators))
        assignments = (
            ((points[:, None] - np.array(self.centres)) ** 2).sum(axis=2).argmin(axis=1)
        )
        label_lookup = F.expr(
            f"array({', '.join(str(self.labels[i]) for i in assignments)})"
        )
        label = F.when(is_engaged(), label_lookup[F.col("pattern")]).otherwise(
            F.col("label")
        )
        original_cols = {"old_label": F.col("label"), "old_segment": F.col("segment")}
        encoded_df = with_pattern(features, self.indicators).withColumns(original_cols)
        return with_segment(encoded_df.withColumn("label", label))


def fit_segment_model(features: DataFrame, seed: int = 42) -> SegmentModel | None:
    """Fit k-means on the engaged contacts, or return None if there are none.

    Existing labels are not used for clustering. They are only used to label the clusters
    afterwards, so that as many contacts as possible stay in their segment. Fitting needs only the
    contact counts per pattern and segment, which are computed in a single pass.
    """
    counts_df = (
        with_pattern(filter_engaged(features)).groupBy("pattern", "segment").count()
    )
    counts = collect_bounded(
        counts_df, MAX_PATTERNS * len(SEGMENT_NAMES), "patterns per segment"
    )
    pattern_counts = Counter()
    for pattern, _, row_count in sorted(counts):
        pattern_counts[pattern] += row_count
    if not pattern_counts:
        return None

    assignments, distances = cluster_patterns(pattern_counts, len(CLUSTER_LABELS), seed)
    clusters = np.unique(assignments)
    weights = np.array(list(pattern_counts.values()))
    cluster_by_pattern = dict(zip(pattern_counts, assignments, strict=True))
    contingency = Counter()
    for pattern, segment, row_count in counts:
        contingency[cluster_by_pattern[pattern], segment] += row_count

    def count_unchanged_rows(labels: Sequence[int]) -> int:
        cluster_segment_pairs = zip(
            clusters, map(SEGMENT_NAMES.get, labels), strict=True
        )
        return sum(contingency[pair] for pair in cluster_segment_pairs)

    labels = max(permutations(CLUSTER_LABELS, len(clusters)), key=count_unchanged_rows)
    points = pattern_points(pattern_counts)
    return SegmentModel(
        indicators={name: list(bucket) for name, bucket in INDICATORS.items()},
        labels=list(labels),
        centres=[
            np.average(points, 0, weights * (assignments == cluster)).tolist()
            for cluster in clusters
        ],
        training_rows=pattern_counts.total(),
        kept_rows=count_unchanged_rows(labels),
        squared_distance=float(weights @ distances),
    )
