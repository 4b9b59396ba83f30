"""Approximate silhouette scores for numeric columns in linear time, with a standard error estimate.

Every point is scored, but its mean distance to a segment is computed against a *panel*: a weighted
random sample of that segment. Outliers can dominate this mean, so panels use importance sampling,
with half of each drawn in proportion to the distance from the segment centroid. The standard error
is estimated by a grouped jackknife, where each replicate leaves out one eighth of every panel. The
panel size is increased until the error is within tolerance.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import all_finite
from ebbwatch.operators.encoding import min_max_scale
from ebbwatch.operators.silhouette import summarize_silhouette
from ebbwatch.runtime import (
    collect_bounded,
    materialize,
    create_small_dataframe,
    ensure_min_partitions,
)

PANEL_SIZES = (4096, 16_384, 65_536)
MAX_STANDARD_ERROR = 0.004
MAX_SEGMENTS = 100
REPEATS = 8

_DISTANCE_BATCH_SIZE = 1 << 16
_DISTANCE_EPSILON = 1e-7


class _Panel(NamedTuple):
    """Sampled points, with one weight column for the estimate and one per jackknife replicate."""

    points: np.ndarray
    weights: np.ndarray


def approx_silhouette(
    df: DataFrame,
    columns: Sequence[str],
    max_error: float = MAX_STANDARD_ERROR,
    panel_sizes: Sequence[int] = PANEL_SIZES,
) -> DataFrame:
    """Estimate :func:`summarize_silhouette` for complete rows, with each column scaled to [0, 1].

    Uses the first of ``panel_sizes`` that gives every segment a standard error of at most
    ``max_error``, and raises ``ValueError`` if none does. A segment whose distinct points all fit
    in the panel is used in full, without sampling.
    """
    point_counts = materialize(
        df.groupBy("segment", *columns).agg(F.count("*").alias("points"))
    )
    scaled_df = min_max_scale(point_counts.where(all_finite(columns)), columns)
    points, segment_sizes = _with_importance(scaled_df, columns)
    mean_scores = [None] * len(segment_sizes)
    if len(segment_sizes) > 1:
        mean_scores = _means_within_tolerance(
            points, segment_sizes, max_error, panel_sizes
        )
    rows = zip(segment_sizes, segment_sizes.values(), mean_scores, strict=True)
    schema = "segment string, points bigint, silhouette double"
    return summarize_silhouette(create_small_dataframe(df.sparkSession, rows, schema))


def _means_within_tolerance(
    points: DataFrame,
    segment_sizes: Mapping[str, int],
    max_error: float,
    panel_sizes: Sequence[int],
) -> list[float]:
    for panel_size in panel_sizes:
        means = _mean_scores(
            points, segment_sizes, _draw_panels(points, segment_sizes, panel_size)
        )
        std_error = np.sqrt((REPEATS - 1) * means[:, 1:].var(axis=1)).max()
        if std_error <= max_error:
            return means[:, 0].tolist()
    raise ValueError(
        f"panels of {panel_size} points leave a standard error of {std_error:.4f}"
    )


def _with_importance(
    scaled_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return points with coordinates (``place``) and sampling ``importance``, and segment sizes."""
    row_count = F.col("points")
    centroid = F.array(
        *(F.sum(row_count * F.col(name)) / F.sum(row_count) for name in columns)
    )
    segment_stats = scaled_df.groupBy("segment").agg(
        F.sum(row_count), F.count("*"), centroid
    )
    segments = sorted(collect_bounded(segment_stats, MAX_SEGMENTS, "segments"))
    schema = "segment string, size bigint, places bigint, centre array<double>"
    joined_df = scaled_df.select(
        "segment", "points", F.array(*columns).alias("place")
    ).join(
        F.broadcast(create_small_dataframe(scaled_df.sparkSession, segments, schema)),
        "segment",
    )

    offsets = [
        F.col("place")[axis] - F.col("centre")[axis] for axis in range(len(columns))
    ]
    weighted_dist = row_count * F.sqrt(sum(offset * offset for offset in offsets))
    dist_totals = materialize(
        joined_df.groupBy("segment").agg(F.sum(weighted_dist).alias("total_pull"))
    )
    row_share = row_count / F.col("size")
    importance = (
        row_share + F.coalesce(F.try_divide(weighted_dist, "total_pull"), row_share)
    ) / 2
    points = joined_df.join(F.broadcast(dist_totals), "segment").withColumn(
        "importance", importance
    )
    return points, {name: size for name, size, *_ in segments}


def _draw_panels(
    points: DataFrame, segment_sizes: Mapping[str, int], panel_size: int
) -> list[_Panel]:
    """Hash-sample about ``panel_size`` points per segment, with inverse probability weights."""
    inclusion_prob = F.least(F.lit(1.0), panel_size * F.col("importance"))
    inclusion_prob = F.when(F.col("places") <= panel_size, 1.0).otherwise(
        inclusion_prob
    )
    point_hash = F.xxhash64("segment", "place")
    sampled_df = points.where(point_hash / 2.0**64 + 0.5 <= inclusion_prob).select(
        "segment", "points", inclusion_prob, F.pmod(point_hash, REPEATS), "place"
    )
    rows = sorted(
        collect_bounded(
            sampled_df, (2 * panel_size + 100) * len(segment_sizes), "panel points"
        )
    )
    panels = []
    for name, size in segment_sizes.items():
        segment_rows = [row[1:] for row in rows if row.segment == name]
        counts, probs, folds, coords = map(np.array, zip(*segment_rows, strict=True))
        # Points sampled with probability 1 keep their exact weight; the rest split the remainder.
        exact_weights = np.where(probs == 1, counts / size, 0)[:, None]
        replicate_mask = folds[:, None] != np.arange(-1, REPEATS)
        raw_weights = replicate_mask * np.where(probs == 1, 0, counts / probs)[:, None]
        weights = exact_weights + (
            1 - exact_weights.sum()
        ) * raw_weights / raw_weights.sum(axis=0).clip(1)
        panels.append(_Panel(coords, weights))
    return panels


def _mean_scores(
    points: DataFrame, segment_sizes: Mapping[str, int], panels: list[_Panel]
) -> np.ndarray:
    """Return the mean silhouette score over all points, by segment (rows) and weight column."""
    broadcast_panels = points.sparkSession.sparkContext.broadcast(
        list(map(tuple, panels))
    )

    def compute_mean_distances(
        coords: np.ndarray, panel: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        # |x - y|^2 = x.x - 2 x.y + y.y as one matrix product, in chunks that fit the CPU cache.
        left = np.column_stack([coords, (coords**2).sum(axis=1), np.ones(len(coords))])
        right = np.vstack([-2 * panel.T, np.ones(len(panel)), (panel**2).sum(axis=1)])
        means = np.empty((len(coords), 1 + REPEATS))
        chunk_size = max(_DISTANCE_BATCH_SIZE // len(panel), 8)
        for start in range(0, len(coords), chunk_size):
            squared_dists = left[start : start + chunk_size] @ right
            distances = np.sqrt(
                np.abs(squared_dists, out=squared_dists), out=squared_dists
            )
            means[start : start + chunk_size] = distances @ weights
        return means

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = batch["place"].flatten().to_numpy().reshape(len(batch), -1)
            masks = (
                batch["segment"].to_numpy(zero_copy_only=False)
                == np.c_[list(segment_sizes)]
            )
            intra_dist, inter_dist = np.full((2, len(coords), 1 + REPEATS), np.nan)
            for mask, size, panel in zip(
                masks, segment_sizes.values(), broadcast_panels.value, strict=True
            ):
                means = compute_mean_distances(coords, *panel)
                if size > 1:
                    intra_dist[mask] = means[mask] * size / (size - 1)
                inter_dist[~mask] = np.fmin(inter_dist, means)[~mask]
            max_dist = np.maximum(intra_dist, inter_dist)
            scores = np.zeros_like(intra_dist)
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=scores,
                where=max_dist > _DISTANCE_EPSILON,
            )
            sums = (masks * batch["points"].to_numpy()) @ scores
            yield pa.record_batch({"cell": np.arange(sums.size), "score": sums.ravel()})

    input_df = ensure_min_partitions(points.select("segment", "points", "place"))
    sums = (
        input_df.mapInArrow(sum_scores, "cell bigint, score double")
        .groupBy("cell")
        .sum("score")
    )
    cells = sorted(
        collect_bounded(sums, len(segment_sizes) * (1 + REPEATS), "sums of scores")
    )
    return (
        np.array(cells)[:, 1].reshape(len(segment_sizes), -1)
        / np.c_[list(segment_sizes.values())]
    )
