"""Segment cohesion measured by the silhouette score (Rousseeuw, 1987) with Euclidean distance.

A point's score is (b - a) / max(a, b), where a is its mean distance to the rest of its segment and
b is its smallest mean distance to another segment. MLlib's evaluator uses squared distances, which
gives different scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import ratio_or_zero, round_even, total
from ebbwatch.operators.contacts import filter_engaged, is_engaged
from ebbwatch.operators.indicators import with_pattern
from ebbwatch.runtime import materialize, create_small_dataframe

ALL_SEGMENTS = "ALL"

# Floating-point tolerance within which mean distances and scores are treated as equal.
TIE_TOLERANCE = 1e-9


def _silhouette_score() -> Column:
    """Build the score column: 0 for a singleton segment, null if there is no other segment."""
    own_distance = F.col("own_distance")
    nearest_distance = F.col("nearest_distance")
    score = ratio_or_zero(
        nearest_distance - own_distance, F.greatest(own_distance, nearest_distance)
    )
    return F.when(nearest_distance.isNotNull(), score).alias("silhouette")


def mean_silhouette() -> Column:
    """Return an aggregate for the mean score, weighted by ``points`` and rounded to 3 decimals."""
    return round_even(F.sum(F.col("points") * F.col("silhouette")) / F.sum("points"), 3)


def count_patterns(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``points`` per segment and indicator pattern."""
    groups = with_pattern(features).groupBy(*by, "segment", "pattern")
    return groups.agg(F.count("*").alias("points"))


def score_patterns(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add exact distances and scores to pattern counts, scoring each ``by`` group independently.

    A group has at most 84 patterns per segment regardless of its contact count, so it fits in one
    array. Scaling is not needed, as it only affects indicators that do not contribute to distances.
    """
    member = F.struct("segment", "pattern", "points")
    members = F.col("members")
    own_segment = F.col("segment")

    def compute_mean_distance(segment: Column, excluded_points: int = 0) -> Column:
        segment_members = F.filter(members, lambda other: other.segment == segment)
        total_distance = F.aggregate(
            segment_members,
            F.lit(0.0),
            lambda acc, other: acc
            + other.points
            * F.sqrt(F.bit_count(other.pattern.bitwiseXOR(F.col("pattern")))),
        )
        size = F.aggregate(
            segment_members.points, F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        return F.try_divide(total_distance, size - excluded_points)

    candidates = F.transform(
        F.array_remove(F.array_distinct(members.segment), own_segment),
        lambda name: F.struct(
            name.alias("segment"), compute_mean_distance(name).alias("distance")
        ),
    )
    min_distance = F.array_min(F.col("rivals.distance"))
    tied = F.filter(
        "rivals", lambda candidate: candidate.distance <= min_distance + TIE_TOLERANCE
    )
    return (
        counts.groupBy(*by)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("*", F.inline(members))
        .withColumns(
            {
                "own_distance": compute_mean_distance(own_segment, excluded_points=1),
                "rivals": candidates,
            }
        )
        .withColumns(
            {
                "nearest_segment": F.array_min(tied.segment),
                "nearest_distance": min_distance,
            }
        )
        .select("*", _silhouette_score())
        .drop("members", "rivals")
    )


def summarize_silhouette(scores: DataFrame) -> DataFrame:
    """Return the point count and mean score per segment, always including an overall row."""
    placeholder_df = create_small_dataframe(
        scores.sparkSession, [[ALL_SEGMENTS]], "segment string"
    )
    return (
        scores.select(
            "points",
            "silhouette",
            F.array("segment", F.lit(ALL_SEGMENTS)).alias("rows"),
        )
        .withColumn("segment", F.explode("rows"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("segment")
        .agg(total("points").alias("row_count"), mean_silhouette().alias("silhouette"))
    )


def silhouette(features: DataFrame) -> DataFrame:
    """Compute the exact silhouette summary for engaged contacts using the model's indicators.

    See :func:`summarize_silhouette` for the output.
    """
    return summarize_silhouette(
        score_patterns(count_patterns(filter_engaged(features)))
    )


def compute_silhouette_by_group(features: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's row, engaged row and segment counts and exact overall silhouette."""
    counts = materialize(count_patterns(features, by))
    scores = score_patterns(filter_engaged(counts), by).withColumn(
        "scored", F.col("segment")
    )
    unengaged_counts = counts.where(~is_engaged()).select(
        *by, F.col("points").alias("idle_rows")
    )
    return (
        scores.unionByName(unengaged_counts, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            (total("points") + total("idle_rows")).alias("row_count"),
            total("points").alias("engaged_rows"),
            F.size(F.collect_set("scored")).alias("segments"),
            mean_silhouette().alias("silhouette"),
        )
    )


def find_misassigned_contacts(features: DataFrame) -> DataFrame:
    """Return engaged contacts that are closer on average to another segment than to their own."""
    engaged = filter_engaged(features)
    scores = materialize(score_patterns(count_patterns(engaged)))
    negative_scores = F.broadcast(scores.where(F.col("silhouette") < -TIE_TOLERANCE))
    score_columns = [
        "nearest_segment",
        "own_distance",
        "nearest_distance",
        "silhouette",
    ]
    misassigned = with_pattern(engaged).join(negative_scores, ["segment", "pattern"])
    return misassigned.select("contact_id", "segment", *score_columns)
