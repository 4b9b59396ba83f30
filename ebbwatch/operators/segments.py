"""Business rules that check whether each segment still matches its training profile.

Contacts are first aggregated into per-segment statistics that can be merged across batches or
maintained by a streaming query. ``by`` lists additional grouping columns; each group is evaluated
separately.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.engagement import SEGMENT_NAMES
from ebbwatch.functions.numeric import percentage


class SegmentRule(NamedTuple):
    """A segment's SQL misclassification predicate and the labels and columns that describe it."""

    misclassified_when: str
    described_by: Mapping[str, str]


# Thresholds from each segment's training profile, and the metrics shown in the report.
SEGMENT_RULES = {
    "DIGITAL": SegmentRule(
        "full_pct < 90 OR learning_pct > 10",
        {"EMAIL_ENG": "full_pct", "LEARNING_ENG": "learning_pct"},
    ),
    "NON_DIGITAL": SegmentRule(
        "partial_pct > 10 OR learning_pct > 10",
        {
            "REMOTE_CALLS": "remote_pct",
            "F2F_APP": "f2f_pct",
            "EMAIL_ENG": "partial_pct",
            "LEARNING_ENG": "learning_pct",
        },
    ),
    "PRO_KNOWLEDGE": SegmentRule("learning_pct < 90", {"LEARNING_ENG": "learning_pct"}),
    "SELECTIVELY_ENGAGED": SegmentRule(
        "min_email_sent < 2 OR partial_pct < 90 OR learning_pct > 10",
        {
            "MIN_EMAIL_SENT": "min_email_sent",
            "EMAIL_ENG between 0 to 1": "partial_pct",
            "LEARNING_ENG": "learning_pct",
        },
    ),
    "NOT_ENGAGED": SegmentRule(
        "partial_pct > 10 OR learning_pct > 10",
        {
            "LEARNING_ENG": "learning_pct",
            "EMAIL_ENG": "partial_pct",
            "REMOTE_CALLS": "remote_pct",
            "F2F_APP": "f2f_pct",
        },
    ),
}

# Segment status and model performance labels used in the report.
ALIGNED = "aligned with train results"
MISCLASSIFIED = "misclassified"
NOT_FORMED, WITHOUT_RULE = "not formed", "unknown"
STABLE, DROPPED = "Stable", "Dropped"

# Behaviours reported as a percentage of each segment. Null values match none of the conditions.
BEHAVIOUR_CONDITIONS = {
    "partial": "email_engagement NOT IN (0, 1)",
    "full": "email_engagement = 1",
    "learning": "learning_engagement <> 0",
    "remote": "remote_calls > 0",
    "f2f": "face_to_face_app > 0",
}

EXPECTED_SEGMENTS = tuple(SEGMENT_NAMES.values())


def count_by_segment(contacts: DataFrame) -> DataFrame:
    """Count rows per segment, sorted by descending count."""
    sizes = contacts.groupBy("segment").agg(F.count("*").alias("segment_size"))
    return sizes.orderBy(F.desc("segment_size"), "segment")


def find_missing_segments(
    contacts: DataFrame,
    by: Sequence[str] = (),
    expected: Sequence[str] = EXPECTED_SEGMENTS,
) -> DataFrame:
    """Return the expected segments that have no rows."""
    observed = contacts.select(*by, "segment").distinct()
    missing = F.array_except(F.lit(list(expected)), F.collect_list("segment")).alias(
        "absent"
    )
    return (
        observed.groupBy(*by)
        .agg(missing)
        .select(*by, F.explode("absent").alias("segment"))
    )


def aggregate_segment_stats(contacts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each segment's size, minimum emails sent and row count per behaviour."""
    return contacts.groupBy(*by, "segment").agg(
        F.count("*").alias("segment_size"),
        F.min("email_sent").alias("min_email_sent"),
        *(
            F.count_if(F.expr(condition)).alias(f"{name}_rows")
            for name, condition in BEHAVIOUR_CONDITIONS.items()
        ),
    )


def merge_segment_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up partial segment statistics to one row per ``by`` group and segment."""
    return stats.groupBy(*by, "segment").agg(
        F.sum("segment_size").alias("segment_size"),
        F.min("min_email_sent").alias("min_email_sent"),
        *(F.sum(f"{name}_rows").alias(f"{name}_rows") for name in BEHAVIOUR_CONDITIONS),
    )


def build_segment_profile(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert behaviour counts to percentages and add rows for missing expected segments."""
    metrics = F.struct(*stats.drop(*by, "segment").columns)
    stats_by_segment = F.map_from_entries(F.collect_list(F.struct("segment", metrics)))
    all_segments = F.array_union(F.lit(list(EXPECTED_SEGMENTS)), F.map_keys("formed"))
    segment_stats = F.try_element_at("formed", "segment")
    return (
        stats.groupBy(*by)
        .agg(stats_by_segment.alias("formed"))
        .withColumn("segment", F.explode(all_segments))
        .select(
            *by,
            "segment",
            F.coalesce(segment_stats["segment_size"], F.lit(0)).alias("segment_size"),
            segment_stats["min_email_sent"].alias("min_email_sent"),
            *(
                percentage(
                    segment_stats[f"{name}_rows"], segment_stats["segment_size"]
                ).alias(f"{name}_pct")
                for name in BEHAVIOUR_CONDITIONS
            ),
        )
    )


def _coalesce_if_segment_nonempty(values: Mapping[str, Column]) -> Column:
    cases = [F.when(F.col("segment") == name, value) for name, value in values.items()]
    return F.when(F.col("segment_size") > 0, F.coalesce(*cases))


def add_segment_status(
    profile: DataFrame, rules: Mapping[str, SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """Add each segment's ``status`` by evaluating its rule against the rounded percentages."""
    statuses = {
        name: F.when(F.expr(rule.misclassified_when), MISCLASSIFIED).otherwise(ALIGNED)
        for name, rule in rules.items()
    }
    fallback = F.when(F.col("segment_size") == 0, NOT_FORMED).otherwise(WITHOUT_RULE)
    return profile.withColumn(
        "status", F.coalesce(_coalesce_if_segment_nonempty(statuses), fallback)
    )


def add_segment_description(
    profile: DataFrame, rules: Mapping[str, SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """Add a ``description`` listing each segment's size and key metrics, one per line.

    The description is null for segments that are empty or have no rule.
    """

    def format_metric(label: str, column: str) -> Column:
        unit = "%" if column.endswith("_pct") else ""
        text = F.coalesce(F.col(column).cast("string"), F.lit("nan"))
        return F.concat(F.lit(f"{label}="), text, F.lit(unit))

    def build_description(rule: SegmentRule) -> Column:
        metrics = {"ClusterSize": "segment_size", **rule.described_by}
        return F.concat_ws(
            ",\n", *(format_metric(*metric) for metric in metrics.items())
        )

    descriptions = {name: build_description(rule) for name, rule in rules.items()}
    return profile.withColumn(
        "description", _coalesce_if_segment_nonempty(descriptions)
    )


def _model_performance_column(any_misclassified: Column) -> Column:
    return (
        F.when(any_misclassified, DROPPED).otherwise(STABLE).alias("model_performance")
    )


def evaluate_model_health(statuses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count misclassified segments and mark model performance as dropped if there are any."""
    misclassified_count = F.count_if(F.col("status") == MISCLASSIFIED)
    return statuses.groupBy(*by).agg(
        misclassified_count.alias("misclassified_segments"),
        _model_performance_column(misclassified_count > 0),
    )


def evaluate_segment_health(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each segment's rule metrics and status, with its group's model performance."""
    any_misclassified = F.bool_or(F.col("status") == MISCLASSIFIED).over(
        Window.partitionBy(*by)
    )
    return add_segment_status(build_segment_profile(stats, by)).select(
        *by,
        "segment",
        "segment_size",
        "min_email_sent",
        "partial_pct",
        "full_pct",
        "learning_pct",
        "status",
        _model_performance_column(any_misclassified),
    )
