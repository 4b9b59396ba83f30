"""Features, batch metadata and segment migration for contacts scored by an external model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.engagement import (
    NOT_ENGAGED,
    bucket_binary,
    bucket_graded,
    capped_ratio,
    decode_segment,
    engagement_ratio,
)
from ebbwatch.functions.labels import report_period
from ebbwatch.operators.profiling import any_null, source_profile

SHARED_COUNTS = (
    "email_sent",
    "meeting_invited",
    "webinar_invited",
    "module_started",
    "remote_calls",
    "face_to_face_app",
)
CHANNELS = ("email", "meeting", "event", "learning")
RATIOS = tuple(f"{channel}_engagement" for channel in CHANNELS)
BUCKETS = tuple(f"{channel}_bucket" for channel in CHANNELS)
MONITORED_FEATURES = (*SHARED_COUNTS, *RATIOS)

FIRST_APPEARANCE = "NEW"


def with_segment(scored: DataFrame) -> DataFrame:
    """Add the ``segment`` column, decoded from ``label``."""
    return scored.withColumn("segment", decode_segment(F.col("label")))


def with_ratios(scored: DataFrame) -> DataFrame:
    """Add the four ``RATIOS``, which are stored in the training data but not in scored batches."""

    def response_rate(offered_col: str, responded_col: str) -> Column:
        return engagement_ratio(F.col(offered_col), F.col(responded_col))

    return scored.withColumns(
        {
            "email_engagement": response_rate("email_sent", "email_opened"),
            "meeting_engagement": response_rate("meeting_invited", "meeting_attended"),
            "event_engagement": response_rate("webinar_invited", "webinar_attended"),
            "learning_engagement": capped_ratio(F.col("module_started")),
        }
    )


def engagement_features(scored: DataFrame) -> DataFrame:
    """Add the segment, ``RATIOS`` and ``BUCKETS``. Email buckets are graded; others are binary."""
    buckets = {
        bucket: (bucket_graded if channel == "email" else bucket_binary)(F.col(ratio))
        for channel, ratio, bucket in zip(CHANNELS, RATIOS, BUCKETS, strict=True)
    }
    return with_ratios(with_segment(scored)).withColumns(buckets)


def is_engaged() -> Column:
    """Return whether the contact was assigned to a cluster. Unknown segments count as engaged."""
    return ~F.col("segment").eqNullSafe(NOT_ENGAGED)


def filter_engaged(contacts: DataFrame) -> DataFrame:
    """Drop the contacts that the model did not assign to a cluster."""
    return contacts.where(is_engaged())


def latest_batch(history: DataFrame) -> DataFrame:
    """Filter to the latest scoring date, which is collected first to enable predicate pushdown."""
    [latest_date] = history.agg(F.max("execution_date")).first()
    return history.where(F.col("execution_date") == F.lit(latest_date))


def batch_metadata(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return a batch's earliest date, lowest model version on that date, and report period."""
    earliest = F.min(F.struct("execution_date", "model_version"))
    scoring_runs = scored.select(
        *group_cols, "execution_date", "model_version"
    ).distinct()
    return scoring_runs.groupBy(*group_cols).agg(
        earliest["execution_date"].alias("batch_date"),
        earliest["model_version"].alias("model_version"),
        report_period(earliest["execution_date"]).alias("report_period"),
    )


def engagement_source_profile(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Profile both inputs per tenant: size, countries, incomplete rows and scoring dates."""
    combined = baseline.withColumn("side", F.lit("baseline")).unionByName(
        current.withColumn("side", F.lit("current")), allowMissingColumns=True
    )
    group_cols = ["side", "tenant"]
    sums = {
        "row_count": F.lit(1),
        "incomplete_rows": any_null(SHARED_COUNTS).cast("int"),
    }
    profile = source_profile(combined, group_cols, "execution_date", "contact_id", sums)
    return profile.join(batch_metadata(combined, group_cols), group_cols).select(
        *group_cols,
        "row_count",
        F.col("entities").alias("contacts"),
        "countries",
        "incomplete_rows",
        "first_execution_date",
        "last_execution_date",
        "model_version",
    )


def segment_migration(scored: DataFrame) -> DataFrame:
    """Count contacts per scoring date and segment transition, with their share of ``from_segment``.

    Conflicting rows for a contact and date are deduplicated to the alphabetically first segment.
    """
    assignments = (
        with_segment(scored)
        .select("contact_id", "execution_date", "segment")
        .distinct()
    )
    window = Window.partitionBy("contact_id").orderBy("execution_date", "segment")
    is_first_of_day = (
        ~F.lag("execution_date").over(window).eqNullSafe(F.col("execution_date"))
    )
    transitions = (
        assignments.withColumn("stands", is_first_of_day)
        .where("stands")
        .withColumn(
            "from_segment", F.lag("segment", default=FIRST_APPEARANCE).over(window)
        )
        .groupBy("execution_date", "from_segment", F.col("segment").alias("to_segment"))
        .agg(F.count("*").alias("contacts"))
    )
    segment_total = F.sum("contacts").over(
        Window.partitionBy("execution_date", "from_segment")
    )
    return transitions.withColumn("share", F.col("contacts") / segment_total)
