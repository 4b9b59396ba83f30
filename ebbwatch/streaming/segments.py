"""Streaming jobs for scored contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.contacts import with_ratios, with_segment
from ebbwatch.operators.segments import evaluate_segment_health, aggregate_segment_stats
from ebbwatch.sources.versioned import AppendTable, KeyedTable
from ebbwatch.streaming.job import StreamJob


class SegmentHealth(StreamJob):
    """Evaluate segment rules and model health per scoring date.

    The state holds one aggregate per date and segment. All dates are re-evaluated after each
    batch, so statuses computed from partial data are superseded.
    """

    name = "segment-health"
    output_mode = "complete"
    BY = ("execution_date",)
    SCHEMA = (
        "execution_date date, segment string, segment_size bigint, min_email_sent bigint, "
        "partial_pct double, full_pct double, learning_pct double, status string, "
        "model_performance string"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.health = AppendTable(spark, f"{self.folder}/health", self.SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return aggregate_segment_stats(with_ratios(with_segment(source_df)), self.BY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.health.write(batch_id, evaluate_segment_health(batch_df, self.BY))

    def result(self) -> DataFrame:
        return self.health.read_latest()


class ContactSegments(StreamJob):
    """Track each contact's latest segment, even if scoring batches arrive out of order.

    Ties on the latest date are broken by segment, then by model version, both ascending.
    """

    name = "contact-segments"
    output_mode = "update"
    large_state = True
    SCHEMA = (
        "contact_id bigint, segment string, model_version string, first_scored date, "
        "last_scored date"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.contacts = KeyedTable(
            spark, f"{self.folder}/contacts", self.SCHEMA, ["contact_id"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        latest_record = F.min(
            F.struct(-F.unix_date("execution_date"), "segment", "model_version")
        )
        return (
            with_segment(source_df)
            .groupBy("contact_id")
            .agg(
                latest_record["segment"].alias("segment"),
                latest_record["model_version"].alias("model_version"),
                F.min("execution_date").alias("first_scored"),
                F.max("execution_date").alias("last_scored"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.contacts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.contacts.read()
