"""Queries that run each streaming job over all available files and return its output table.

Pass the same ``folder`` again to resume and process only new files. Each job writes to its own
subfolder, so multiple jobs can share one ``folder``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.fraud import MODEL_NAME
from ebbwatch.plans.inputs import (
    SMALL_FOREST_SETTINGS,
    RUN_TIME,
    read_tenants,
    train_and_save,
)
from ebbwatch.runtime import new_scratch_folder
from ebbwatch.schemas import CARD_FEATURES
from ebbwatch.sources.tables import read_table, stream_table
from ebbwatch.streaming.billing import BillingIngest
from ebbwatch.streaming.cards import CardDrift, FraudScoring
from ebbwatch.streaming.sales import CustomerSummary, InvoiceTotals
from ebbwatch.streaming.segments import ContactSegments, SegmentHealth


def _resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_folder(spark, "stream")


def stream_billing_file_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate daily totals per country from incoming CSV exports, skipping duplicate files."""
    job = BillingIngest(
        spark, _resolve_output_folder(spark, folder), read_tenants(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "billing_files"))


def stream_invoice_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each invoice's net total as its lines arrive."""
    job = InvoiceTotals(
        spark, _resolve_output_folder(spark, folder), read_tenants(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "invoice_lines"))


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: date = RUN_TIME,
) -> DataFrame:
    """Build the churn model's RFM summary, excluding purchases cancelled by late credits."""
    job = CustomerSummary(
        spark,
        _resolve_output_folder(spark, folder),
        read_tenants(spark, data_dir),
        as_of,
    )
    return job.catch_up(stream_table(spark, data_dir, "invoice_lines"))


def stream_segment_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute segment sizes, rule checks and model health for each scoring date."""
    job = SegmentHealth(spark, _resolve_output_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "engagement_history"))


def stream_contact_segment_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each contact's latest segment, handling out-of-order scoring batches."""
    job = ContactSegments(spark, _resolve_output_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "engagement_history"))


def stream_card_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the daily drift of card payments from the fraud model's training data."""
    baseline_df = read_table(spark, data_dir, "card_transactions")
    job = CardDrift(
        spark, _resolve_output_folder(spark, folder), baseline_df, CARD_FEATURES
    )
    return job.catch_up(stream_table(spark, data_dir, "card_feed"))


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Count payments and alerts per hour. If ``models`` is unset, the first run trains a model."""
    output_folder = _resolve_output_folder(spark, folder)
    models = models or FraudScoring.pinned_models(spark, output_folder)
    models = models or train_and_save(
        spark, data_dir, SMALL_FOREST_SETTINGS, f"{output_folder}/models"
    )
    job = FraudScoring(spark, output_folder, models, MODEL_NAME)
    return job.catch_up(stream_table(spark, data_dir, "card_feed"))
