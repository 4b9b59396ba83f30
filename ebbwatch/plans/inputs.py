"""Shared inputs, defaults and setup helpers for the query modules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.fraud import MODEL_NAME
from ebbwatch.jobs.ledger import Ledger
from ebbwatch.operators.forest import ForestSettings
from ebbwatch.operators.invoices import purchases_before
from ebbwatch.operators.payments import is_usable
from ebbwatch.operators.tenants import Tenants, filter_by_tenant_ownership
from ebbwatch.operators.validation import Holdout
from ebbwatch.runtime import new_scratch_folder
from ebbwatch.sources.models import save_model
from ebbwatch.sources.sinks import ParquetSink
from ebbwatch.sources.tables import read_table

# Default run timestamp. Queries never read the system clock, so their results are reproducible.
RUN_TIME = datetime(2025, 1, 15, 6)
# Month-end close timestamp for the month containing RUN_TIME.
CLOSE_TIME = datetime(2025, 2, 5, 6)

# Analysis queries default to a small random forest; the training job fits the full-size model.
SMALL_FOREST_SETTINGS = ForestSettings(trees=30)


def read_tenants(spark: SparkSession, data_dir: str) -> Tenants:
    """Read the tenants and their configured countries."""
    return Tenants.from_config(read_table(spark, data_dir, "tenant_config"))


def create_parquet_sinks(tenants: Tenants, output_dir: str) -> dict[str, ParquetSink]:
    """Create a Parquet sink per tenant, numbered because tenant names may not be path-safe."""
    return {
        name: ParquetSink(f"{output_dir}/report-{n}")
        for n, name in enumerate(tenants.names, 1)
    }


def initialize_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Create a new ledger seeded with the invoice lines."""
    ledger = Ledger(spark, new_scratch_folder(spark, "ledger"))
    ledger.open(read_table(spark, data_dir, "invoice_lines"))
    return ledger


def read_owned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines whose country is configured for their tenant."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return filter_by_tenant_ownership(lines, read_tenants(spark, data_dir))


def read_purchases(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read invoices with a positive net amount dated before the month containing ``as_of``."""
    return purchases_before(read_owned_lines(spark, data_dir), as_of)


def read_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled card payments whose features are all finite."""
    payments = read_table(spark, data_dir, "card_transactions")
    return payments.where(is_usable(payments))


def train_and_save(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings,
    model_dir: str | None = None,
) -> str:
    """Fit a forest on the training split, save it as ``MODEL_NAME`` and return the model directory."""
    model_dir = model_dir or new_scratch_folder(spark, "fraud-models")
    save_model(
        spark,
        Holdout(read_valid_payments(spark, data_dir), settings).model,
        model_dir,
        MODEL_NAME,
    )
    return model_dir
