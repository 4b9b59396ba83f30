"""Queries on the CSV exports in the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import billing as job
from ebbwatch.jobs.month_close import compute_invoice_changes
from ebbwatch.operators import billing
from ebbwatch.plans.inputs import CLOSE_TIME, initialize_ledger, read_tenants
from ebbwatch.runtime import new_scratch_folder
from ebbwatch.sources.tables import read_table


def billing_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into one typed table and return it, quarantining malformed records."""
    return job.load(
        read_table(spark, data_dir, "billing_files"),
        new_scratch_folder(spark, "billing"),
    )


def billing_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's ingestion status, record counts and whether it is a duplicate."""
    return billing.audit_files(read_table(spark, data_dir, "billing_files"))


def billing_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by tenant and reason so that the exports can be fixed."""
    records = billing.parse_records(read_table(spark, data_dir, "billing_files"))
    return billing.rejection_summary(records)


def ledger_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices created, changed, re-dated or cancelled by ingesting landed exports."""
    ledger = initialize_ledger(spark, data_dir)
    ledger.add_files(read_table(spark, data_dir, "billing_files"), CLOSE_TIME)
    return compute_invoice_changes(ledger, read_tenants(spark, data_dir), CLOSE_TIME)
