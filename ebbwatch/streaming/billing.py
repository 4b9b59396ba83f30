"""Streaming ingestion of CSV billing exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.jobs.billing import ExportStore
from ebbwatch.operators import billing
from ebbwatch.operators.invoices import sales_totals
from ebbwatch.operators.tenants import Tenants, filter_by_tenant_ownership
from ebbwatch.sources.versioned import AppendTable
from ebbwatch.streaming.job import StreamJob


class BillingIngest(StreamJob):
    """Ingest deduplicated files into typed records, a quarantine and running daily totals."""

    name = "billing-files"
    DAY = ("tenant", "country", "bill_date")
    TOTALS_SCHEMA = (
        "tenant string, country string, bill_date date, line_count bigint, "
        "amount decimal(38,2), units decimal(38,2)"
    )

    def __init__(self, spark: SparkSession, output: str, tenants: Tenants):
        super().__init__(spark, output)
        self.tenants = tenants
        self.exports = ExportStore(spark, self.folder)
        self.totals = AppendTable(
            spark, f"{self.folder}/daily_totals", self.TOTALS_SCHEMA
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.where(billing.is_export())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.exports.add(batch_id, batch_df)
        accepted_df = billing.accepted_records(
            self.exports.records.read_loads([batch_id])
        )
        self.totals.write(batch_id, self._totals_with(accepted_df, batch_id))

    def result(self) -> DataFrame:
        return self.totals.read_latest()

    def accepted(self) -> DataFrame:
        """Return the accepted, typed records from all files ingested so far."""
        return billing.accepted_records(self.exports.records.read())

    def quarantine(self) -> DataFrame:
        """Return the rejected records from all files ingested so far."""
        return billing.rejected_records(self.exports.records.read())

    def _totals_with(self, accepted_df: DataFrame, batch_id: int) -> DataFrame:
        lines_df = filter_by_tenant_ownership(accepted_df, self.tenants).dropna(
            subset=["bill_date"]
        )
        previous_totals_df = self.totals.read_latest(before=batch_id)
        increments_df = lines_df.withColumn("line_count", F.lit(1)).select(
            *previous_totals_df.columns
        )
        return (
            increments_df.union(previous_totals_df)
            .groupBy(*self.DAY)
            .agg(F.sum("line_count").alias("line_count"), *sales_totals())
        )
