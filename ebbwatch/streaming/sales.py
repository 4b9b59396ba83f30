"""Streaming jobs for invoice lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.dates import first_of_month
from ebbwatch.jobs.incremental import SummaryTable
from ebbwatch.operators.invoices import (
    INVOICE_KEY,
    closed_months,
    invoice_rollup,
    is_closed,
    has_required_keys,
)
from ebbwatch.operators.tenants import Tenants, filter_by_tenant_ownership
from ebbwatch.runtime import run_in_parallel, create_small_dataframe
from ebbwatch.schemas import INVOICES_SCHEMA
from ebbwatch.sources.versioned import AppendTable, KeyedTable
from ebbwatch.streaming.job import StreamJob


class InvoiceTotals(StreamJob):
    """Maintain net invoice totals, including open months. Batches upsert only affected invoices."""

    name = "invoice-totals"
    output_mode = "update"
    large_state = True

    def __init__(self, spark: SparkSession, output: str, tenants: Tenants):
        super().__init__(spark, output)
        self.tenants = tenants
        schema = f"{INVOICES_SCHEMA}, line_count bigint, last_loaded_at timestamp_ntz"
        self.invoices = KeyedTable(
            spark, f"{self.folder}/invoices", schema, INVOICE_KEY
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
        return invoice_rollup(
            filter_by_tenant_ownership(source_df, self.tenants), extra=[last_loaded_at]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.invoices.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.invoices.read()


class CustomerSummary(StreamJob):
    """Maintain the churn model's input for months before ``as_of``, including late-arriving lines.

    Each batch updates the daily history and summaries of the affected customers. Lines in open
    months are buffered and merged into the first batch after a restart with a later ``as_of``.
    """

    name = "customer-summary"

    def __init__(self, spark: SparkSession, output: str, tenants: Tenants, as_of: date):
        super().__init__(spark, output)
        self.tenants = tenants
        self.cutoff = first_of_month(as_of)
        self.summary = SummaryTable(spark, self.folder)
        self.history = self.summary.history
        self._open_lines = AppendTable(
            spark, f"{self.folder}/open_lines", INVOICES_SCHEMA
        )
        self._cutoffs = AppendTable(spark, f"{self.folder}/cutoffs", "cutoff date")

    def transform(self, source_df: DataFrame) -> DataFrame:
        lines_df = filter_by_tenant_ownership(source_df, self.tenants).where(
            has_required_keys()
        )
        return lines_df.select(*INVOICE_KEY, "bill_date", "amount", "units")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_cutoff, cutoff = self._settle_cutoff(batch_id)
        lines_df = closed_months(batch_df, cutoff)
        if previous_cutoff and previous_cutoff < cutoff:
            buffered_df = self._open_lines.read(batch_id).where(
                ~is_closed(previous_cutoff)
            )
            lines_df = lines_df.unionByName(closed_months(buffered_df, cutoff))
        run_in_parallel(
            self.spark,
            [
                lambda: self.summary.merge(batch_id, lines_df),
                lambda: self._open_lines.write(
                    batch_id, batch_df.where(~is_closed(cutoff))
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _settle_cutoff(self, batch_id: int) -> tuple[date | None, date]:
        """Return the previous and current cutoffs, persisting the latter so replays reuse it."""
        recent_load_ids = [
            load_id for load_id in self._cutoffs.loads() if load_id >= batch_id - 1
        ]
        cutoffs = {
            row.load: row.cutoff
            for row in self._cutoffs.read_loads(recent_load_ids).collect()
        }
        if batch_id not in cutoffs:
            cutoffs[batch_id] = max([self.cutoff, *cutoffs.values()])
            self._cutoffs.write(
                batch_id,
                create_small_dataframe(
                    self.spark, [[cutoffs[batch_id]]], "cutoff date"
                ),
            )
        return cutoffs.get(batch_id - 1), cutoffs[batch_id]
