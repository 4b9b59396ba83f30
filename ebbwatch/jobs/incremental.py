"""Persisted tables that are updated incrementally on each load instead of being rebuilt."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import running_rfm
from ebbwatch.operators.customers import observation_end
from ebbwatch.operators.invoices import (
    DAY_KEY,
    INVOICE_KEY,
    daily_sales,
    invoice_rollup,
    is_positive,
    positive_invoices,
)
from ebbwatch.operators.rfm import MODEL_INPUTS, add_recency_and_tenure
from ebbwatch.runtime import materialize
from ebbwatch.schemas import CUSTOMER_DAYS_SCHEMA, INVOICES_SCHEMA
from ebbwatch.sources.versioned import AppendTable, KeyedTable

# Bill numbers are usually sequential, so a load touches few blocks of 2^16 numbers.
BILL_BLOCK_BITS = 16
CUSTOMER_BLOCK_BITS = 10


class PurchaseHistory:
    """Persisted daily sales per customer, with the invoice totals needed to correct them.

    A late-arriving line can change an invoice's amount or date, or cancel it. Each affected invoice
    is therefore subtracted from its old day and added to its new one. Earlier lines are never read.
    Invoices are range-partitioned by bill number and daily sales by date and customer, so a load
    scans only the partitions containing its bills and days. For each load after the first,
    ``corrections`` stores the deltas applied to each day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.invoices = KeyedTable(
            spark,
            f"{folder}/invoices",
            INVOICES_SCHEMA,
            INVOICE_KEY,
            range_by="bill_number",
        )
        partitioning = {"range_by": "customer_id", "dated_by": "bill_date"}
        self.daily = KeyedTable(
            spark,
            f"{folder}/daily_sales",
            CUSTOMER_DAYS_SCHEMA,
            DAY_KEY,
            **partitioning,
        )
        self.corrections = AppendTable(
            spark, f"{folder}/corrections", CUSTOMER_DAYS_SCHEMA
        )

    def merge(self, load: int, lines: DataFrame) -> None:
        """Merge new invoice lines. Load numbers must increase; already merged loads are skipped."""
        merged_loads = self.daily.loads()
        if load in merged_loads:
            return
        if self.invoices.loads(before=load) != self.daily.loads(before=load):
            raise ValueError(
                f"an earlier load was stopped halfway; repeat it before load {load}"
            )
        if merged_loads:
            self._correct(load, materialize(invoice_rollup(lines).drop("line_count")))
        else:
            self.invoices.upsert(load, invoice_rollup(lines))
            self.daily.upsert(
                load, daily_sales(positive_invoices(self.invoices.read()))
            )

    def _correct(self, load: int, deltas: DataFrame) -> None:
        bill_block = F.shiftright("bill_number", BILL_BLOCK_BITS)
        old_totals = materialize(
            self.invoices.lookup(deltas.select(*INVOICE_KEY), load, bill_block)
        )
        new_totals = materialize(
            invoice_rollup(old_totals.unionByName(deltas)).drop("line_count")
        )
        self.invoices.upsert(load, new_totals)

        reversals = positive_invoices(old_totals).withColumns(
            {"amount": -F.col("amount"), "units": -F.col("units")}
        )
        self.corrections.write(
            load, daily_sales(positive_invoices(new_totals).unionByName(reversals))
        )
        corrections = self.corrections.read_loads([load]).drop("load")
        existing_df = self.daily.lookup(
            corrections.select(*DAY_KEY), load, F.col("bill_date")
        )
        corrected_df = daily_sales(existing_df.unionByName(corrections))
        self.daily.upsert(load, corrected_df, delete_when=~is_positive())


class SummaryTable:
    """Persisted RFM summary for the churn model, updated together with a purchase history.

    A load reads the summary rows of customers whose daily sales change. From their history it reads
    only the weeks that need rechecking after a credit, regardless of how many years are stored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.history = PurchaseHistory(spark, folder)
        schema = running_rfm.RUNNING_SUMMARY_SCHEMA
        key = "customer_id"
        self._rows = KeyedTable(spark, f"{folder}/summary", schema, [key], range_by=key)

    def merge(self, load: int, lines: DataFrame) -> None:
        """Merge new invoice lines. Load numbers must increase; already merged loads are skipped."""
        merged_loads = self._rows.loads()
        if load in merged_loads:
            return
        if self.history.daily.loads(before=load) != self._rows.loads(before=load):
            raise ValueError(
                f"an earlier load was stopped halfway; repeat it before load {load}"
            )
        self.history.merge(load, lines)
        if not merged_loads:
            self._rows.upsert(
                load, running_rfm.initialize_summary(self.history.daily.read())
            )
            return
        corrections = self.history.corrections.read_loads([load])
        affected_ids = materialize(corrections.select("customer_id").distinct())
        existing_df = self._rows.lookup(
            affected_ids, load, F.shiftright("customer_id", CUSTOMER_BLOCK_BITS)
        )
        read_days = partial(self.history.daily.lookup, block=F.col("bill_date"))
        corrected_df = running_rfm.apply_summary_corrections(
            existing_df, corrections, read_days
        )
        self._rows.upsert(load, corrected_df, delete_when=F.size("weeks") == 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current summary, or the snapshot preceding load ``before``.

        Tenure depends on all customers' purchases, so it is derived on read rather than stored.
        """
        spans = running_rfm.summary_to_spans(self._rows.read(before))
        summary = add_recency_and_tenure(
            spans, observation_end(spans, "last_purchase_date")
        )
        return summary.select(
            "customer_id", "last_purchase_date", *MODEL_INPUTS, "monetary_value"
        )


class ScoreTable:
    """The latest churn score per customer, even when runs arrive out of order."""

    SCORES = ("churn_probability", "expected_purchases")
    SCHEMA = (
        "customer_id bigint, cutoffs array<date>, churn_probability double, "
        "expected_purchases double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.SCHEMA, ["customer_id"])

    def upsert(self, cutoff: date, scores: DataFrame) -> None:
        """Upsert the scores of the run at ``cutoff`` without overwriting those of a later run."""
        cutoffs = F.array(F.lit(cutoff)).alias("cutoffs")
        updates_df = scores.select("customer_id", cutoffs, *self.SCORES)
        previous_loads = self._table.loads()
        if previous_loads:
            run_df = materialize(updates_df)
            updates_df = self._combine(
                run_df, self._table.lookup(run_df.select("customer_id"))
            )
        self._table.upsert(max(previous_loads, default=-1) + 1, updates_df)

    def read(self) -> DataFrame:
        """Return each customer's latest scores, first and last cutoff, and run count."""
        return self._table.read().select(
            "customer_id",
            F.array_min("cutoffs").alias("first_cutoff"),
            F.array_max("cutoffs").alias("last_cutoff"),
            F.size("cutoffs").alias("runs"),
            *self.SCORES,
        )

    def _combine(self, run_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, skipping customers that already have this run's cutoff."""
        joined_df = run_df.alias("run").join(
            stored_df.alias("stored"), "customer_id", "left"
        )
        cutoff = F.col("run.cutoffs")[0]
        stored_cutoffs = F.coalesce("stored.cutoffs", F.array())
        is_stale = cutoff < F.array_max(stored_cutoffs)
        return joined_df.where(~F.array_contains(stored_cutoffs, cutoff)).select(
            "customer_id",
            F.array_append(stored_cutoffs, cutoff).alias("cutoffs"),
            *(
                F.when(is_stale, F.col(f"stored.{name}"))
                .otherwise(F.col(f"run.{name}"))
                .alias(name)
                for name in self.SCORES
            ),
        )
