"""Recency, frequency and monetary (RFM) features for the churn model.

Purchases are aggregated into Monday-to-Sunday weeks. For each customer:

- ``frequency`` is the number of purchase weeks after the first;
- ``recency`` is the number of weeks from the first purchase week to the last;
- ``tenure`` is the number of weeks from the first purchase week to the last observation week;
- ``monetary_value`` is the mean amount of the purchase weeks after the first, or 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.dates import week_start, weeks_between
from ebbwatch.functions.numeric import sum_money, ratio_or_zero
from ebbwatch.operators.customers import observation_end
from ebbwatch.operators.invoices import (
    INVOICE_KEY,
    has_required_keys,
    positive_invoices,
)
from ebbwatch.runtime import materialize

MODEL_INPUTS = ("frequency", "recency", "tenure")
RFM_COLUMNS = ("customer_id", *MODEL_INPUTS, "monetary_value")

# Minimum purchase history for a customer to be included in training and scoring.
MIN_FREQUENCY = 3
MIN_RECENCY_WEEKS = 12


def _purchase_week_aggregates() -> list[Column]:
    """Return aggregates over a customer's weekly rows, each dated by its latest ``bill_date``."""
    return [
        week_start(F.min("bill_date")).alias("first_week"),
        F.max("bill_date").alias("last_purchase_date"),
        (F.count("*") - 1).alias("frequency"),
    ]


def compute_purchase_spans(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RFM fields that depend only on each customer's own purchases."""
    weekly_df = purchases.groupBy(
        *by, "customer_id", week_start(F.col("bill_date")).alias("week")
    ).agg(F.max("bill_date").alias("bill_date"), sum_money("amount").alias("amount"))
    repeat_amount = (F.sum("amount") - F.min_by("amount", "week")).cast("double")
    return weekly_df.groupBy(*by, "customer_id").agg(
        *_purchase_week_aggregates(),
        ratio_or_zero(repeat_amount, F.count("*") - 1).alias("monetary_value")
    )


def add_recency_and_tenure(spans: DataFrame, end_date: Column) -> DataFrame:
    """Add ``recency``, ``tenure`` and ``weeks_since_last`` to purchase spans."""
    first_week = F.col("first_week")
    last_purchase = F.col("last_purchase_date")
    return spans.withColumns(
        {
            "recency": weeks_between(first_week, week_start(last_purchase)),
            "tenure": weeks_between(first_week, week_start(end_date)),
            "weeks_since_last": weeks_between(last_purchase, end_date),
        }
    ).drop("first_week")


def compute_rfm_summary(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``RFM_COLUMNS``, ``last_purchase_date`` and ``weeks_since_last`` per customer.

    With ``by``, customers are summarized separately per group, using the same observation end date.
    """
    spans = materialize(compute_purchase_spans(purchases, by))
    return add_recency_and_tenure(spans, observation_end(spans, "last_purchase_date"))


def is_repeat_customer() -> Column:
    """Return whether a customer has purchases in more than one week."""
    return F.col("frequency") > 0


def is_eligible(
    min_frequency: int = MIN_FREQUENCY, min_recency: int = MIN_RECENCY_WEEKS
) -> Column:
    """Return whether a customer has enough purchase history for the model."""
    return (F.col("frequency") >= min_frequency) & (F.col("recency") >= min_recency)


def filter_repeat_customers(rfm: DataFrame) -> DataFrame:
    """Drop customers with only one purchase week."""
    return rfm.where(is_repeat_customer())


def filter_eligible_customers(
    rfm: DataFrame,
    min_frequency: int = MIN_FREQUENCY,
    min_recency: int = MIN_RECENCY_WEEKS,
) -> DataFrame:
    """Keep customers eligible for training and scoring, including dormant ones."""
    return rfm.where(is_eligible(min_frequency, min_recency))


def _build_invoice_versions(
    lines: DataFrame, cutoffs: Sequence[date], as_loaded: bool
) -> DataFrame:
    """Build invoice versions, each valid for the cutoff index range [``since``, ``until``)."""

    def is_visible_at(cutoff: date) -> Column:
        is_billed = F.col("bill_date") < F.lit(cutoff)
        return (
            is_billed & (F.col("loaded_at").cast("date") <= F.lit(cutoff))
            if as_loaded
            else is_billed
        )

    valid_from = F.coalesce(
        *(F.when(is_visible_at(cutoff), index) for index, cutoff in enumerate(cutoffs))
    )
    invoice_deltas = (
        lines.where(has_required_keys() & is_visible_at(cutoffs[-1]))
        .groupBy(*INVOICE_KEY, valid_from.alias("since"))
        .agg(F.max("bill_date").alias("bill_date"), F.sum("amount").alias("amount"))
    )
    version_window = Window.partitionBy(*INVOICE_KEY).orderBy("since")
    cumulative_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return invoice_deltas.select(
        "customer_id",
        "since",
        F.lead("since", default=len(cutoffs)).over(version_window).alias("until"),
        F.max("bill_date").over(cumulative_window).alias("bill_date"),
        F.sum("amount").over(cumulative_window).alias("amount"),
    )


def compute_rfm_history(
    lines: DataFrame, cutoffs: Sequence[date], as_loaded: bool = False
) -> DataFrame:
    """Compute a point-in-time RFM summary, without ``monetary_value``, for each ``cutoff``.

    Each snapshot uses lines dated before its cutoff; with ``as_loaded``, only those loaded by that
    day. Lines are scanned once, and each invoice has one row per change instead of one per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    purchases = positive_invoices(_build_invoice_versions(lines, cutoffs, as_loaded))

    def build_week_snapshot(cutoff_index: int) -> Column:
        is_valid = (F.col("since") <= cutoff_index) & (F.col("until") > cutoff_index)
        last_date = F.max(F.when(is_valid, F.col("bill_date")))
        return F.struct(
            F.lit(cutoffs[cutoff_index]).alias("cutoff"), last_date.alias("bill_date")
        )

    weekly_df = (
        purchases.groupBy("customer_id", week_start(F.col("bill_date")))
        .agg(F.array(*map(build_week_snapshot, range(len(cutoffs)))).alias("states"))
        .select("customer_id", F.inline("states"))
        .where(F.col("bill_date").isNotNull())
    )
    spans = materialize(
        weekly_df.groupBy("cutoff", "customer_id").agg(*_purchase_week_aggregates())
    )
    end_dates = spans.groupBy("cutoff").agg(F.max("last_purchase_date").alias("end"))
    spans_with_end = spans.join(F.broadcast(end_dates), "cutoff")
    return add_recency_and_tenure(spans_with_end, F.col("end")).drop("end")
