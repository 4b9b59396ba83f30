"""Incrementally update an RFM summary from changes to daily customer sales, without a full scan.

Each customer's row stores their purchase ``weeks`` (bounded by the number of calendar weeks),
``last_purchase_date``, total ``amount`` and ``first_week_amount``. New purchases can be applied
directly to this state. A credit can leave three things unresolved: whether its week still has any
purchases, the amount of the new first week, and the new last purchase date. Each is resolved by
reading a single week of that customer's daily sales.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.dates import week_start
from ebbwatch.functions.numeric import sum_money, ratio_or_zero
from ebbwatch.runtime import materialize

# Looks up corrected daily sales for a materialized table of ``customer_id``, ``bill_date`` keys.
DayReader = Callable[[DataFrame], DataFrame]

RUNNING_SUMMARY_SCHEMA = (
    "customer_id bigint, weeks array<date>, last_purchase_date date, amount decimal(38,2), "
    "first_week_amount decimal(38,2)"
)


def _aggregate_by_week(daily_sales: DataFrame, *aggregates: Column) -> DataFrame:
    week = week_start(F.col("bill_date")).alias("week")
    return daily_sales.groupBy("customer_id", week).agg(
        sum_money("amount").alias("amount"), *aggregates
    )


def initialize_summary(daily_sales: DataFrame) -> DataFrame:
    """Build the running summary from daily customer sales, aggregated across countries."""
    weekly_df = _aggregate_by_week(daily_sales, F.max("bill_date").alias("bill_date"))
    return weekly_df.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("week")).alias("weeks"),
        F.max("bill_date").alias("last_purchase_date"),
        sum_money("amount").alias("amount"),
        F.min_by("amount", "week").alias("first_week_amount"),
    )


def apply_summary_corrections(
    summary: DataFrame, corrections: DataFrame, read_days: DayReader
) -> DataFrame:
    """Apply the signed daily deltas in ``corrections`` and return the affected customers' rows.

    ``summary`` must contain their previous rows. Customers with no purchases left get empty ``weeks``.
    """
    changes_df = _changes(corrections, read_days).join(summary, "customer_id", "left")
    partial_summary = materialize(
        changes_df.select("customer_id", *_corrected_summary_columns())
    )
    unresolved_weeks = F.array(
        F.when(F.col("first_week_amount").isNull(), F.array_min("weeks")),
        F.when(F.col("last_purchase_date").isNull(), F.array_max("weeks")),
    )
    lookup_keys = partial_summary.select(
        "customer_id", F.explode(F.array_distinct(unresolved_weeks)).alias("week")
    )
    lookup_summary = initialize_summary(_read_days_for_weeks(lookup_keys, read_days))

    def resolve_column(name: str) -> Column:
        return F.coalesce(f"known.{name}", f"read.{name}").alias(name)

    joined_df = partial_summary.alias("known").join(
        lookup_summary.alias("read"), "customer_id", "left"
    )
    return joined_df.select(
        "customer_id",
        "known.weeks",
        resolve_column("last_purchase_date"),
        "known.amount",
        resolve_column("first_week_amount"),
    )


def summary_to_spans(summary: DataFrame) -> DataFrame:
    """Convert a running summary to the output schema of :func:`.rfm.compute_purchase_spans`."""
    frequency = (F.size("weeks") - 1).cast("bigint")
    repeat_amount = (F.col("amount") - F.col("first_week_amount")).cast("double")
    return summary.select(
        "customer_id",
        F.array_min("weeks").alias("first_week"),
        "last_purchase_date",
        frequency.alias("frequency"),
        ratio_or_zero(repeat_amount, frequency).alias("monetary_value"),
    )


def _read_days_for_weeks(week_keys: DataFrame, read_days: DayReader) -> DataFrame:
    """Read the daily sales for each ``customer_id`` and ``week``, skipping null weeks."""
    dates = F.explode(F.sequence("week", F.date_add("week", 6))).alias("bill_date")
    return read_days(materialize(week_keys.select("customer_id", dates)))


def _changes(corrections: DataFrame, read_days: DayReader) -> DataFrame:
    """Compute each customer's weekly amount deltas and the weeks with no remaining purchases."""
    bill_date = F.col("bill_date")
    is_credit = F.col("amount") < 0
    weekly_deltas = _aggregate_by_week(
        corrections,
        F.max(F.when(~is_credit, bill_date)).alias("bought_on"),
        F.max(F.when(is_credit, bill_date)).alias("credited_on"),
    )
    is_credit_only = F.col("bought_on").isNull()
    remaining_sales = _aggregate_by_week(
        _read_days_for_weeks(weekly_deltas.where(is_credit_only), read_days)
    )
    weekly_deltas = weekly_deltas.join(
        remaining_sales.withColumnRenamed("amount", "left"),
        ["customer_id", "week"],
        "left",
    )
    is_fully_credited = is_credit_only & F.col("left").isNull()
    return weekly_deltas.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "amount"))).alias(
            "added_by_week"
        ),
        F.collect_list(F.when(is_fully_credited, F.col("week"))).alias("emptied"),
        F.max("bought_on").alias("bought_on"),
        F.max("credited_on").alias("credited_on"),
        sum_money("amount").alias("added"),
    )


def _corrected_summary_columns() -> list[Column]:
    """Return summary columns with :func:`_changes` applied; null where a daily lookup is needed."""
    prior_weeks = F.coalesce("weeks", F.array())
    weeks = F.array_except(
        F.array_union(prior_weeks, F.map_keys("added_by_week")), "emptied"
    )

    first_week = F.array_min(weeks)
    first_week_delta = F.coalesce(
        F.try_element_at("added_by_week", first_week), F.lit(0)
    )
    is_same_week = first_week == F.array_min(prior_weeks)
    is_new_week = ~F.array_contains(prior_weeks, first_week)
    first_week_base = F.when(is_same_week, F.col("first_week_amount")).when(
        is_new_week, 0
    )

    last_date = F.greatest("last_purchase_date", "bought_on")
    is_last_date_known = last_date.eqNullSafe(
        F.col("bought_on")
    ) | ~last_date.eqNullSafe(F.col("credited_on"))
    return [
        F.sort_array(weeks).alias("weeks"),
        F.when(is_last_date_known, last_date).alias("last_purchase_date"),
        (F.coalesce("amount", F.lit(0)) + F.col("added")).alias("amount"),
        (first_week_base + first_week_delta).alias("first_week_amount"),
    ]
