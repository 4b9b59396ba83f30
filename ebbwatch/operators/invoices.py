"""Aggregate invoice lines into invoices and daily customer sales.

Each step aggregates before it shuffles. The first shuffle key includes the bill number to avoid
skew from large customers; after the second, a customer has at most one row per day and country.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.dates import first_of_month, month_start
from ebbwatch.functions.labels import to_sorted_csv
from ebbwatch.functions.numeric import sum_money
from ebbwatch.runtime import broadcast_if_small, materialize

INVOICE_KEY = ("country", "customer_id", "bill_number")
DAY_KEY = ("country", "customer_id", "bill_date")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts below this have at most 15 digits, so they round-trip through a double exactly.
MAX_EXACT_DOUBLE_AMOUNT = 1e13


def is_closed(as_of: date) -> Column:
    """Check whether a line is dated before the month of ``as_of``."""
    return F.col("bill_date") < F.lit(first_of_month(as_of))


def has_required_keys() -> Column:
    """Check that ``bill_date`` and all invoice key columns are non-null."""
    condition = F.col("bill_date").isNotNull()
    for name in INVOICE_KEY:
        condition &= F.col(name).isNotNull()
    return condition


def is_positive() -> Column:
    """Check whether an invoice's amount is positive, net of credits."""
    return F.col("amount") > 0


def sales_totals() -> list[Column]:
    """Return aggregate expressions for the exact sums of ``amount`` and ``units``."""
    return [sum_money(name).alias(name) for name in ("amount", "units")]


def invoice_totals() -> list[Column]:
    """Return aggregate expressions for an invoice's latest date, net totals and line count."""
    return [
        F.max("bill_date").alias("bill_date"),
        *sales_totals(),
        F.count("*").alias("line_count"),
    ]


def closed_months(lines: DataFrame, as_of: date) -> DataFrame:
    """Keep lines dated before the month of ``as_of``, even if their invoice spans the cutoff."""
    return lines.where(is_closed(as_of))


def invoice_rollup(lines: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return one row per invoice with :func:`invoice_totals` and any ``extra`` aggregates."""
    return (
        lines.where(has_required_keys())
        .groupBy(*INVOICE_KEY)
        .agg(*invoice_totals(), *extra)
    )


def positive_invoices(invoices: DataFrame) -> DataFrame:
    """Keep invoices that count as purchases, excluding credit notes and fully credited invoices."""
    return invoices.where(is_positive())


def purchases_before(lines: DataFrame, as_of: date) -> DataFrame:
    """Return the positive invoices from closed months."""
    return positive_invoices(invoice_rollup(closed_months(lines, as_of)))


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Sum amount and units per country, customer and day."""
    return purchases.groupBy(*DAY_KEY).agg(*sales_totals())


def customer_source_ids(lines: DataFrame) -> DataFrame:
    """Return each customer's billing account IDs per country as a sorted, comma-separated string.

    Accounts are deduplicated first, so a task collects only the IDs needed in the output row.
    """
    accounts = (
        lines.select("country", "customer_id", "source_customer_id")
        .dropna(subset=["country", "customer_id"])
        .distinct()
    )
    return accounts.groupBy("country", "customer_id").agg(
        to_sorted_csv(F.collect_list("source_customer_id")).alias(
            "source_customer_ids"
        ),
        F.count("source_customer_id").alias("id_count"),
    )


def late_line_restatement(lines: DataFrame) -> DataFrame:
    """Summarize late-arriving sales per country and month.

    A line is late if loaded after its month's initial report, on the first day of the next month.
    """
    bill_date = F.col("bill_date")
    load_date = F.col("loaded_at").cast("date")
    is_late = load_date > F.date_add(F.last_day(bill_date), 1)
    return lines.groupBy("country", month_start(bill_date).alias("month_start")).agg(
        F.count("*").alias("line_count"),
        sum_money("amount").alias("amount"),
        F.count_if(is_late).alias("late_lines"),
        sum_money(F.when(is_late, F.col("amount"))).alias("late_amount"),
        F.count_distinct(F.when(is_late, F.col("customer_id"))).alias("late_customers"),
        F.max(F.when(is_late, F.datediff(load_date, bill_date))).alias(
            "max_delay_days"
        ),
    )


def invoice_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate invoice amount quantiles per country and year using mergeable sketches.

    Each estimate is an actual invoice amount. The sketches store doubles, so amounts with more than
    15 digits are recovered in a second pass, which is skipped when there are none.
    """
    invoices = purchases.select(
        "country", F.year("bill_date").alias("bill_year"), "amount"
    )
    keys = ["country", "bill_year"]
    double_amount = F.col("amount").cast("double")
    probabilities = [pct / 100 for pct in percentiles]
    stats_df = invoices.groupBy(keys).agg(
        F.count("*").alias("invoices"),
        F.percentile_approx(double_amount, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
        F.max("amount").alias("max_amount"),
    )
    stats_df = materialize(stats_df)
    estimates = {f"p{pct}": F.col("estimates")[i] for i, pct in enumerate(percentiles)}
    amount_type = invoices.schema["amount"].dataType
    amounts = {
        name: estimate.try_cast(amount_type) for name, estimate in estimates.items()
    }

    inexact_df = stats_df.where(
        F.exists("estimates", lambda x: F.abs(x) >= MAX_EXACT_DOUBLE_AMOUNT)
    )
    if not inexact_df.isEmpty():
        exact_aggs = [
            F.min(F.when(double_amount == estimate, F.col("amount"))).alias(name)
            for name, estimate in estimates.items()
        ]
        exact_df = (
            invoices.join(broadcast_if_small(inexact_df), keys)
            .groupBy(keys)
            .agg(*exact_aggs)
        )
        stats_df = stats_df.join(exact_df, keys, "left")
        amounts = {name: F.coalesce(name, amount) for name, amount in amounts.items()}
    return stats_df.withColumns(amounts).select(
        *keys, "invoices", *amounts, "max_amount"
    )


def sales_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two daily sales snapshots, returning each row's change type and old and new values."""
    renamed_df = old_df.withColumnsRenamed(
        {"amount": "old_amount", "units": "old_units"}
    )
    is_unchanged = (F.col("amount") == F.col("old_amount")) & (
        F.col("units") == F.col("old_units")
    )
    change_type = (
        F.when(F.col("old_amount").isNull(), "inserted")
        .when(F.col("amount").isNull(), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return renamed_df.join(new_df, list(DAY_KEY), "full").select(
        *DAY_KEY,
        change_type.alias("change_type"),
        "old_amount",
        "old_units",
        "amount",
        "units",
    )
