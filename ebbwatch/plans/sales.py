"""Queries on invoice lines: data quality checks, purchase history and customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.dates import date_parts, first_of_month
from ebbwatch.jobs.incremental import PurchaseHistory, SummaryTable
from ebbwatch.operators import cohorts, customers, invoices, profiling, rfm
from ebbwatch.operators.tenants import audit_tenant_ownership
from ebbwatch.plans.inputs import (
    RUN_TIME,
    read_owned_lines,
    read_purchases,
    read_tenants,
)
from ebbwatch.runtime import new_scratch_folder
from ebbwatch.sources.tables import read_table


def tenant_ownership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tenant's invoice lines as owned, belonging to another tenant or unassigned."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return audit_tenant_ownership(lines, read_tenants(spark, data_dir))


def sales_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume and data quality of each tenant's extract for pre-run checks."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return profiling.sales_source_profile(lines, read_tenants(spark, data_dir))


def invoice_rollup(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Aggregate closed-month lines into invoices, net of credits and dated by their latest line."""
    return invoices.invoice_rollup(
        invoices.closed_months(read_owned_lines(spark, data_dir), as_of)
    )


def daily_sales(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Aggregate sales by country, customer and day. All churn features derive from this history."""
    return invoices.daily_sales(read_purchases(spark, data_dir, as_of))


def customer_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's billing system account IDs per country."""
    return invoices.customer_source_ids(read_owned_lines(spark, data_dir))


def late_line_restatement(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Summarize late-arriving lines loaded after each closed month was first reported."""
    closed_month_lines = invoices.closed_months(
        read_owned_lines(spark, data_dir), as_of
    )
    return invoices.late_line_restatement(closed_month_lines)


def observation_window(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Return the purchase history's date range and the days from its last date to month end."""
    window = customers.observation_window(read_purchases(spark, data_dir, as_of))
    end_parts = date_parts(F.col("observation_end"))
    return window.withColumns(
        {
            "month_end": end_parts["month_end"],
            "days_short": end_parts["days_in_month"] - end_parts["day"],
        }
    )


def rfm_summary(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Compute each customer's frequency, recency, tenure and monetary value at weekly grain."""
    return rfm.compute_rfm_summary(read_purchases(spark, data_dir, as_of)).select(
        *rfm.RFM_COLUMNS
    )


def last_seen(spark: SparkSession, data_dir: str, as_of: date = RUN_TIME) -> DataFrame:
    """Return the last purchase date for each customer, including dormant customers."""
    return customers.purchase_recency(read_purchases(spark, data_dir, as_of))


def purchase_gaps(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Return each purchase date with the interval since the customer's previous purchase."""
    return customers.purchase_gaps(
        daily_sales(spark, data_dir, as_of).select(*invoices.DAY_KEY)
    )


def purchase_cadence(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Compute the average weeks between purchases per customer, including dormant customers."""
    return customers.purchase_cadence(daily_sales(spark, data_dir, as_of))


def customer_overdue_ratio(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Divide each active customer's weeks since last purchase by their cadence; needs no model."""
    return customers.active_customers(
        customers.recency_and_cadence(daily_sales(spark, data_dir, as_of))
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Aggregate sales by customer and calendar month."""
    return customers.monthly_sales(read_purchases(spark, data_dir, as_of))


def avg_monthly_sales(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Compute each customer's lifetime totals and average sales over months with a purchase."""
    return customers.avg_monthly_sales(read_purchases(spark, data_dir, as_of))


def trailing_total(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Sum each customer's sales over the trailing twelve calendar months."""
    return customers.trailing_total(read_purchases(spark, data_dir, as_of))


def monthly_breakup(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Pivot each customer's sales for the trailing twelve calendar months into monthly columns."""
    return customers.monthly_breakdown(read_purchases(spark, data_dir, as_of))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return cohorts.cohort_retention(read_purchases(spark, data_dir, as_of))


def customer_base_movement(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Count active, new, reactivated and lapsed customers at each month end."""
    return cohorts.customer_base_movement(read_purchases(spark, data_dir, as_of))


def approx_active_customers(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Estimate distinct buyers in each trailing twelve-month window, per country and overall."""
    return cohorts.trailing_buyers(read_purchases(spark, data_dir, as_of))


def approx_invoice_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value, per country and year."""
    return invoices.invoice_quantiles(read_purchases(spark, data_dir, as_of))


def daily_sales_incremental_merge(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Store daily sales as of the prior month's start, merge later loads and return the diff."""
    history = PurchaseHistory(spark, new_scratch_folder(spark, "purchase-history"))
    for load_id, lines in enumerate(
        _split_initial_and_incremental_loads(spark, data_dir, as_of)
    ):
        history.merge(load_id, lines)
    return invoices.sales_changes(history.daily.read(before=1), history.daily.read())


def rfm_summary_incremental_merge(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Store RFM values as of the prior month's start, merge later loads and return both versions."""
    table = SummaryTable(spark, new_scratch_folder(spark, "customer-summary"))
    for load_id, lines in enumerate(
        _split_initial_and_incremental_loads(spark, data_dir, as_of)
    ):
        table.merge(load_id, lines)
    old_summary, new_summary = (
        table.read(before).select(*rfm.RFM_COLUMNS) for before in (1, None)
    )
    old_prefixed = old_summary.withColumnsRenamed(
        {name: f"old_{name}" for name in rfm.RFM_COLUMNS[1:]}
    )
    return old_prefixed.join(new_summary, "customer_id", "full")


def _split_initial_and_incremental_loads(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split closed-month lines into those loaded before the prior month's start and those since."""
    lines = invoices.closed_months(read_owned_lines(spark, data_dir), as_of)
    is_initial_load = F.col("loaded_at").cast("date") < F.lit(first_of_month(as_of, -1))
    return lines.where(is_initial_load), lines.where(~is_initial_load)
