"""Reconcile every ledger line to the delivered churn report or to the rule that excluded it.

Each line is assigned exactly one outcome in the ``fate`` column. The first match applies:

- ``not_owned``: its country is not listed for the tenant that sent it;
- ``incomplete``: its customer, bill number or date is missing;
- ``open_month``: its month has not been closed;
- ``no_purchase``: its invoice does not have a positive net amount;
- ``before_window``: its invoice predates the twelve-month reporting window;
- ``ineligible``: its customer has too little purchase history to be scored;
- ``dormant``: its customer has been inactive for more than 52 weeks;
- ``reported``: it is included in the customer's twelve-month sales in the correct tenant's report.

Where the tenant tables disagree with the ledger, ``DISCREPANCY_TYPES`` replace the last three:

- ``undelivered``: an expected report row is missing from every tenant;
- ``unexpected``: a row was delivered that should not be in the report;
- ``doubled``: the row is duplicated;
- ``misrouted``: the row was delivered to the wrong tenant for its country;
- ``misstated``: its twelve-month sales do not match the ledger.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.dates import months_apart
from ebbwatch.functions.numeric import sum_money, total
from ebbwatch.operators.customers import TRAILING_MONTHS, is_active, observation_end
from ebbwatch.operators.invoices import is_closed, has_required_keys, is_positive
from ebbwatch.operators.rfm import is_eligible, compute_rfm_summary
from ebbwatch.operators.tenants import Tenants
from ebbwatch.runtime import materialize_table

DISCREPANCY_TYPES = ("undelivered", "unexpected", "doubled", "misrouted", "misstated")

_ACCOUNT_KEY = ["country", "customer_id"]


def reconcile_lines(
    lines: DataFrame, tenants: Tenants, as_of: date, report: DataFrame
) -> DataFrame:
    """Return the line count and amount per ``country``, ``customer_id`` and outcome (``fate``).

    ``report`` holds the rows delivered for the ``as_of`` run, with the recipient in ``tenant``.
    Totals match the ledger exactly. Discrepancies are included even if they have no ledger lines.
    The ledger is scanned once and pre-aggregated by invoice, then day, before grouping by customer.
    """
    daily_totals = materialize_table(_aggregate_lines_by_account(lines, tenants, as_of))
    purchases = daily_totals.where(F.col("fate").isNull())
    is_before_window = (
        months_apart(F.col("bill_date"), observation_end(purchases)) >= TRAILING_MONTHS
    )
    classified_df = daily_totals.withColumn(
        "fate", F.coalesce("fate", F.when(is_before_window, "before_window"))
    )
    accounts = materialize_table(
        classified_df.groupBy(*_ACCOUNT_KEY, "fate").agg(*_total_aggregates())
    )
    reconciled_df = _reconcile_with_report(
        accounts, compute_rfm_summary(purchases), tenants, report
    )
    return accounts.where(F.col("fate").isNotNull()).unionByName(reconciled_df)


def is_discrepancy() -> Column:
    """Return whether a reconciled row is a mismatch between the ledger and the tenant tables."""
    return F.col("fate").isin(*DISCREPANCY_TYPES)


def control_totals(reconciled_df: DataFrame) -> DataFrame:
    """Compute the non-null customer count, line count and amount per country and outcome."""
    customer_count = F.count("customer_id").alias("customers")
    return reconciled_df.groupBy("country", "fate").agg(
        customer_count, *_total_aggregates()
    )


def _total_aggregates() -> list[Column]:
    return [total("lines").alias("lines"), sum_money("amount").alias("amount")]


def _first_matching_outcome(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, outcome) for outcome, condition in rules.items())
    )


def _aggregate_lines_by_account(
    lines: DataFrame, tenants: Tenants, as_of: date
) -> DataFrame:
    """Aggregate per account: purchases (``fate`` still null) by day, excluded lines by outcome."""
    exclusion_rules = {
        "not_owned": ~tenants.owns_row().eqNullSafe(True),
        "incomplete": ~has_required_keys(),
        "open_month": ~is_closed(as_of),
    }

    def null_if_excluded(name: str) -> Column:
        return F.when(F.col("fate").isNull(), F.col(name)).alias(name)

    invoices = (
        lines.withColumns(
            {"fate": _first_matching_outcome(exclusion_rules), "lines": F.lit(1)}
        )
        .groupBy(*_ACCOUNT_KEY, "fate", null_if_excluded("bill_number"))
        .agg(F.max("bill_date").alias("bill_date"), *_total_aggregates())
        .withColumn("fate", F.coalesce("fate", F.when(~is_positive(), "no_purchase")))
    )
    return invoices.groupBy(*_ACCOUNT_KEY, "fate", null_if_excluded("bill_date")).agg(
        *_total_aggregates()
    )


def _reconcile_with_report(
    accounts: DataFrame, rfm: DataFrame, tenants: Tenants, report: DataFrame
) -> DataFrame:
    """Assign an outcome to each account's purchases within the reporting window.

    A reported customer should have one row for every country in which they have any tenant-owned
    line, and each of those rows should show their total sales across all countries.
    """
    in_window_cols = {
        name: F.when(F.col("fate").isNull(), F.col(name))
        for name in ("lines", "amount")
    }
    owned_df = accounts.where(~F.col("fate").eqNullSafe("not_owned")).dropna(
        subset=_ACCOUNT_KEY
    )
    exclusion_reason = _first_matching_outcome(
        {"ineligible": ~is_eligible().eqNullSafe(True), "dormant": ~is_active()}
    )
    ledger_totals = (
        owned_df.withColumns(in_window_cols)
        .groupBy(*_ACCOUNT_KEY)
        .agg(*_total_aggregates())
        .withColumn("pooled", F.sum("amount").over(Window.partitionBy("customer_id")))
        .join(rfm, "customer_id", "left")
    )
    report_totals = report.groupBy(*_ACCOUNT_KEY).agg(
        F.count("*").alias("copies"),
        F.min("tenant").alias("holder"),
        sum_money("sales_12m").alias("stated"),
    )
    discrepancy_rules = {
        "undelivered": F.col("copies").isNull() & exclusion_reason.isNull(),
        "unexpected": F.col("copies").isNotNull() & exclusion_reason.isNotNull(),
        "doubled": F.col("copies") > 1,
        "misrouted": F.col("holder") != tenants.receiver(F.col("country")),
        "misstated": F.col("stated") != F.col("pooled"),
    }
    reconciled_df = ledger_totals.join(report_totals, _ACCOUNT_KEY, "full").select(
        *_ACCOUNT_KEY,
        F.coalesce(
            _first_matching_outcome(discrepancy_rules),
            exclusion_reason,
            F.lit("reported"),
        ).alias("fate"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in in_window_cols),
    )
    return reconciled_df.where((F.col("lines") > 0) | is_discrepancy())
