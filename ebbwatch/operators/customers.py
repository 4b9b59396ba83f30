"""Per-customer purchase history features, aggregated across countries.

``purchases`` has ``customer_id``, ``bill_date``, ``amount`` and ``units`` at any grain. ``daily``
has one row per country, customer and day, so the size of a customer's window partition is bounded
by the date range, regardless of purchase volume.

The *observation end*, the latest purchase date across all customers, is the reference date for all
lookback features. Operators that take it as ``end`` expect :func:`observation_end` or a literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.dates import month_start, months_apart, weeks_between
from ebbwatch.functions.numeric import divide_half_even, sum_money, round_even
from ebbwatch.operators.invoices import sales_totals
from ebbwatch.runtime import materialize

ACTIVE_WEEKS = 52
TRAILING_MONTHS = 12


def observation_window(purchases: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest purchase dates across all customers."""
    return purchases.agg(
        F.min("bill_date").alias("observation_start"),
        F.max("bill_date").alias("observation_end"),
    )


def observation_end(df: DataFrame, date_col: str = "bill_date") -> Column:
    """Return the latest date in ``df`` as a scalar subquery, which scans ``df`` a second time."""
    return df.agg(F.max(date_col)).scalar()


def purchase_gaps(daily: DataFrame) -> DataFrame:
    """Add the customer's previous purchase date and the gap since then, in days and weeks."""
    window = Window.partitionBy("customer_id").orderBy("bill_date", "country")
    previous_date = F.col("previous_date")
    bill_date = F.col("bill_date")
    return daily.withColumn("previous_date", F.lag(bill_date).over(window)).withColumns(
        {
            "gap_days": F.datediff(bill_date, previous_date),
            "gap_weeks": round_even(weeks_between(previous_date, bill_date), 3),
        }
    )


def _last_purchase() -> Column:
    return F.max("bill_date").alias("last_purchase_date")


def _gap_counts(daily: DataFrame) -> DataFrame:
    """Add gaps as integer thousandths of a week, so summation order cannot affect rounding."""
    gap = F.col("gap_weeks")
    return purchase_gaps(daily).withColumns(
        {
            "gap_thousandths": F.rint(gap * 1000).cast("long"),
            "gaps": gap.isNotNull().cast("long"),
        }
    )


def _cadence() -> Column:
    hundredths = divide_half_even(F.sum("gap_thousandths"), F.sum("gaps") * 10)
    return (hundredths / 100.0).alias("cadence_weeks")


def _with_weeks_since_last(
    customers: DataFrame, end: Column | None = None
) -> DataFrame:
    """Add ``weeks_since_last``. ``end`` defaults to the latest purchase date in ``customers``."""
    if end is None:
        customers = materialize(customers)
        end = observation_end(customers, "last_purchase_date")
    return customers.withColumn(
        "weeks_since_last", weeks_between(F.col("last_purchase_date"), end)
    )


def overdue_ratio(weeks_since_last: Column, cadence_weeks: Column) -> Column:
    """Divide the weeks since the last purchase by the cadence; null if the cadence is null or 0."""
    return F.try_divide(weeks_since_last, cadence_weeks)


def _with_overdue_ratio(customers: DataFrame) -> DataFrame:
    ratio = overdue_ratio(F.col("weeks_since_last"), F.col("cadence_weeks"))
    return customers.withColumn("overdue_ratio", ratio)


def purchase_recency(purchases: DataFrame) -> DataFrame:
    """Return each customer's last purchase date and the weeks from then to the observation end."""
    return _with_weeks_since_last(
        purchases.groupBy("customer_id").agg(_last_purchase())
    )


def purchase_cadence(daily: DataFrame) -> DataFrame:
    """Return each customer's mean gap between purchases in weeks; null for one-time buyers."""
    return _gap_counts(daily).groupBy("customer_id").agg(_cadence())


def recency_and_cadence(daily: DataFrame) -> DataFrame:
    """Compute :func:`purchase_recency`, :func:`purchase_cadence` and their ratio in one pass."""
    customers = (
        _gap_counts(daily).groupBy("customer_id").agg(_last_purchase(), _cadence())
    )
    return _with_overdue_ratio(_with_weeks_since_last(customers)).select(
        "customer_id",
        "last_purchase_date",
        "weeks_since_last",
        "cadence_weeks",
        "overdue_ratio",
    )


def is_active(max_weeks: int = ACTIVE_WEEKS) -> Column:
    """Return whether a customer made a purchase within ``max_weeks`` of the observation end."""
    return F.col("weeks_since_last") <= max_weeks


def active_customers(customers: DataFrame, max_weeks: int = ACTIVE_WEEKS) -> DataFrame:
    """Drop dormant customers."""
    return customers.where(is_active(max_weeks))


def monthly_sales(purchases: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate amount, units and any ``extra_aggs`` per customer and month with a purchase."""
    bill_date = F.col("bill_date")
    month_cols = month_start(bill_date).alias("month_start"), F.last_day(
        bill_date
    ).alias("month_end")
    return purchases.groupBy("customer_id", *month_cols).agg(
        *sales_totals(), *extra_aggs
    )


def _lifetime_sales() -> list[Column]:
    """Return the lifetime aggregate expressions over a customer's monthly sales."""
    num_months = F.count("*")
    amount = sum_money("amount")
    return [
        num_months.alias("months_bought"),
        amount.alias("total_amount"),
        sum_money("units").alias("total_units"),
        (amount.cast("double") / num_months).alias("avg_monthly_sale"),
    ]


def avg_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Return each customer's lifetime totals and average sales over months with a purchase."""
    return monthly_sales(purchases).groupBy("customer_id").agg(*_lifetime_sales())


def trailing_months(
    purchases: DataFrame,
    end: Column,
    months: int = TRAILING_MONTHS,
    date_col: str = "bill_date",
) -> DataFrame:
    """Filter to the last ``months`` full calendar months, including the month of ``end``."""
    return purchases.where(months_apart(F.col(date_col), end).between(0, months - 1))


def month_columns(months: int = TRAILING_MONTHS) -> list[str]:
    """Return the monthly sales column names, oldest month first, followed by the total column."""
    return [*(f"sales_month_{i}" for i in range(months, 0, -1)), f"sales_{months}m"]


def _pivot_months(
    monthly: DataFrame, end: Column, months: int, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Pivot to one row per customer with the :func:`month_columns` and any ``extra_aggs``."""
    months_back = F.col("months_back")
    conditions = [
        *(months_back == i for i in reversed(range(months))),
        months_back < months,
    ]
    sums = [
        F.sum(F.when(condition, F.col("amount"))).alias(name)
        for condition, name in zip(conditions, month_columns(months), strict=True)
    ]
    with_offset = monthly.withColumn(
        "months_back", months_apart(F.col("month_start"), end)
    )
    return with_offset.groupBy("customer_id").agg(*extra_aggs, *sums)


def monthly_breakdown(purchases: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Pivot each recent buyer's sales into one column per trailing month, plus a total.

    Month 1 is the month of the observation end. A month without sales is null, not 0.
    """
    monthly = materialize(
        monthly_sales(purchases).select("customer_id", "month_start", "amount")
    )
    end = observation_end(monthly, "month_start")
    return _pivot_months(
        trailing_months(monthly, end, months, "month_start"), end, months
    )


def trailing_total(purchases: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Return each recent buyer's total sales over the trailing months."""
    return monthly_breakdown(purchases, months).select(
        "customer_id", month_columns(months)[-1]
    )


def customer_features(daily: DataFrame, end: Column) -> DataFrame:
    """Compute each customer's recency, cadence, and lifetime and monthly sales in one shuffle."""
    gap_sums = [F.sum(name).alias(name) for name in ("gap_thousandths", "gaps")]
    monthly = monthly_sales(
        _gap_counts(daily), [F.max("bill_date").alias("bill_date"), *gap_sums]
    )
    lifetime_aggs = [_last_purchase(), _cadence(), *_lifetime_sales()]
    customers = _pivot_months(monthly, end, TRAILING_MONTHS, lifetime_aggs)
    return _with_overdue_ratio(_with_weeks_since_last(customers, end))
