"""Monthly cohort retention and customer base metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.dates import month_start, months_apart
from ebbwatch.functions.numeric import sum_money, total
from ebbwatch.operators.customers import (
    ACTIVE_WEEKS,
    TRAILING_MONTHS,
    monthly_sales,
    observation_end,
)
from ebbwatch.runtime import materialize

ALL_COUNTRIES = "ALL COUNTRIES"

# An HLL sketch with 2^15 registers estimates distinct counts with a standard error of 0.6%.
SKETCH_BITS = 15


def _explode_months(start: Column, end: Column) -> Column:
    """Explode to one row per month start from ``start`` to ``end`` inclusive, if there are any."""
    offsets = F.when(start <= end, F.sequence(F.lit(0), months_apart(start, end)))
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly buyers, retention and sales for each cohort, by month of first purchase."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohort_activity = materialize(
        monthly_sales(purchases)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("buyers"), sum_money("amount").alias("amount"))
    )
    cohort = F.col("cohort_month")
    month = F.col("month_start")
    month_spine = (
        cohort_activity.where(cohort == month)
        .withColumn("end", observation_end(cohort_activity, "month_start"))
        .select(
            cohort,
            F.col("buyers").alias("cohort_size"),
            _explode_months(cohort, F.col("end")).alias("month_start"),
        )
    )
    filled = month_spine.join(
        cohort_activity, ["cohort_month", "month_start"], "left"
    ).fillna(0)
    return filled.select(
        cohort,
        months_apart(cohort, month).alias("months_since"),
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
        "amount",
    )


def customer_base_movement(
    purchases: DataFrame, max_weeks: int = ACTIVE_WEEKS
) -> DataFrame:
    """Count active, new, reactivated and lapsed customers at each month end.

    Only the months in which a customer becomes active or lapses are computed per customer. The
    active count is the net running total of those transitions.
    """
    month = F.col("month")
    purchase_months = purchases.groupBy(
        "customer_id", month_start(F.col("bill_date")).alias("month")
    ).agg(
        month_start(F.date_add(F.max("bill_date"), 7 * max_weeks + 1)).alias("expiry")
    )
    window = Window.partitionBy("customer_id").orderBy(month)
    previous_expiry = F.lag("expiry").over(window)
    next_month = F.lead(month).over(window)
    entry_type = F.when(previous_expiry.isNull(), "new").when(
        previous_expiry < month, "reactivated"
    )
    lapse_month = F.when(
        next_month.isNull() | (next_month > F.col("expiry")), F.col("expiry")
    )
    transitions = materialize(
        purchase_months.select(
            month, entry_type.alias("move"), lapse_month.alias("lapse")
        )
        .groupBy(month, "move", "lapse")
        .agg(F.count("*").alias("customers"))
    )

    lapses = transitions.withColumns({"month": F.col("lapse"), "move": F.lit("lapsed")})
    exploded = (
        transitions.unionByName(lapses)
        .where(F.col("move").isNotNull())
        .withColumn("end", observation_end(transitions, "month"))
        .select("*", _explode_months(month, F.col("end")).alias("report_month"))
    )
    transition = F.col("move")
    customers = F.col("customers")
    in_month = month == F.col("report_month")
    active_count = F.sum(
        F.when(transition == "lapsed", -customers).otherwise(customers)
    )
    return exploded.groupBy(F.last_day("report_month").alias("month_end")).agg(
        active_count.alias("active_customers"),
        *(
            total(F.when(in_month & (transition == kind), customers)).alias(
                f"{kind}_customers"
            )
            for kind in ("new", "reactivated", "lapsed")
        ),
    )


def trailing_buyers(purchases: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Count invoices and approximate distinct buyers per trailing window, by country and overall.

    One HLL sketch is built per country and month, then merged for each overlapping window.
    """
    month = F.col("month")
    sketches = materialize(
        purchases.groupBy(
            "country", month_start(F.col("bill_date")).alias("month")
        ).agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    last_window = F.least(
        F.add_months(month, months - 1), observation_end(sketches, "month")
    )
    return (
        sketches.withColumn("last_window", last_window)
        .withColumn("month_start", _explode_months(month, F.col("last_window")))
        .withColumn("country", F.explode(F.array("country", F.lit(ALL_COUNTRIES))))
        .groupBy("country", "month_start")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )
