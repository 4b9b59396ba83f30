"""Revenue at risk from churn, and customer prioritization for sales outreach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import sum_money
from ebbwatch.operators.cumulative import running_totals
from ebbwatch.operators.customers import observation_end, trailing_months
from ebbwatch.runtime import broadcast_if_small, materialize


def compute_exposure(daily_sales: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute twelve-month sales per customer and country, plus sales at risk where scored."""
    sales = (
        trailing_months(daily_sales, observation_end(daily_sales))
        .groupBy("country", "customer_id")
        .agg(sum_money("amount").alias("sales_12m"))
    )
    sales_at_risk = F.col("sales_12m").cast("double") * F.col("churn_probability")
    return sales.join(scores, "customer_id", "left").withColumn(
        "sales_at_risk", sales_at_risk
    )


def compute_revenue_at_risk(exposure: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_exposure` by country."""
    is_scored = F.col("churn_probability").isNotNull()
    return exposure.groupBy("country").agg(
        F.count("*").alias("customers"),
        sum_money("sales_12m").alias("sales_12m"),
        F.count_if(is_scored).alias("scored_customers"),
        sum_money(F.when(is_scored, F.col("sales_12m"))).alias("scored_sales"),
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("sales_at_risk"),
    )


def get_top_customers_at_risk(exposure: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top customers by sales at risk per country; tasks emit only their local top N."""
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("sales_at_risk"), "customer_id"
    )
    ranked_df = exposure.where(F.col("churn_probability").isNotNull()).select(
        "country",
        F.row_number().over(rank_window).alias("risk_rank"),
        "customer_id",
        "last_purchase_date",
        "sales_12m",
        "churn_probability",
        "sales_at_risk",
    )
    return ranked_df.where(F.col("risk_rank") <= top_n)


def _compute_sales_terciles(report: DataFrame) -> DataFrame:
    """Find each country's lowest sales values exceeded by under 1/3 and under 2/3 of its rows."""
    sales = F.col("sales_12m")
    value_counts = materialize(
        report.groupBy("country", sales).agg(F.count("*").alias("n"))
    )
    total_rows = F.col("n_total")
    rows_above = F.col("n_total") - F.col("n_through")
    return (
        running_totals(value_counts, ["country"], "sales_12m", ["n"])
        .groupBy("country")
        .agg(
            F.min(F.when(3 * rows_above < total_rows, sales)).alias("high_from"),
            F.min(F.when(3 * rows_above < 2 * total_rows, sales)).alias("medium_from"),
        )
    )


def assign_priority_buckets(report: DataFrame) -> DataFrame:
    """Assign priorities from exact per-country sales terciles and equal-width probability bins.

    Tied sales get the same priority, and null sales are treated as 0.
    """
    filled_df = materialize(report.fillna(0, ["sales_12m"]))
    thresholds = materialize(_compute_sales_terciles(filled_df))
    sales = F.col("sales_12m")
    churn_prob = F.col("churn_probability")
    priorities = {
        "value_priority": F.when(sales >= F.col("high_from"), "HIGH")
        .when(sales >= F.col("medium_from"), "MEDIUM")
        .otherwise("LOW"),
        "risk_priority": F.when(churn_prob >= 2 / 3, "HIGH")
        .when(churn_prob >= 1 / 3, "MEDIUM")
        .otherwise("LOW"),
    }
    return (
        filled_df.join(broadcast_if_small(thresholds), "country")
        .withColumns(priorities)
        .withColumn("priority_bucket", F.concat_ws("_", *priorities))
        .drop("high_from", "medium_from")
    )
