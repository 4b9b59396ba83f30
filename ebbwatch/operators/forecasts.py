"""Forecasts, backtests and score backfills for the churn model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import BgNbdParams, churn_probability, expected_purchases
from ebbwatch.functions.dates import first_of_month, week_start
from ebbwatch.operators.bgnbd import HORIZON_WEEKS, bgnbd_fit_by, fit_and_score
from ebbwatch.operators.churn import attach_features
from ebbwatch.operators.invoices import (
    closed_months,
    invoice_rollup,
    is_closed,
    positive_invoices,
)
from ebbwatch.operators.lifetime_value import (
    ONE_YEAR,
    Horizon,
    discounted_purchase_weeks,
    discounted_sales,
    fit_and_value,
)
from ebbwatch.operators.rfm import (
    MODEL_INPUTS,
    filter_eligible_customers,
    compute_rfm_history,
    compute_rfm_summary,
)
from ebbwatch.runtime import materialize_table

# Backtests put customers at or above this frequency into a single top bucket.
TOP_FREQUENCY_GROUP = 20


def forecast_by_horizon(
    rfm: DataFrame, params: BgNbdParams, horizons: Sequence[int] = (4, 12, 26, 52)
) -> DataFrame:
    """Forecast each customer's purchase weeks and sales for each horizon, given in weeks."""
    expected = F.col("expected_purchases")
    return (
        rfm.withColumn("horizon_weeks", F.explode(F.lit(list(horizons))))
        .withColumn(
            "expected_purchases", expected_purchases(params, F.col("horizon_weeks"))
        )
        .select(
            "customer_id",
            "horizon_weeks",
            expected,
            (expected * F.col("monetary_value")).alias("expected_amount"),
        )
    )


def refit_shift(lines: DataFrame, stale_cutoff: date, cutoff: date) -> DataFrame:
    """Compare current customers' scores from models fitted at ``stale_cutoff`` and ``cutoff``."""
    eligible_df = filter_eligible_customers(
        compute_rfm_history(lines, [stale_cutoff, cutoff])
    )
    fits = bgnbd_fit_by(eligible_df, "cutoff")
    stale_score, refit_score = (
        (
            churn_probability(fits[day].params)
            if day in fits
            else F.lit(None).cast("double")
        )
        for day in (stale_cutoff, cutoff)
    )
    return eligible_df.where(F.col("cutoff") == F.lit(cutoff)).select(
        "customer_id",
        stale_score.alias("stale_probability"),
        refit_score.alias("refit_probability"),
        (refit_score - stale_score).alias("shift"),
    )


def _purchases_at_cutoffs(
    lines: DataFrame, cutoff: date, as_of: date
) -> list[DataFrame]:
    """Return closed-month positive invoices at ``cutoff`` and ``as_of`` from a single rollup."""
    closed_at_cutoff = is_closed(cutoff)
    cutoff_state = F.struct(
        F.max(F.when(closed_at_cutoff, F.col("bill_date"))).alias("bill_date"),
        F.sum(F.when(closed_at_cutoff, F.col("amount"))).alias("amount"),
    )
    invoices = invoice_rollup(
        closed_months(lines, as_of), extra=[cutoff_state.alias("earlier")]
    )
    snapshots = materialize_table(
        invoices.select("customer_id", "bill_date", "amount", "earlier")
    )
    return [
        positive_invoices(snapshots.select("customer_id", "earlier.*")),
        positive_invoices(snapshots),
    ]


def holdout_backtest(
    lines: DataFrame, fitted_at: date, as_of: date, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast from the start of the month of ``fitted_at`` and compare with actual purchases.

    Actuals come from the invoice state at ``as_of``. Returns one row per frequency group.
    """
    start_date = first_of_month(fitted_at)
    end_date = start_date + timedelta(weeks=weeks, days=-1)
    train_df, latest_df = _purchases_at_cutoffs(lines, start_date, as_of)
    forecasts, _ = fit_and_score(
        filter_eligible_customers(compute_rfm_summary(train_df)), weeks
    )
    actuals_df = (
        latest_df.where(F.col("bill_date").between(start_date, end_date))
        .groupBy("customer_id")
        .agg(F.count_distinct(week_start(F.col("bill_date"))).alias("actual"))
    )
    expected = F.col("expected_purchases")
    actual = F.coalesce("actual", F.lit(0))
    frequency_group = F.least("frequency", F.lit(TOP_FREQUENCY_GROUP)).cast("int")
    return (
        forecasts.join(actuals_df, "customer_id", "left")
        .groupBy(frequency_group.alias("frequency_group"))
        .agg(
            F.count("*").alias("customers"),
            F.avg(expected).alias("mean_expected"),
            F.avg(actual).alias("mean_actual"),
            F.avg(F.abs(expected - actual)).alias("mean_abs_error"),
        )
    )


def value_backtest(
    lines: DataFrame, fitted_at: date, as_of: date, horizon: Horizon = ONE_YEAR
) -> DataFrame:
    """Predict lifetime value at the start of the month of ``fitted_at`` and compare with actuals.

    Actual sales come from the invoice state at ``as_of`` and use the same discounting.
    ``past_value`` is a naive baseline that repeats the customer's sales from the preceding window
    of equal length. Returns one row per frequency group, covering customers with a prediction.

    The error (expected minus actual) is the sum of two components: ``error_from_spend``, which
    would remain if the purchase weeks were known, and the remainder, ``error_from_purchases``.
    """
    start_date = first_of_month(fitted_at)
    train_df, latest_df = _purchases_at_cutoffs(lines, start_date, as_of)
    ltv_df, *_ = fit_and_value(compute_rfm_summary(train_df), horizon)
    actuals_df = discounted_sales(latest_df, start_date, horizon).toDF(
        "customer_id", "actual"
    )
    baseline_df = discounted_sales(
        train_df, start_date - timedelta(weeks=horizon.weeks), horizon
    )
    weeks_df = discounted_purchase_weeks(latest_df, start_date, horizon)
    joined_df = attach_features(
        ltv_df.dropna(), actuals_df, weeks_df, baseline_df.toDF("customer_id", "past")
    )
    value_at_actual_weeks = F.col("expected_spend") * F.col("purchase_weeks")
    frequency_group = F.least("frequency", F.lit(TOP_FREQUENCY_GROUP)).cast("int")
    return (
        joined_df.fillna(0.0, ["actual", "past", "purchase_weeks"])
        .groupBy(frequency_group.alias("frequency_group"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("lifetime_value").alias("expected_value"),
            F.sum("actual").alias("actual_value"),
            F.sum("past").alias("past_value"),
            F.avg(F.abs(F.col("lifetime_value") - F.col("actual"))).alias(
                "mean_abs_error"
            ),
            F.avg(F.abs(F.col("past") - F.col("actual"))).alias("past_mean_abs_error"),
            F.sum(F.col("lifetime_value") - value_at_actual_weeks).alias(
                "error_from_purchases"
            ),
            F.sum(value_at_actual_weeks - F.col("actual")).alias("error_from_spend"),
        )
    )


def score_backfill(
    lines: DataFrame, params: BgNbdParams, as_of: date, months: int = 12
) -> DataFrame:
    """Backfill monthly churn scores up to ``as_of``, using only lines loaded by each cutoff."""
    cutoffs = [first_of_month(as_of, -offset) for offset in range(months)]
    scores_df = filter_eligible_customers(
        compute_rfm_history(lines, cutoffs, as_loaded=True)
    ).select(
        "cutoff",
        "customer_id",
        *MODEL_INPUTS,
        churn_probability(params).alias("churn_probability")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("cutoff")
    scored_last_month = F.lag("cutoff").over(customer_window) == F.add_months(
        "cutoff", -1
    )
    previous_score = F.when(
        scored_last_month, F.lag("churn_probability").over(customer_window)
    )
    return scores_df.withColumn("previous_probability", previous_score)
