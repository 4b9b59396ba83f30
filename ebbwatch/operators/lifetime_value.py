"""Customer lifetime value (LTV): the present value of each customer's future purchases."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import BgNbdParams, expected_purchases
from ebbwatch.functions.dates import week_start, weeks_between
from ebbwatch.operators.bgnbd import BgNbdFit, bgnbd_fit
from ebbwatch.operators.rfm import filter_eligible_customers
from ebbwatch.operators.spend import SpendFit, SpendParams, expected_spend, spend_fit
from ebbwatch.runtime import (
    run_in_parallel,
    create_small_dataframe,
    ensure_min_partitions,
)

VALUE_SCHEMA = (
    "customer_id bigint, frequency bigint, monetary_value double, expected_spend double, "
    "lifetime_value double"
)


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon in ``weeks``, with a per-period discount rate.

    Sales use end-of-period discounting. The last period may be shorter than the others.
    """

    weeks: int = 52
    discount_rate: float = 0.01
    period_weeks: int = 4

    def __post_init__(self) -> None:
        if min(self.weeks, self.period_weeks) < 1 or not self.discount_rate >= 0:
            raise ValueError(
                f"weeks must be positive and the rate not negative: {self}"
            )

    @property
    def periods(self) -> float:
        """The length of the horizon in periods."""
        return self.weeks / self.period_weeks

    def weights(self) -> dict[int, float]:
        """Map each period's end week to its cumulative purchases' weight in the discounted sum."""
        end_weeks = [
            *range(self.period_weeks, self.weeks, self.period_weeks),
            self.weeks,
        ]
        discount_factors = [
            (1 + self.discount_rate) ** (-end / self.period_weeks) for end in end_weeks
        ]
        deltas = (
            factor - next_factor
            for factor, next_factor in pairwise([*discount_factors, 0.0])
        )
        return dict(zip(end_weeks, deltas, strict=True))


ONE_YEAR = Horizon()


def discounted_purchases(params: BgNbdParams, horizon: Horizon) -> Column:
    """Return the discounted expected number of purchase weeks within the horizon."""
    terms = ", ".join(
        f"array({end}D, {weight!r}D)" for end, weight in horizon.weights().items()
    )
    return F.aggregate(
        F.expr(f"array({terms})"),
        F.lit(0.0),
        lambda acc, term: acc + term[1] * expected_purchases(params, term[0]),
    )


def lifetime_values(
    rfm: DataFrame,
    purchase_params: BgNbdParams,
    spend_params: SpendParams,
    horizon: Horizon = ONE_YEAR,
) -> DataFrame:
    """Compute LTV as expected spend times discounted purchases. Output follows ``VALUE_SCHEMA``."""
    ltv = expected_spend(spend_params) * discounted_purchases(purchase_params, horizon)
    return rfm.select(
        "customer_id",
        "frequency",
        "monetary_value",
        expected_spend(spend_params).alias("expected_spend"),
        ltv.alias("lifetime_value"),
    )


def fit_and_value(
    rfm: DataFrame, horizon: Horizon = ONE_YEAR
) -> tuple[DataFrame, BgNbdFit | None, SpendFit | None]:
    """Fit the purchase and spend models and return eligible customers' LTV with both fits.

    The spend model is fitted on all repeat buyers, and the purchase model on eligible customers.
    The DataFrame is empty if either model has no training data.
    """
    spark = rfm.sparkSession
    eligible_df = filter_eligible_customers(rfm)
    purchase_model, spend_model = run_in_parallel(
        spark, [partial(bgnbd_fit, eligible_df), partial(spend_fit, rfm)]
    )
    if purchase_model is None or spend_model is None:
        return (
            create_small_dataframe(spark, [], VALUE_SCHEMA),
            purchase_model,
            spend_model,
        )
    ltv_df = lifetime_values(
        ensure_min_partitions(eligible_df),
        purchase_model.params,
        spend_model.params,
        horizon,
    )
    return ltv_df, purchase_model, spend_model


def discounted_sales(
    purchases: DataFrame, start_date: date, horizon: Horizon
) -> DataFrame:
    """Sum each customer's actual ``sales`` over the horizon, discounted to its ``start_date``."""
    week = F.floor(weeks_between(F.lit(start_date), F.col("bill_date")))
    periods = F.least(F.floor(week / horizon.period_weeks) + 1, F.lit(horizon.periods))
    present_value = F.col("amount").cast("double") / F.pow(
        F.lit(1 + horizon.discount_rate), periods
    )
    in_horizon_df = purchases.where(week.between(0, horizon.weeks - 1))
    return in_horizon_df.groupBy("customer_id").agg(F.sum(present_value).alias("sales"))


def discounted_purchase_weeks(
    purchases: DataFrame, start_date: date, horizon: Horizon
) -> DataFrame:
    """Return ``purchase_weeks`` per customer, the actuals for :func:`discounted_purchases`."""
    bill_date = F.col("bill_date")
    by_week = purchases.where(bill_date >= F.lit(start_date)).groupBy(
        "customer_id", week_start(bill_date)
    )
    weeks_df = by_week.agg(
        F.min(bill_date).alias("bill_date"), F.lit(1).alias("amount")
    )
    return discounted_sales(weeks_df, start_date, horizon).withColumnRenamed(
        "sales", "purchase_weeks"
    )
