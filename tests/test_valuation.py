"""Tests for the Gamma-Gamma spend model (likelihood and limiting cases) and the valuation job."""

import math
from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pytest

from ebbwatch.functions.bgnbd import expected_purchases
from ebbwatch.jobs import valuation
from ebbwatch.operators import spend
from ebbwatch.operators.bgnbd import ConvergenceError
from ebbwatch.operators.lifetime_value import (
    Horizon,
    discounted_purchase_weeks,
    discounted_sales,
)
from ebbwatch.operators.spend import SpendParams, expected_spend, spend_fit
from ebbwatch.plans import churn, sales_sql
from ebbwatch.plans.inputs import RUN_TIME, read_tenants
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    evaluate_expression,
    make_invoice_line,
    make_invoice_lines_df,
    collect_sorted_rows,
)

BUYERS_SCHEMA = "frequency bigint, monetary_value double"


def log_likelihood(buyers, p, q, v):
    terms = (
        math.lgamma(p * x + q)
        - math.lgamma(p * x)
        - math.lgamma(q)
        + q * math.log(v)
        + p * x * math.log(x * m)
        - (p * x + q) * math.log(v + x * m)
        for x, m in buyers
    )
    return math.fsum(terms) / len(buyers)


def assert_maximizes_likelihood(buyers, params):
    fitted_log_likelihood = log_likelihood(buyers, *params)
    for direction, step_size in product(product((-1, 0, 1), repeat=3), (1e-4, 0.1, 3)):
        perturbed_params = np.array(params) * np.exp(step_size * np.array(direction))
        assert (
            log_likelihood(buyers, *perturbed_params) <= fitted_log_likelihood + 1e-12
        )


def fit_and_predict_spend(spark, buyers):
    fit = spend_fit(create_small_dataframe(spark, buyers, BUYERS_SCHEMA))
    return evaluate_expression(spark, expected_spend(fit.params), BUYERS_SCHEMA, buyers)


@pytest.mark.parametrize(
    "truth", [SpendParams(6.25, 3.74, 15.44), SpendParams(0.4, 0.7, 9e6)]
)
def test_spend_fit_recovers_true_parameters_from_simulated_data(spark, truth):
    rng = np.random.default_rng(0)
    x = rng.geometric(0.2, 6000)
    rates = rng.gamma(truth.q, 1 / truth.v, 6000)
    buyers = list(
        zip(x.tolist(), rng.gamma(truth.p * x, 1 / (rates * x)).tolist(), strict=True)
    )
    invalid_rows = [(0, 0.0), (0, 5.0), (3, 0.0), (None, 5.0), (3, None), (3, math.nan)]
    fit = spend_fit(create_small_dataframe(spark, buyers + invalid_rows, BUYERS_SCHEMA))
    assert fit.customers == len(buyers) and fit.params == pytest.approx(truth, rel=0.3)
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(buyers, *fit.params), abs=1e-10
    )
    assert_maximizes_likelihood(buyers, fit.params)


def test_predicts_pooled_mean_without_customer_heterogeneity(spark):
    buyers = [(1, 20.0), (1, 210.0), (2, 60.0), (2, 130.0), (300, 100.0), (200, 100.1)]
    pooled_mean = sum(x * m for x, m in buyers) / sum(x for x, _ in buyers)
    assert fit_and_predict_spend(spark, buyers) == pytest.approx(
        [pooled_mean] * len(buyers), rel=1e-6
    )


@pytest.mark.parametrize(
    "buyers",
    [
        [(1, 99.0), (1, 101.0), (50, 10.0), (50, 900.0), (60, 30.0)],
        [(1, 25.0), (4, 25.0), (9, 25.0)],
        [(1, 25.0), (4, 25.001), (9, 25.0)],
        [(3, 0.01)],
    ],
)
def test_predicts_customer_mean_without_within_customer_variance(spark, buyers):
    assert fit_and_predict_spend(spark, buyers) == pytest.approx(
        [m for _, m in buyers], rel=5e-5
    )


def test_spend_fit_returns_none_without_buyers_and_raises_on_non_convergence(
    spark, monkeypatch
):
    assert spend_fit(create_small_dataframe(spark, [(0, 0.0)], BUYERS_SCHEMA)) is None
    monkeypatch.setattr(spend, "MAX_NEWTON_STEPS", 2)
    with pytest.raises(ConvergenceError):
        spend_fit(create_small_dataframe(spark, [(1, 5.0), (2, 9.0)], BUYERS_SCHEMA))


def compute_expected_customer_values(
    summary_df, purchase_params, spend_params, period_ends, discount_rate
):
    p, q, v = spend_params
    forecasts = [expected_purchases(purchase_params, end) for end in period_ends]
    columns = ("customer_id", "frequency", "monetary_value", *forecasts)
    expected = []
    for customer_id, x, m, *cumulative_purchases in collect_sorted_rows(
        summary_df, *columns
    ):
        period_purchases = (
            current - previous
            for previous, current in pairwise([0, *cumulative_purchases])
        )
        discounted_purchases = sum(
            purchases / (1 + discount_rate) ** (end / 4)
            for purchases, end in zip(period_purchases, period_ends, strict=True)
        )
        spend_per_purchase = (
            p * (v + x * m) / (p * x + q - 1) if p * x + q > 1 else None
        )
        expected.append(
            (
                customer_id,
                x,
                m,
                spend_per_purchase,
                spend_per_purchase and spend_per_purchase * discounted_purchases,
            )
        )
    return expected


def test_valuation_logs_model_metrics_and_persists_values_per_run(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "invoice_lines")
    tenants = read_tenants(spark, awkward_dir)
    output_dir = str(tmp_path)
    run_log = RunLog(f"{tmp_path}/metrics", "run")
    values = collect_sorted_rows(
        valuation.run(
            lines_df, tenants, RUN_TIME, output_dir, run_log, Horizon(26, 0.02)
        )
    )
    metrics = {row[1:3]: row.value_number for row in run_log.read(spark).collect()}
    assert (
        metrics["spend_model", "customers"]
        > metrics["purchase_model", "customers"]
        == len(values)
    )
    assert (
        min(metrics["spend_model", name] for name in "pqv")
        > 0
        < metrics["purchase_model", "r"]
    )
    assert (metrics["horizon", "weeks"], metrics["horizon", "discount_rate"]) == (
        26,
        0.02,
    )

    next_day = RUN_TIME + timedelta(days=1)
    assert valuation.run(
        lines_df.limit(0), tenants, next_day, output_dir, run_log
    ).isEmpty()
    assert (
        collect_sorted_rows(valuation.read_values(spark, output_dir, RUN_TIME))
        == values
    )


def test_actual_sales_are_discounted_from_period_end(spark):
    bill_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-28",
        "2024-01-29",
        "2024-02-11",
        "2024-02-12",
    ]
    purchases_df = make_invoice_lines_df(
        spark,
        *(
            make_invoice_line(index, 1, bill_date, 8)
            for index, bill_date in enumerate(bill_dates)
        ),
    )
    sales_df = discounted_sales(
        purchases_df, date(2024, 1, 1), Horizon(weeks=6, discount_rate=3.0)
    )
    assert collect_sorted_rows(sales_df) == [(1, 2.0), (2, 2.0), (3, 1.0), (4, 1.0)]


def test_one_year_lifetime_value_backtest_approximates_actual_sales(
    spark, sample_dir, empty_dir
):
    backtest_df = churn.lifetime_value_backtest(spark, sample_dir)
    sql = f"""
        SELECT least(frequency, 20)::INT AS frequency_group, count(*) AS customers,
               coalesce(sum(sales), 0) AS actual_value
        FROM ({sales_sql.build_purchase_history_cte("2024-01-01")} FROM rfm)
        LEFT JOIN ({sales_sql.PURCHASE_HISTORY_CTE}
                   SELECT customer_id, sum(amount / pow(1.01, days // 28 + 1)) AS sales
                   FROM (SELECT *, bill_date - DATE '2024-01-01' AS days FROM daily)
                   WHERE days BETWEEN 0 AND 363 GROUP BY 1) USING (customer_id)
        WHERE frequency > 2 AND recency >= 12 GROUP BY 1"""
    assert_matches_sql(
        backtest_df.select(*backtest_df.columns[:2], "actual_value"), sample_dir, sql
    )
    predicted, actual = (
        backtest_df.groupBy().sum("expected_value", "actual_value").first()
    )
    assert predicted == pytest.approx(actual, rel=0.25)
    errors = (
        backtest_df.groupBy().sum("error_from_purchases", "error_from_spend").first()
    )
    assert sum(errors) == pytest.approx(predicted - actual)
    assert churn.lifetime_value_backtest(spark, empty_dir).isEmpty()


def test_actual_purchase_weeks_are_deduplicated_and_discounted(spark):
    month_days = [(1, 31), (2, 1), (2, 4), (2, 5), (2, 29), (3, 28)]
    rows = [(1, date(2024, *month_day)) for month_day in month_days]
    purchases_df = create_small_dataframe(
        spark, rows, "customer_id int, bill_date date"
    )
    weeks_df = discounted_purchase_weeks(
        purchases_df, date(2024, 2, 1), Horizon(weeks=8, discount_rate=1.0)
    )
    assert weeks_df.collect() == [(1, 0.5 + 0.5 + 0.25)]
