"""Test the BG/NBD model against the published formulas and a derivative-free optimiser."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import (
    BgNbdParams,
    churn_probability,
    expected_purchases,
    purchase_flag,
)
from ebbwatch.operators import bgnbd
from ebbwatch.plans import churn, sales_sql
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, evaluate_expression, fetch_sql_rows

PURCHASE_HISTORY_SCHEMA = "frequency long, recency double, tenure double"
log_gamma = np.vectorize(math.lgamma)


def compute_reference_loss(histories, r, alpha, a, b):
    x, recency, tenure = np.array(histories, float).T
    scaled_recency = recency / tenure.max()
    scaled_tenure = tenure / tenure.max()
    scaled_alpha = alpha / tenure.max()
    log_common = log_gamma(r + x) + log_gamma(b + x) - log_gamma(a + b + x)
    log_common += (
        math.lgamma(a + b)
        - math.lgamma(r)
        - math.lgamma(b)
        + r * math.log(scaled_alpha)
    )
    log_churned = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(
        scaled_alpha + scaled_recency
    )
    log_mixture = np.logaddexp(
        -(r + x) * np.log(scaled_alpha + scaled_tenure),
        np.where(x > 0, log_churned, -np.inf),
    )
    return -np.mean(log_common + log_mixture) + 0.01 * (
        r * r + scaled_alpha * scaled_alpha + a * a + b * b
    )


def minimize_loss_by_random_search(histories, starts=4):
    """Return the lowest loss found by a multi-start random search with adaptive step size."""
    rng = np.random.default_rng(1)
    best_loss = math.inf
    for _ in range(starts):
        log_params = rng.normal([0, 2, -1, 0], 1.5)
        loss = math.inf
        step_size = 1.0
        for _ in range(1200):
            candidate = np.clip(log_params + step_size * rng.normal(size=4), -40, 8)
            candidate_loss = compute_reference_loss(histories, *np.exp(candidate))
            step_size *= 1.5 if candidate_loss < loss else 0.9
            if candidate_loss < loss:
                log_params, loss = candidate, candidate_loss
        best_loss = min(best_loss, loss)
    return best_loss


def compute_reference_scores(params, x, recency, tenure, weeks=12):
    r, alpha, a, b = params
    p_alive = 1 / (
        1
        + (x > 0) * a / (b + x - 1) * ((alpha + tenure) / (alpha + recency)) ** (r + x)
    )
    c = a + b + x - 1
    z = weeks / (alpha + tenure + weeks)
    j = np.arange(5000)
    series = 1 + np.cumprod((r + x + j) * (b + x + j) / ((c + j) * (j + 1)) * z).sum()
    return 1 - p_alive, float(p_alive * c / (a - 1) * (1 - (1 - z) ** (r + x) * series))


def get_eligible_customers(data_dir, cutoff):
    sql = f"""{sales_sql.build_purchase_history_cte(cutoff)} SELECT customer_id, frequency, recency, tenure
              FROM rfm WHERE frequency > 2 AND recency >= 12"""
    return {row[0]: row[1:] for row in fetch_sql_rows(data_dir, sql)}


def fit_bgnbd_params(spark, data_dir, cutoff):
    fit = churn.bgnbd_fit(spark, data_dir, date.fromisoformat(cutoff)).first()
    return BgNbdParams(fit.r, fit.alpha, fit.a, fit.b)


def test_scores_match_published_example(spark):
    params = BgNbdParams(0.243, 4.414, 0.793, 2.426)
    scores_expr = F.array(1 - churn_probability(params), expected_purchases(params, 39))
    [scores] = evaluate_expression(
        spark, scores_expr, PURCHASE_HISTORY_SCHEMA, [(2, 30.43, 38.86)]
    )
    assert scores == pytest.approx([0.726579, 1.226028], abs=1e-6)


@pytest.mark.parametrize(
    "params", [churn.STORED_MODEL_PARAMS, BgNbdParams(4.0, 2.0, 2.5, 7.0)]
)
@pytest.mark.parametrize("weeks", [0, 12, 520])
def test_scores_match_published_formulas_across_horizons(spark, params, weeks):
    histories = [(0, 0.0, 30.0), (1, 4.0, 30.0), (3, 12.0, 12.0), (60, 200.0, 210.0)]
    scores_expr = F.array(churn_probability(params), expected_purchases(params, weeks))
    for history, scores in zip(
        histories,
        evaluate_expression(spark, scores_expr, PURCHASE_HISTORY_SCHEMA, histories),
        strict=True,
    ):
        assert scores == pytest.approx(
            compute_reference_scores(params, *history, weeks), rel=1e-9
        )


def test_forecast_is_continuous_at_a_equals_one(spark):
    forecasts_expr = F.array(
        *(expected_purchases(BgNbdParams(1, 9, a, 2), 12) for a in (1 - 1e-9, 1))
    )
    [(forecast_near_one, forecast_at_one)] = evaluate_expression(
        spark, forecasts_expr, PURCHASE_HISTORY_SCHEMA, [(5, 40.0, 45.0)]
    )
    assert forecast_at_one == pytest.approx(forecast_near_one, rel=1e-8)


def test_long_inactive_frequent_buyer_is_scored_as_churned(spark):
    params = BgNbdParams(1.0, 1.0, 0.5, 1.0)
    scores_expr = F.array(churn_probability(params), expected_purchases(params, 12))
    assert evaluate_expression(
        spark, scores_expr, PURCHASE_HISTORY_SCHEMA, [(2000, 2000.0, 9000.0)]
    ) == [[1.0, 0.0]]


def test_purchase_flag_requires_more_than_one_expected_purchase(spark):
    flags = evaluate_expression(
        spark, purchase_flag(F.col("e")), "e double", [1.0, 1.0001, math.nan, None]
    )
    assert flags == [0, 1, 0, 0]


def test_fit_minimizes_reference_loss(spark, sample_dir):
    histories = list(get_eligible_customers(sample_dir, "2025-01-01").values())
    [fit] = churn.bgnbd_fit(spark, sample_dir).collect()
    params = np.array([fit.r, fit.alpha, fit.a, fit.b])
    assert (fit.customers, fit.max_tenure) == (
        len(histories),
        max(row[2] for row in histories),
    )
    assert fit.loss == pytest.approx(
        compute_reference_loss(histories, *params), abs=1e-9
    )
    assert fit.loss <= minimize_loss_by_random_search(histories, starts=2) + 1e-9
    for perturbation in np.exp(1e-4 * np.eye(4)):
        loss_plus = compute_reference_loss(histories, *(params * perturbation))
        loss_minus = compute_reference_loss(histories, *(params / perturbation))
        assert abs(loss_plus - loss_minus) / 2e-4 < 1e-6


def test_grouped_fit_minimizes_loss_for_small_groups(spark):
    rng, groups = np.random.default_rng(3), {}
    for group_id, size in enumerate([1, 1, 2, 2, 3, 3, 5, 8, 13, 30]):
        recency = rng.integers(12, 250, size)
        inactive_weeks = rng.choice([0, 2, 10, 60], size)
        frequency = np.maximum(3, recency // rng.choice([1, 4, 30], size))
        groups[group_id] = list(
            zip(frequency.tolist(), 1.0 * recency, 1.0 * recency + inactive_weeks)
        )
    groups[-1] = [(0, 0.0, 40.0), (1, 3.0, 40.0), (6, 30.0, 31.0)]
    rows = [
        (group, *history)
        for group, histories in groups.items()
        for history in histories
    ]
    fits = bgnbd.bgnbd_fit_by(
        create_small_dataframe(spark, rows, f"market int, {PURCHASE_HISTORY_SCHEMA}"),
        "market",
    )
    assert set(fits) == set(groups)
    for group, fit in fits.items():
        assert all(0 < value < math.inf for value in fit.params)
        assert fit.loss == pytest.approx(
            compute_reference_loss(groups[group], *fit.params), abs=1e-8
        )
        assert fit.loss <= minimize_loss_by_random_search(groups[group]) + 1e-8


def test_each_country_is_fitted_on_its_own_purchases(spark, awkward_dir):
    sql = f"""{sales_sql.PURCHASE_HISTORY_CTE} SELECT country, list([x, t, tenure]) FROM (
      SELECT country, count(DISTINCT week) - 1 AS x, (max(week) - min(week)) / 7 AS t,
             (max(last_day) - min(week)) // 7 AS tenure
      FROM daily GROUP BY country, customer_id) WHERE x > 2 AND t >= 12 GROUP BY 1"""
    histories_by_country = dict(fetch_sql_rows(awkward_dir, sql))
    fits = churn.bgnbd_fit_by_country(spark, awkward_dir).collect()
    assert {fit.country: fit.customers for fit in fits} == {
        country: len(histories) for country, histories in histories_by_country.items()
    }
    for fit in fits:
        loss = compute_reference_loss(
            histories_by_country[fit.country], fit.r, fit.alpha, fit.a, fit.b
        )
        assert fit.loss == pytest.approx(loss, abs=1e-8)


def test_fit_raises_on_non_convergence_or_no_repeat_purchases(spark):
    with pytest.raises(bgnbd.ConvergenceError):
        bgnbd.bgnbd_fit(
            create_small_dataframe(spark, [(5, 20.0, 90.0)], PURCHASE_HISTORY_SCHEMA),
            max_passes=1,
        )
    with pytest.raises(ValueError, match="repeat purchase"):
        bgnbd.bgnbd_fit(
            create_small_dataframe(spark, [(0, 0.0, 9.0)], PURCHASE_HISTORY_SCHEMA)
        )


def test_refit_shift_scores_current_customers_with_both_models(spark, awkward_dir):
    models = [
        fit_bgnbd_params(spark, awkward_dir, cutoff)
        for cutoff in ("2024-07-01", "2025-01-01")
    ]
    expected = []
    for customer_id, history in get_eligible_customers(
        awkward_dir, "2025-01-01"
    ).items():
        old_score, new_score = (
            compute_reference_scores(params, *history)[0] for params in models
        )
        expected.append((customer_id, old_score, new_score, new_score - old_score))
    assert_same_rows(
        churn.churn_refit_shift(spark, awkward_dir).collect(), expected, 1e-5
    )


def test_backtest_compares_forecasts_with_holdout_purchase_weeks(spark, awkward_dir):
    params = fit_bgnbd_params(spark, awkward_dir, "2024-07-01")
    sql = f"""{sales_sql.PURCHASE_HISTORY_CTE} SELECT customer_id, count(DISTINCT week) FROM daily
              WHERE bill_date BETWEEN '2024-07-01' AND '2024-09-22' GROUP BY 1"""
    actual_by_customer = dict(fetch_sql_rows(awkward_dir, sql))
    groups = {}
    for customer_id, history in get_eligible_customers(
        awkward_dir, "2024-07-01"
    ).items():
        forecast = compute_reference_scores(params, *history)[1]
        actual = actual_by_customer.get(customer_id, 0)
        group = groups.setdefault(min(history[0], 20), [])
        group.append((forecast, actual, abs(forecast - actual)))
    expected = [
        (frequency, len(rows), *np.mean(rows, axis=0))
        for frequency, rows in groups.items()
    ]
    assert_same_rows(
        churn.churn_holdout_backtest(spark, awkward_dir).collect(), expected, 1e-5
    )


@pytest.mark.parametrize(
    "query",
    [
        churn.bgnbd_fit,
        churn.bgnbd_fit_by_country,
        churn.churn_refit_shift,
        churn.churn_holdout_backtest,
        churn.churn_predict_job,
        churn.churn_report_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
