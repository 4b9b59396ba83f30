"""Test drift metrics against worked examples, lattice path counting and NumPy."""

import math
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.kolmogorov import ks_p_value
from ebbwatch.operators import drift
from ebbwatch.operators.cumulative import running_totals
from ebbwatch.operators.density import density_curves
from ebbwatch.plans import drift as queries
from ebbwatch.plans import drift_sql
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    evaluate_expression,
    collect_sorted_rows,
    fetch_sql_rows,
)


def compute_value_counts(spark, baseline, current):
    sample_dfs = [
        create_small_dataframe(spark, [[x] for x in sample], "x double")
        for sample in (baseline, current)
    ]
    return drift.value_counts(*sample_dfs, ["x"])


def compute_p_values(spark, method, cases):
    p_value_expr = ks_p_value(F.col("d"), F.col("n"), F.col("m"), method)
    return evaluate_expression(spark, p_value_expr, "d double, n long, m long", cases)


def compute_exact_p_value(statistic, n, m):
    """Return the exact KS p-value: one minus the fraction of lattice paths inside the band.

    Paths are counted with integer arithmetic.
    """
    if statistic is None:
        return None
    threshold, path_counts = round(statistic * n * m), {0: 1}
    for i in range(n + 1):
        band = range(
            max((i * m - threshold) // n + 1, 0),
            min((i * m + threshold - 1) // n, m) + 1,
        )
        path_counts = dict(
            zip(band, accumulate([path_counts.get(j, 0) for j in band]), strict=True)
        )
    return round(1 - path_counts.get(m, 0) / math.comb(n + m, n), 4)


def build_expected_report(data_dir, sql):
    rows = []
    for feature, n, m, kl, statistic in fetch_sql_rows(data_dir, sql):
        p_value = compute_exact_p_value(statistic, n, m)
        status = (
            None
            if p_value is None
            else "DETECTED" if p_value < 0.05 else "NOT_DETECTED"
        )
        rows.append((feature, n, m, kl, statistic, p_value, status))
    return rows


def test_histogram_and_kl_divergence_match_worked_example(spark):
    histogram_df = drift.paired_histogram(
        compute_value_counts(spark, [0, 1, 2, 4], [0, 0, 4, 4, None])
    )
    assert collect_sorted_rows(histogram_df.drop("feature")) == [
        (0, 0.0, 1.0, 1, 2),
        (1, 1.0, 2.0, 1, 0),
        (2, 2.0, 3.0, 1, 0),
        (3, 3.0, 4.0, 1, 2),
    ]
    assert collect_sorted_rows(drift.kl_divergence(histogram_df)) == [("x", 3.5656)]


def test_smoothed_empty_bin_stays_below_smallest_observed_share(spark):
    rows = [("x", 9999, 9998), ("x", 1, 1), ("x", 0, 0)]
    histogram_df = create_small_dataframe(
        spark, rows, "feature string, baseline_count long, current_count long"
    )
    empty_bin = drift.smooth_shares(histogram_df).where("baseline_count = 0").first()
    assert (empty_bin.baseline_share, empty_bin.current_share) == pytest.approx(
        (1e-10, 1e-4), abs=0
    )


def test_constant_feature_has_no_drift_or_density_curve(spark):
    counts_df = compute_value_counts(spark, [3, 3], [3, 3, 3])
    assert collect_sorted_rows(drift.drift_report(counts_df)) == [
        ("x", 2, 3, 0.0, 0.0, 1.0, "NOT_DETECTED")
    ]
    assert density_curves(counts_df).isEmpty()


def test_exact_p_values_match_brute_force_enumeration(spark):
    cases = {}
    for n, m in [(1, 1), (1, 6), (4, 4), (7, 3), (5, 8)]:
        scaled_statistics = [
            max(
                map(
                    abs,
                    accumulate(
                        m if rank in baseline_ranks else -n for rank in range(n + m)
                    ),
                )
            )
            for baseline_ranks in combinations(range(n + m), n)
        ]
        for threshold in range(n * m + 1):
            cases[threshold / (n * m), n, m] = sum(
                statistic >= threshold for statistic in scaled_statistics
            ) / len(scaled_statistics)
    assert compute_p_values(spark, "exact", cases) == pytest.approx(
        list(cases.values()), abs=1e-12
    )


def test_auto_method_switches_to_asymptotic_above_ten_thousand_values(spark):
    cases = [(0.2, 10_000, 30), (0.2, 10_001, 30), (2e-6, 10**12, 10**12), (None, 0, 5)]
    auto_p_values = compute_p_values(spark, "auto", cases)
    asymp_p_values = compute_p_values(spark, "asymp", cases)
    assert (
        round(auto_p_values[0], 4)
        == compute_exact_p_value(*cases[0])
        != round(asymp_p_values[0], 4)
    )
    assert auto_p_values[1:] == asymp_p_values[1:]
    assert auto_p_values[2:] == [pytest.approx(0.0366, abs=5e-5), None]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pooled_reports_use_exact_p_values_on_small_samples(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_card_rows = build_expected_report(data_dir, drift_sql.CARD_DRIFT_MEASURES)
    assert_same_rows(
        queries.card_feature_drift(spark, data_dir).collect(), expected_card_rows
    )
    engagement_rows = build_expected_report(
        data_dir, drift_sql.ENGAGEMENT_DRIFT_MEASURES
    )
    expected_ks_rows = [
        (name, n, m, statistic, p) for name, n, m, _, statistic, p, _ in engagement_rows
    ]
    assert_same_rows(queries.drift_ks_test(spark, data_dir).collect(), expected_ks_rows)
    expected_report_rows = [
        (name, kl, p, status) for name, _, _, kl, _, p, status in engagement_rows
    ]
    assert_same_rows(
        queries.drift_report(spark, data_dir).collect(), expected_report_rows
    )


def test_empty_features_are_reported_with_null_metrics(spark, empty_dir):
    report_df = queries.card_feature_drift(spark, empty_dir)
    assert (
        collect_sorted_rows(report_df.drop("feature"))
        == [(0, 0, None, None, None, None)] * 11
    )


def test_approximate_ks_statistic_is_within_error_bound(spark, any_dir):
    exact = {
        row[:4]: row[4]
        for row in fetch_sql_rows(any_dir, drift_sql.EXACT_DAILY_CARD_KS)
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(queries.approx_card_ks(spark, any_dir))
    }
    assert estimates == pytest.approx(exact, abs=0.005)


def test_density_curve_matches_gaussian_kde_with_large_offset(spark):
    values = 1e6 + np.append(np.random.default_rng(0).standard_t(3, 3000), 90)
    curve = (
        density_curves(compute_value_counts(spark, values, []))
        .orderBy("point_no")
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(
        curve.density, np.where(expected < 1e-12, 0, expected), rtol=1e-9
    )


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_running_totals_are_independent_of_partition_count(spark, settings, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    values = [-math.inf, *(1e9 + n / 7 for n in range(400)), math.inf]
    groups = {"hot": values, "few": values[::50], "pair": values[3:5]}
    rows = [
        (group, x, n % 5)
        for group, group_values in groups.items()
        for n, x in enumerate(group_values)
    ]
    group_totals = defaultdict(int)
    cumulative_sums = []
    for group, _, count in rows:
        group_totals[group] += count
        cumulative_sums.append(group_totals[group])
    df = create_small_dataframe(spark, rows, "g string, x double, n long")
    expected = [
        (*row, cumulative_sum, group_totals[row[0]])
        for row, cumulative_sum in zip(rows, cumulative_sums, strict=True)
    ]
    assert_same_rows(running_totals(df, ["g"], "x", ["n"]).collect(), expected, 0)
