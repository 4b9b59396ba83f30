"""Test column expressions on boundary values and edge cases."""

import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from ebbwatch.functions import bins, dates, engagement, labels, numeric
from ebbwatch.functions.csv_text import split_fields
from tests.helpers import evaluate_expression


def test_round_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125, 1234.565]
    rounded = evaluate_expression(
        spark, numeric.round_even(col("a"), 2), "a double", values
    )
    assert rounded == np.round(values, 2).tolist()


def test_integer_division_rounds_half_to_even(spark):
    pairs = [(a, b) for a in range(25) for b in range(1, 9)] + [(2**62 + 3, 2)]
    quotient_expr = numeric.divide_half_even(col("a"), col("b"))
    quotients = evaluate_expression(
        spark, quotient_expr, "a long, b long", [*pairs, (1, 0)]
    )
    assert quotients == [*(round(Fraction(*pair)) for pair in pairs), None]


def test_percentage_string_matches_python_formatting(spark):
    percentage_expr = numeric.percentage(col("a"), lit(10_000)).cast("string")
    assert evaluate_expression(spark, percentage_expr, "a long", range(10_001)) == [
        str(n / 100) for n in range(10_001)
    ]


def test_finite_or_null_handles_nan_infinity_and_negative_zero(spark):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    cleaned = evaluate_expression(
        spark, numeric.finite_or_null(col("a")), "a double", values
    )
    assert list(map(repr, cleaned)) == ["1.5", "0.0", "None", "None", "None", "None"]


def test_engagement_ratios(spark):
    pairs = [(0, 5), (0, None), (4, 1), (2, 3), (None, 1), (4, None)]
    ratio_expr = engagement.engagement_ratio(col("offered"), col("taken"))
    ratios = evaluate_expression(spark, ratio_expr, "offered long, taken long", pairs)
    assert ratios == [0, 0, 0.25, 1.5, None, None]
    capped = evaluate_expression(
        spark, engagement.capped_ratio(col("a")), "a long", [0, 10, 20, 21, None]
    )
    assert capped == [0, 0.5, 1, 1, None]


def test_buckets_include_upper_bound(spark):
    ratios = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0, 1.5, -0.1, math.nan, None]
    grades = ["No", "Low", "Medium", "AboveAverage", "High", "100_prcnt"]
    graded_buckets = evaluate_expression(
        spark, engagement.bucket_graded(col("a")), "a double", ratios
    )
    assert graded_buckets == grades + [None] * 4
    binary_buckets = evaluate_expression(
        spark, engagement.bucket_binary(col("a")), "a double", ratios
    )
    assert binary_buckets == ["0.0"] + [">0.0 - 1.0"] * 5 + [None] * 4


def test_fractional_labels_are_truncated(spark):
    codes = [None, math.nan, 2.9, 7.0]
    names = evaluate_expression(
        spark, engagement.decode_segment(col("a")), "a double", codes
    )
    assert names == ["NOT_ENGAGED", "NOT_ENGAGED", "PRO_KNOWLEDGE", "UNKNOWN"]


def test_weeks_start_on_monday(spark):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 8)]
    week_starts = evaluate_expression(spark, dates.week_start(col("a")), "a date", days)
    assert week_starts == [date(2022, 12, 26), date(2023, 1, 2), date(2023, 1, 2)]


def test_first_of_month_crosses_year_boundaries():
    assert dates.first_of_month(datetime(2025, 1, 31, 6), -1) == date(2024, 12, 1)
    assert dates.first_of_month(date(2024, 12, 15), 13) == date(2026, 1, 1)


def test_date_parts_respect_leap_years(spark):
    date_strings = ["2024-02-10", "2023-02-29"]
    leap_year_parts, invalid_date_parts = evaluate_expression(
        spark, dates.date_parts(col("a")), "a string", date_strings
    )
    assert leap_year_parts == (date(2024, 2, 10), 2024, 2, 10, 29, date(2024, 2, 29))
    assert set(invalid_date_parts) == {None}


def test_timestamps_ignore_daylight_saving_gap(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Amsterdam"})
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    timestamps_expr = array(
        dates.hour_start(col("a")), dates.timestamp_literal(dst_gap_time)
    )
    [timestamps] = evaluate_expression(
        spark, timestamps_expr, "a timestamp_ntz", [dst_gap_time]
    )
    assert timestamps == [dst_gap_time.replace(minute=0), dst_gap_time]


def test_report_labels(spark):
    tag_expr = labels.model_version_tag(lit("NL"), col("a"))
    period_expr = labels.report_period(col("a"))
    assert evaluate_expression(
        spark, array(tag_expr, period_expr), "a date", [date(2023, 3, 5)]
    ) == [["ML_NL_v2.0_01JAN2019_5MAR2023_PP_12Weeks", "2022-09-06 to 2023-03-05"]]


def test_sturges_rule_is_exact_at_powers_of_two(spark):
    sizes = [2, 3, 8, 9, 2**29, 2**29 + 1]
    bin_count_expr = bins.sturges_rule(lit(0.0), lit(1.0), col("a"))["count"]
    assert evaluate_expression(spark, bin_count_expr, "a long", sizes) == [
        2,
        3,
        4,
        5,
        30,
        31,
    ]


@pytest.mark.parametrize(
    "low, high", [(0.0, 1.0), (-14.8168, 15.3574), (1e9, 1e9 + 0.7)]
)
def test_bin_index_matches_numpy_at_bin_boundaries(spark, low, high):
    edges = np.linspace(low, high, 21)
    values = np.concatenate(
        [edges, np.nextafter(edges, -np.inf), [low - 1e300, high + 1e300]]
    )
    bin_index_expr = bins.bin_index(
        bins.sturges_rule(lit(low), lit(high), lit(2**19)), col("a")
    )
    expected = np.searchsorted(edges[1:-1], values, side="right").tolist()
    assert (
        evaluate_expression(spark, bin_index_expr, "a double", values.tolist())
        == expected
    )


def test_split_fields_unquotes_and_returns_null_for_malformed_quoting(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        ',"x",': ["", "x", ""],
        '"open': None,
        'in"side': None,
        '"a"b': None,
        '"a"\r': None,
    }
    assert evaluate_expression(
        spark, split_fields(col("a")), "a string", cases
    ) == list(cases.values())
