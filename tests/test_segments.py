"""Tests for segment rules, feature encoding, silhouette scores and the monitoring job."""

from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.jobs import monitoring
from ebbwatch.operators import contacts, encoding, segments, silhouette
from ebbwatch.operators.columns import SchemaError
from ebbwatch.operators.indicators import IndicatorSpace
from ebbwatch.operators.panel_silhouette import approx_silhouette
from ebbwatch.plans import drift, segments_sql
from ebbwatch.plans import segments as queries
from ebbwatch.plans.inputs import RUN_TIME
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schemas import SCORED_CONTACTS_SCHEMA
from ebbwatch.sources.metrics import RunLog, read_metrics
from ebbwatch.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)


def make_contact_row(label, sent=4, opened=4, modules=0):
    return (
        1,
        "EU",
        "NL",
        sent,
        opened,
        0,
        0,
        0,
        0,
        modules,
        0,
        0,
        label,
        date(2025, 1, 2),
        "v",
    )


def build_engagement_features(spark, rows):
    return contacts.engagement_features(
        create_small_dataframe(spark, rows, SCORED_CONTACTS_SCHEMA)
    )


def describe_segments(features_df):
    profile_df = segments.build_segment_profile(
        segments.aggregate_segment_stats(features_df)
    )
    return segments.add_segment_description(segments.add_segment_status(profile_df))


def compute_pairwise_silhouette(labels, points):
    """Return the exact mean silhouette per segment and overall, using all pairwise distances."""
    labels, scores = np.array(labels), []
    masks = {name: labels == name for name in set(labels.tolist())}
    for label, point in zip(labels, points, strict=True):
        distances, peer_count = (
            np.linalg.norm(points - point, axis=1),
            masks[label].sum() - 1,
        )
        intra_dist = distances[masks[label]].sum() / max(peer_count, 1)
        nearest_dist = min(
            distances[mask].mean() for name, mask in masks.items() if name != label
        )
        scores.append(
            (nearest_dist - intra_dist) / (max(intra_dist, nearest_dist) or 1)
            if peer_count
            else 0
        )
    segment_means = {name: np.mean(scores, where=mask) for name, mask in masks.items()}
    return {"ALL": np.mean(scores), **segment_means}


def load_indicator_rows(data_dir):
    rows = fetch_sql_rows(data_dir, segments_sql.SEGMENT_INDICATOR_MATRIX)
    return [row[:2] for row in rows], np.array([row[3:] for row in rows])


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_segment_at_thresholds_is_aligned_and_missing_segments_keep_model_stable(spark):
    features_df = build_engagement_features(
        spark, [make_contact_row(0)] * 9 + [make_contact_row(0, opened=1, modules=3)]
    )
    status_df = describe_segments(features_df)
    expected_description = "ClusterSize=10,\nEMAIL_ENG=90.0%,\nLEARNING_ENG=10.0%"
    assert collect_sorted_rows(status_df, "status", "description") == [
        ("aligned with train results", expected_description),
        *[("not formed", None)] * 4,
    ]
    assert collect_sorted_rows(segments.evaluate_model_health(status_df)) == [
        (0, "Stable")
    ]
    not_formed_df = status_df.where("segment_size = 0")
    assert collect_sorted_rows(
        segments.find_missing_segments(features_df)
    ) == collect_sorted_rows(not_formed_df, "segment")


def test_selectively_engaged_segment_with_too_few_emails_is_misclassified(spark):
    status_df = describe_segments(
        build_engagement_features(
            spark, [make_contact_row(3, opened=1)] * 19 + [make_contact_row(3, sent=1)]
        )
    )
    assert collect_sorted_rows(segments.evaluate_model_health(status_df)) == [
        (1, "Dropped")
    ]
    null_sent_row = (
        describe_segments(
            build_engagement_features(spark, [make_contact_row(3, sent=None)])
        )
        .where("segment_size > 0")
        .first()
    )
    assert "MIN_EMAIL_SENT=nan," in null_sent_row.description


def test_encodes_scales_and_aligns_features(spark):
    rows = [("b", 2, 7), ("a", 6, 7), (None, None, 7)]
    df = create_small_dataframe(spark, rows, "c string, x int, k int")
    one_hot_df = encoding.one_hot(df, {"is_a": ("c", "a")})
    encoded_df = encoding.label_encode(
        encoding.min_max_scale(one_hot_df, ["x", "k"]), "c", "code"
    )
    assert encoded_df.collect() == [
        ("b", 0, 0, 0, 1),
        ("a", 1, 0, 1, 0),
        (None, None, 0, 0, None),
    ]
    assert encoding.align_features(df, ["k", "gone", "x"]).first() == (7, 0, 2)
    assert encoding.align_features(df, ["k", "gone", "x"], missing="drop").columns == [
        "k",
        "x",
    ]


def test_identical_rows_yield_zero_variance_null_silhouette_and_one_cluster(
    spark, caplog
):
    features_df = build_engagement_features(spark, [make_contact_row(0)] * 3)
    space = IndicatorSpace(features_df)
    assert collect_sorted_rows(space.matrix().distinct()) == [
        (1, "DIGITAL", 0, *[0.0] * 10)
    ]
    assert "email_low" in caplog.text and "email_full" not in caplog.text
    assert (
        collect_sorted_rows(space.principal_components(), "pc1", "pc2")
        == [(0.0, 0.0)] * 3
    )
    assert (
        collect_sorted_rows(space.kmeans(), "indicators", "cluster")
        == [("0000000000", 0)] * 3
    )
    null_score_rows = [("ALL", 3, None), ("DIGITAL", 3, None)]
    assert collect_sorted_rows(silhouette.silhouette(features_df)) == null_score_rows
    assert (
        collect_sorted_rows(approx_silhouette(features_df, ["email_sent"]))
        == null_score_rows
    )


def test_indicator_silhouette_matches_pairwise_reference(spark, filled_dir):
    keys, points = load_indicator_rows(filled_dir)
    expected = compute_pairwise_silhouette([segment for _, segment in keys], points)
    actual = dict(
        collect_sorted_rows(
            queries.segment_silhouette(spark, filled_dir), "segment", "silhouette"
        )
    )
    assert actual == {name: round(score, 3) for name, score in expected.items()}


def test_raw_feature_silhouette_approximates_pairwise_reference(spark, filled_dir):
    feature_columns = ", ".join(contacts.MONITORED_FEATURES)
    sql = f"{segments_sql.build_segment_evaluation_cte('0')} SELECT segment, {feature_columns} FROM contacts"
    rows = [
        row
        for row in fetch_sql_rows(filled_dir, sql)
        if None not in row and row[0] != "NOT_ENGAGED"
    ]
    labels = [row[0] for row in rows]
    points = np.array([row[1:] for row in rows], float)
    scaled = (points - points.min(axis=0)) / np.maximum(np.ptp(points, axis=0), 1e-300)
    actual = queries.approx_silhouette_raw_features(spark, filled_dir).collect()
    assert {row.segment: row.row_count for row in actual} == Counter(
        labels, ALL=len(labels)
    )
    expected = compute_pairwise_silhouette(labels, scaled)
    assert {row.segment: row.silhouette for row in actual} == pytest.approx(
        expected, abs=0.001
    )


def test_approx_silhouette_handles_segments_larger_than_panel_size(spark):
    rng = np.random.default_rng(5)
    points_by_segment = {
        "wide": rng.lognormal(0, 1, (9000, 2)),
        "copies": np.vstack([np.full((3000, 2), 3.0), rng.normal(3, 1, (3000, 2))]),
        "small": rng.normal(6, 0.3, (4, 2)),
        "lone": np.zeros((1, 2)),
    }
    labels = [
        name
        for name, segment_points in points_by_segment.items()
        for _ in segment_points
    ]
    points = np.vstack(list(points_by_segment.values()))
    df = create_small_dataframe(
        spark, zip(labels, *points.T), "segment string, x double, y double"
    )
    actual = dict(
        collect_sorted_rows(approx_silhouette(df, ["x", "y"]), "segment", "silhouette")
    )
    expected = compute_pairwise_silhouette(labels, points / np.ptp(points, axis=0))
    assert actual == pytest.approx(expected, abs=0.02)


def compute_silhouette_1d(segment_values):
    """Return exact mean silhouettes for two 1-D segments, using prefix sums of sorted values."""

    def sum_distances(values, reference):
        reference = np.sort(reference)
        count_below = np.searchsorted(reference, values)
        prefix_sums = np.r_[0, np.cumsum(reference)]
        return (
            values * (2 * count_below - len(reference))
            + prefix_sums[-1]
            - 2 * prefix_sums[count_below]
        )

    scores = []
    for values, other_values in (segment_values, segment_values[::-1]):
        intra_dist = sum_distances(values, values) / (len(values) - 1)
        nearest_dist = sum_distances(values, other_values) / len(other_values)
        scores.append(
            (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist)
        )
    return {
        "a": scores[0].mean(),
        "b": scores[1].mean(),
        "ALL": np.concatenate(scores).mean(),
    }


def make_segments_with_outliers(spark, seed, whole_numbers):
    rng = np.random.default_rng(seed)
    values = rng.uniform([[1], [40]], [[30], [70]], (2, 100_000))
    outlier_mask = rng.random(values.shape) < 0.0005
    values[outlier_mask] = rng.uniform(20_000, 60_000, outlier_mask.sum())
    values = np.floor(values) if whole_numbers else values.round(3)
    arrow_table = pa.table(
        {"segment": np.repeat(["a", "b"], 100_000), "x": values.ravel()}
    )
    return spark.createDataFrame(arrow_table), compute_silhouette_1d(values)


@pytest.mark.parametrize(
    "seed, whole_numbers", [(0, True), (1, True), (2, False), (3, False)]
)
def test_approx_silhouette_is_robust_to_outliers(spark, seed, whole_numbers):
    df, expected = make_segments_with_outliers(spark, seed, whole_numbers)
    actual = dict(
        collect_sorted_rows(approx_silhouette(df, ["x"]), "segment", "silhouette")
    )
    assert actual == pytest.approx(expected, abs=0.02)


def test_panel_size_increases_until_standard_error_is_within_tolerance(spark):
    df, expected = make_segments_with_outliers(spark, 4, whole_numbers=False)
    with pytest.raises(ValueError, match="panels of 64 points leave a standard error"):
        approx_silhouette(df, ["x"], panel_sizes=[64])
    scores_df = approx_silhouette(df, ["x"], panel_sizes=[64, 8192])
    assert dict(
        collect_sorted_rows(scores_df, "segment", "silhouette")
    ) == pytest.approx(expected, abs=0.02)


def test_one_hot_infers_categories_and_generates_unique_sanitized_names(spark):
    df = create_small_dataframe(
        spark, [(">0.5", "x"), ("0.5", None), (None, "x")], "a string, b string"
    )
    encoded_df = encoding.one_hot(df, ["b", "a"])
    assert encoded_df.columns == ["a", "b", "b_x", "a_0_5", "a_0_5_"]
    assert [row[2:] for row in encoded_df.collect()] == [
        (1, 0, 1),
        (0, 1, 0),
        (1, 0, 0),
    ]


def test_pca_matches_numpy_svd(spark, filled_dir):
    keys, points = load_indicator_rows(filled_dir)
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis) > 0.001][0]) for axis in axes]
    )
    expected = [
        (*key, *projection)
        for key, projection in zip(keys, centred @ oriented_axes.T, strict=True)
    ]
    assert_same_rows(queries.segment_pca(spark, filled_dir).collect(), expected)


def test_kmeans_refit_converges_with_low_inertia(spark, sample_dir):
    keys, expected_points = load_indicator_rows(sample_dir)
    clusters_pdf = queries.segment_kmeans_refit(spark, sample_dir).toPandas()
    expected_patterns = [
        "".join(map(str, point.astype(int))) for point in expected_points
    ]
    rows = zip(
        zip(clusters_pdf.contact_id, clusters_pdf.segment), clusters_pdf.indicators
    )
    assert Counter(rows) == Counter(zip(keys, expected_patterns))
    points = np.array([list(map(int, pattern)) for pattern in clusters_pdf.indicators])
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_array_equal(
        clusters_pdf.cluster, squared_distances.argmin(axis=1)
    )
    np.testing.assert_allclose(
        clusters_pdf.squared_distance, squared_distances.min(axis=1)
    )
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_pca_kmeans_and_silhouette_handle_empty_input(spark, empty_dir):
    assert queries.segment_pca(spark, empty_dir).isEmpty()
    assert queries.segment_kmeans_refit(spark, empty_dir).isEmpty()
    assert collect_sorted_rows(
        queries.approx_silhouette_raw_features(spark, empty_dir)
    ) == [("ALL", 0, None)]


def test_metrics_log_contains_all_run_metrics(spark, awkward_dir):
    [report] = fetch_sql_rows(awkward_dir, segments_sql.MONITORING_REPORT)
    expected = [
        ("model", "report_period", None, report[0]),
        ("model", "silhouette", report[1], None),
        ("model", "training_silhouette", 0.84, None),
        ("model", "performance", None, report[-1].upper()),
    ]
    for name, kl, p_value, drift_status in drift.drift_report(
        spark, awkward_dir
    ).collect():
        expected += [(name, "kl", kl, None), (name, "p_value", p_value, None)]
        expected += [(name, "drift", None, drift_status)]
    for name, status, description in fetch_sql_rows(
        awkward_dir, segments_sql.SEGMENT_STATUS
    ):
        expected += [
            (name, "status", None, status),
            (name, "description", None, description),
        ]
    actual = queries.monitoring_metrics_log(spark, awkward_dir).collect()
    assert_same_rows(actual, [("monitor-2025-01-15", *row) for row in expected])


def test_second_run_overwrites_report_and_appends_metrics(spark, tiny_dir, tmp_path):
    def read_by_tenant(table_name):
        df = read_table(spark, tiny_dir, table_name)
        return {
            t: df.where(F.col("tenant") == t).drop("tenant")
            for t in ("EU", "APAC", "LA")
        }

    inputs = read_by_tenant("engagement_baseline"), read_by_tenant("engagement_current")
    output_dir = str(tmp_path / "out")
    metrics_dir = str(tmp_path / "metrics")
    with pytest.raises(
        SchemaError, match="scored contacts of EU: email_opened is missing"
    ):
        monitoring.run(
            inputs[0], inputs[0], RUN_TIME, output_dir, RunLog(metrics_dir, "bad")
        )
    for run_id in ("first", "second"):
        monitoring.run(*inputs, RUN_TIME, output_dir, RunLog(metrics_dir, run_id))
    report_df = monitoring.read_report(spark, output_dir)
    assert_matches_sql(report_df, tiny_dir, segments_sql.MONITORING_REPORT)
    counts_by_run = dict(
        read_metrics(spark, metrics_dir).groupBy("run_id").count().collect()
    )
    assert counts_by_run == {
        "first": counts_by_run["second"],
        "second": counts_by_run["first"],
    }
