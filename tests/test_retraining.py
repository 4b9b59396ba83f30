"""Tests for fraud and segment model retraining and for the feature encoding used in training."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.engagement import SEGMENT_NAMES
from ebbwatch.jobs import fraud, monitoring, segmentation
from ebbwatch.operators import contacts
from ebbwatch.operators.encoding import describe_encoding
from ebbwatch.operators.segment_model import CLUSTER_LABELS, fit_segment_model
from ebbwatch.plans import segments as segment_queries
from ebbwatch.plans import segments_sql
from ebbwatch.plans.drift_sql import build_engagement_ratios_sql
from ebbwatch.plans.inputs import RUN_TIME
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schemas import SCORED_CONTACTS_SCHEMA
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.models import list_saved_versions
from ebbwatch.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.test_segments import make_contact_row

DAY = 86_400
LATEST_EXECUTION_FILTER = (
    "execution_date = (SELECT max(execution_date) FROM engagement_history)"
)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segmentation_retraining_end_to_end(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    output_dir = str(tmp_path / "out")
    training_df = contacts.latest_batch(
        read_table(spark, data_dir, "engagement_history")
    )
    current_df = read_table(spark, data_dir, "engagement_current")
    log = RunLog(f"{output_dir}/log", "r")
    assert (
        segmentation.retrain(training_df, current_df, "m", RUN_TIME, output_dir, log)
        == 1
    )

    labelled_df = segmentation.read_labelled(spark, output_dir, "m")
    baseline_df = segmentation.read_baseline(spark, output_dir, "m", 1)
    tables = {"engagement_baseline": baseline_df.collect()}
    for batch, input_df, table in (
        ("training", training_df, "history"),
        ("current", current_df, "current"),
    ):
        stored_df = labelled_df.where(F.col("batch") == batch)
        original_labels_df = stored_df.withColumn("label", F.col("old_label"))
        assert collect_sorted_rows(
            original_labels_df, *input_df.columns
        ) == collect_sorted_rows(input_df)
        tables[f"engagement_{table}"] = stored_df.select(input_df.columns).collect()
    assert labelled_df.where(
        "(segment = 'NOT_ENGAGED') <> (old_segment = 'NOT_ENGAGED')"
    ).isEmpty()
    ratios_sql = f"SELECT {', '.join(baseline_df.columns)} FROM {build_engagement_ratios_sql('engagement_history')}"
    assert_matches_sql(
        baseline_df, data_dir, f"{ratios_sql} WHERE {LATEST_EXECUTION_FILTER}"
    )

    relabelled_dir = write_tables(tmp_path, tables)
    report_df = monitoring.read_report(spark, output_dir)
    assert_matches_sql(report_df, relabelled_dir, segments_sql.MONITORING_REPORT)
    summary_df = segmentation.summarise_relabelling(labelled_df)
    for batch, table in (
        ("training", "engagement_history"),
        ("current", "engagement_current"),
    ):
        indicators_sql = " || ".join(
            f"if({rule}, 1, 0)" for rule in segments_sql.INDICATOR_RULES.values()
        )
        sql = f"""{segments_sql.build_segment_evaluation_cte("0", table)}
                  SELECT {indicators_sql}, segment, status, count(*)
                  FROM contacts JOIN statuses USING (segment)
                  WHERE segment <> 'NOT_ENGAGED' GROUP BY ALL"""
        grouped = summary_df.where(F.col("batch") == batch).groupBy(
            "indicators", "segment", "status"
        )
        assert_same_rows(
            grouped.sum("row_count").collect(), fetch_sql_rows(relabelled_dir, sql)
        )


def test_retrained_clusters_are_compact_and_maximize_label_agreement(spark, sample_dir):
    result_pdf = segment_queries.segment_retrain_job(spark, sample_dir).toPandas()
    assert not result_pdf.duplicated(["batch", "indicators", "old_segment"]).any()
    points = np.array([list(map(int, bits)) for bits in result_pdf.indicators])
    weights = (result_pdf.row_count * (result_pdf.batch == "training")).to_numpy()
    names = [SEGMENT_NAMES[label] for label in CLUSTER_LABELS]
    centroids = np.array(
        [
            np.average(points, 0, weights * (result_pdf.segment == name))
            for name in names
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(result_pdf.segment) == [
        names[i] for i in squared_distances.argmin(axis=1)
    ]
    squared_deviations = ((points - np.average(points, 0, weights)) ** 2).sum(axis=1)
    assert weights @ squared_distances.min(axis=1) <= 0.6 * (
        weights @ squared_deviations
    )

    mappings = (dict(zip(names, order, strict=True)) for order in permutations(names))
    match_counts = [
        weights @ (result_pdf.segment.map(mapping) == result_pdf.old_segment)
        for mapping in mappings
    ]
    assert match_counts[0] == max(match_counts)


def make_scored_contacts_df(spark, row_counts):
    rows = Counter(
        {
            make_contact_row(label, opened=opened): n
            for (label, opened), n in row_counts.items()
        }
    )
    return create_small_dataframe(spark, rows.elements(), SCORED_CONTACTS_SCHEMA)


def test_label_assignment_is_globally_optimal_not_greedy(spark, tmp_path):
    features_df = contacts.engagement_features(
        make_scored_contacts_df(spark, {(2, 4): 5, (3, 4): 4, (2, 0): 3})
    )
    full_model = fit_segment_model(features_df)
    assert (
        len(full_model.labels),
        full_model.kept_rows,
        full_model.squared_distance,
    ) == (2, 7, 0)
    subset_model = fit_segment_model(features_df.where("email_opened = 0"))
    output_dir = str(tmp_path)
    versions = [
        segmentation.save_segment_model(spark, model, output_dir, "m")
        for model in (full_model, subset_model)
    ]
    assert (
        versions == [1, 2]
        and segmentation.load_segment_model(spark, output_dir, "m") == subset_model
    )

    reloaded_model = segmentation.load_segment_model(spark, output_dir, "m", 1)
    batch_df = make_scored_contacts_df(
        spark, dict.fromkeys([(0, 4), (77, 0), (None, 4), (9999, 0)], 1)
    )
    relabelled_df = reloaded_model.relabel(contacts.engagement_features(batch_df))
    assert dict(collect_sorted_rows(relabelled_df, "old_label", "label")) == {
        0: 3,
        77: 2,
        None: None,
        9999: 9999,
    }


def test_new_batch_is_labelled_and_monitored_with_requested_model_version(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    log = RunLog(f"{tmp_path}/metrics", "run")
    for label, opened in ((0, 4), (3, 1)):
        training_df = make_scored_contacts_df(spark, {(label, opened): 2})
        segmentation.retrain(training_df, training_df, "m", RUN_TIME, output_dir, log)
    for version, label, expect_drift in ((1, 0, False), (None, 3, True)):
        batch_df = make_scored_contacts_df(spark, {(1, 4): 2, (None, 4): 1})
        labelled_df = segmentation.apply(
            batch_df, "m", RUN_TIME, output_dir, log, version
        )
        assert collect_sorted_rows(labelled_df, "old_label", "label") == [
            (None, None),
            (1, label),
            (1, label),
        ]
        assert (
            monitoring.read_report(spark, output_dir).first().kl_email_engagement > 0
        ) == expect_drift


def test_retraining_is_skipped_without_engaged_contacts(spark, empty_dir, tmp_path):
    unengaged_df = make_scored_contacts_df(spark, {(None, 4): 3})
    log = RunLog(f"{tmp_path}/metrics", "run")
    current_df = make_scored_contacts_df(spark, {(0, 4): 1})
    assert (
        segmentation.retrain(
            unengaged_df, current_df, "m", RUN_TIME, str(tmp_path), log
        )
        is None
    )
    assert (
        list_saved_versions(spark, f"{tmp_path}/models", "m")
        == []
        == list(tmp_path.iterdir())
    )
    assert segment_queries.segment_retrain_job(spark, empty_dir).isEmpty()


def test_one_hot_encoding_uses_only_categories_of_engaged_contacts(spark, tmp_path):
    batch_df = make_scored_contacts_df(
        spark, {(0, 4): 2, (7, 1): 1, (1, 9): 1, (None, 0): 1}
    )
    encoded_df = segmentation.encode(batch_df, str(tmp_path))
    assert encoded_df.columns[2:4] == ["email_bucket_100_prcnt", "email_bucket_low"]
    non_email_buckets = "learning_bucket=0.0,event_bucket=0.0,meeting_bucket=0.0"
    assert collect_sorted_rows(describe_encoding(encoded_df).drop("contact_id")) == [
        *[("DIGITAL", "10111", f"email_bucket=100_prcnt,{non_email_buckets}")] * 2,
        ("NON_DIGITAL", "00111", non_email_buckets),
        ("UNKNOWN", "01111", f"email_bucket=Low,{non_email_buckets}"),
    ]


def test_batch_without_buckets_has_no_indicator_columns(spark, tmp_path):
    count_columns = (
        "email_sent",
        "meeting_invited",
        "webinar_invited",
        "module_started",
    )
    null_counts_df = make_scored_contacts_df(spark, {(0, 4): 1}).withColumns(
        dict.fromkeys(count_columns, F.lit(None).cast("long"))
    )
    description_df = describe_encoding(
        segmentation.encode(null_counts_df, str(tmp_path))
    )
    assert collect_sorted_rows(description_df) == [(1, "DIGITAL", "", "")]
    assert segmentation.encode(null_counts_df.limit(0), str(tmp_path)).columns == [
        "contact_id",
        "segment",
    ]
