"""Scalability tests covering query plans, data skew and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ebbwatch import runtime
from ebbwatch.jobs import billing as billing_job
from ebbwatch.operators import billing, customers, drift, invoices
from ebbwatch.operators.tenants import Tenants
from ebbwatch.plans import churn, sales
from ebbwatch.plans.inputs import RUN_TIME
from ebbwatch.sources import key_ranges, versioned
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.versioned import AppendTable, KeyedTable
from ebbwatch.streaming.sales import CustomerSummary
from tests.helpers import collect_sorted_rows

NUM_ROWS = 120_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_task_metrics(events, group, metric):
    tasks = [
        json.loads(event) for event in events if '"SparkListenerTaskEnd"' in event[:40]
    ]
    return [task["Task Metrics"][f"{group} Metrics"][metric] for task in tasks]


def get_max_shuffle_records_read(events):
    """Return the maximum number of shuffle records read by a single task."""
    return max(get_task_metrics(events, "Shuffle Read", "Total Records Read"))


@pytest.fixture
def many_tasks(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_event_log_exposes_join_operators_to_plan_check(spark, new_events):
    spark.range(2).join(spark.range(2), "id").collect()
    assert any("BroadcastHashJoin" in event for event in new_events())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(sales.purchase_gaps(spark, tiny_dir))
    pushed_filters, read_schema = plan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        "LessThan(bill_date,2025-01-01)" in pushed_filters
        and "EqualTo(tenant,EU)" in pushed_filters
    )
    assert not any(
        name in read_schema for name in ("source_customer_id", "units", "loaded_at")
    )


def test_all_customer_features_share_one_shuffle(spark, tiny_dir):
    daily_df = runtime.materialize(sales.daily_sales(spark, tiny_dir))
    features_df = customers.customer_features(daily_df, F.lit(RUN_TIME.date()))
    assert get_executed_plan(features_df).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(churn.top_customers_at_risk(spark, tiny_dir))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )


def test_skewed_customer_does_not_overload_any_task(spark, many_tasks, new_events):
    lines_df = spark.range(NUM_ROWS).selectExpr(
        "'NL' AS country",
        "if(id % 2 = 0, 0, id % 5000) AS customer_id",
        "if(id % 4 = 0, 0, id) AS bill_number",
        "date_add(DATE '2022-01-01', int(id % 999)) AS bill_date",
        "1.00 AS amount",
        "1.00 AS units",
    )
    daily_df = invoices.daily_sales(invoices.purchases_before(lines_df, RUN_TIME))
    assert customers.recency_and_cadence(daily_df).count() == 2501
    assert get_max_shuffle_records_read(new_events()) < NUM_ROWS / 16


def test_single_feature_ks_test_is_distributed_across_tasks(
    spark, many_tasks, new_events
):
    baseline_df = spark.range(NUM_ROWS).selectExpr("if(id % 3 = 0, 5D, 1e12 + id) AS x")
    counts_df = drift.value_counts(baseline_df, baseline_df.where("x > 5"), ["x"])
    [(statistic,)] = collect_sorted_rows(
        drift.ks_two_sample(counts_df, method="asymp"), "ks_statistic"
    )
    assert statistic == pytest.approx(1 / 3)
    assert get_max_shuffle_records_read(new_events()) < NUM_ROWS / 8


def test_large_file_parsing_is_distributed_across_tasks(spark):
    content = F.concat(F.lit("bill_number"), F.repeat(F.lit("\n7"), NUM_ROWS)).alias(
        "content"
    )
    files_df = spark.range(1).selectExpr(
        "id AS file_id", "'EU' AS tenant", "'billing' AS file_name"
    )
    records_df = billing.parse_records(files_df.select("*", content))
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 2


def test_typical_exports_are_written_once_without_shuffle(
    spark, tiny_dir, tmp_path, new_events
):
    files_df = runtime.materialize_table(
        read_table(spark, tiny_dir, "billing_files").repartition(8)
    )
    event_offset = len(new_events())
    accepted_df = billing_job.load(files_df, str(tmp_path))
    events = new_events()[event_offset:]
    record_count = (
        accepted_df.count() + billing_job.read_quarantine(spark, str(tmp_path)).count()
    )
    assert (
        sum(get_task_metrics(events, "Shuffle Write", "Shuffle Records Written")) == 0
    )
    assert (
        sum(get_task_metrics(events, "Output", "Records Written")) == record_count > 0
    )


def test_small_batch_avoids_full_history_scan(spark, tmp_path, monkeypatch, new_events):
    def make_lines_df(start, end):
        return spark.range(start, end).selectExpr(
            "'NL' AS country",
            "id * 7919 % 20000 AS customer_id",
            "id AS bill_number",
            "date_add(DATE '2022-01-01', int(id / 200)) AS bill_date",
            "1.00 AS amount",
            "1.00 AS units",
        )

    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 600)
    job = CustomerSummary(spark, str(tmp_path), Tenants({"EU": ["NL"]}), RUN_TIME)
    job.store(make_lines_df(0, NUM_ROWS), 0)
    event_offset = len(new_events())
    job.store(make_lines_df(NUM_ROWS - 5, NUM_ROWS + 5), 1)
    stored_row_count = 2 * NUM_ROWS
    assert (
        sum(get_task_metrics(new_events()[event_offset:], "Input", "Records Read"))
        < stored_row_count / 15
    )
    daily_df = job.history.daily.read()
    assert daily_df.agg(F.sum("amount"), F.count("*")).first() == (
        NUM_ROWS + 10,
        NUM_ROWS + 5,
    )


@pytest.mark.parametrize(
    "key",
    ["id", "xxhash64(id)", "id % 3 * 1e15 + id", "if(id % 5 = 0, xxhash64(id), id)"],
)
def test_lookup_prunes_partitions_for_any_key_distribution(
    spark, tmp_path, monkeypatch, settings, new_events, key
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", NUM_ROWS // 12)
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    source_df = spark.range(NUM_ROWS).select(
        F.expr(key).cast("bigint").alias("key"), "id"
    )
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, id bigint", ["key"], range_by="key"
    )
    table.upsert(0, source_df)
    assert 8 < len(list(tmp_path.rglob("key_range=*"))) <= 27

    matched_df = table.lookup(
        runtime.materialize(source_df.where("id = 777").select("key"))
    )
    event_offset = len(new_events())
    assert collect_sorted_rows(matched_df, "id") == [(777,)]
    assert (
        sum(get_task_metrics(new_events()[event_offset:], "Input", "Records Read"))
        < NUM_ROWS / 10
    )
    assert (
        "key_range"
        in get_executed_plan(matched_df)
        .split("PartitionFilters")[1]
        .split("PushedFilters")[0]
    )


def test_load_listing_is_cached_until_another_writer_appends(
    spark, tmp_path, monkeypatch
):
    listing_calls = []
    list_finished = versioned.finished_numbers
    monkeypatch.setattr(
        versioned,
        "finished_numbers",
        lambda *args: listing_calls.append(args) or list_finished(*args),
    )
    table, other_writer = (
        AppendTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for load_id in range(3):
        table.write(load_id, spark.range(1))
    assert (table.loads(), len(listing_calls)) == ([0, 1, 2], 1)
    other_writer.write(7, spark.range(1))
    assert table.loads() == [0, 1, 2, 7]


def test_large_lookup_shuffles_only_matching_key_blocks(
    spark, tmp_path, monkeypatch, many_tasks, new_events
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 100)
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(0, spark.range(NUM_ROWS))
    table.upsert(1, spark.range(0, NUM_ROWS, 2))
    matched_df = table.lookup(
        spark.range(NUM_ROWS - 3000, NUM_ROWS + 50, 3), block=F.shiftright("id", 10)
    )
    assert matched_df.count() == 1000
    assert get_max_shuffle_records_read(new_events()) < NUM_ROWS / 32 / 4


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for materialize in (runtime.materialize, runtime.materialize_table):
        existing_files = set(checkpoint_dir.rglob("part-*"))
        materialized_df = materialize(spark.range(3))
        assert set(checkpoint_dir.rglob("part-*")) - existing_files
        assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_small_tables_are_broadcast_or_collected(spark, many_tasks):
    small_df = spark.range(5)
    large_df = spark.range(runtime.MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" in get_executed_plan(
        large_df.join(runtime.broadcast_if_small(small_df), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        small_df.join(runtime.broadcast_if_small(large_df), "id")
    )
    with pytest.raises(ValueError, match="at most 4 rows of ids"):
        runtime.collect_bounded(small_df, 4, "ids")


def test_drift_metrics_share_scans_and_skip_python_udfs_for_large_samples(
    spark, new_events
):
    baseline_df = spark.range(NUM_ROWS).select((F.col("id") / 7).alias("x"))
    counts_df = drift.value_counts(baseline_df, baseline_df.where("x >= 1000"), ["x"])
    event_offset = len(new_events())
    [report] = drift.drift_report(counts_df).collect()
    events = new_events()[event_offset:]
    assert (report.ks_statistic, report.drift) == (
        pytest.approx(7000 / NUM_ROWS),
        "DETECTED",
    )
    assert (
        NUM_ROWS
        <= sum(get_task_metrics(events, "Input", "Records Read"))
        < 4.5 * NUM_ROWS
    )
    assert not any("ArrowEvalPython" in event for event in events)
