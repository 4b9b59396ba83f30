"""Tests for storage read/write round trips and failure recovery."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources.csv_files import (
    read_csv,
    read_csv_by_name,
    read_matching_csv,
    write_csv,
)
from ebbwatch.sources.metrics import RunLog, create_metric_rows, read_metrics
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.versioned import AppendTable, KeyedTable
from tests.helpers import sort_rows, collect_sorted_rows

MONDAY = datetime(2025, 1, 6, 6)
TUESDAY = datetime(2025, 1, 7, 6)

CSV_SCHEMA = (
    "text string, number double, money decimal(38,2), day date, moment timestamp_ntz"
)
CSV_ROWS = st.lists(
    st.tuples(
        st.none() | st.text(' ,"\\\n\r\t#07aé\u2028'),
        st.none() | st.floats(allow_nan=False),
        st.none() | st.decimals(-(10**20), 10**20, places=2),
        st.none() | st.dates(date(1900, 1, 1)),
        st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
    ),
    max_size=40,
)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 007 ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "#x",
    "null",
    "text",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=CSV_ROWS)
@example(rows=[(text, None, None, None, None) for text in EDGE_CASE_STRINGS])
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(create_small_dataframe(spark, rows, CSV_SCHEMA), path)
    assert collect_sorted_rows(
        read_csv(spark, path, CSV_SCHEMA, multiline=True)
    ) == sort_rows(rows)


def test_read_matching_csv_filters_by_filename(spark, tmp_path):
    filenames = ["processed_a.csv", "old_processed.csv", "raw.csv", "_processed"]
    for index, filename in enumerate(filenames):
        (tmp_path / filename).write_text(f"id\n{index}\n")
    assert collect_sorted_rows(
        read_matching_csv(spark, str(tmp_path), "processed")
    ) == [(0,), (1,)]
    with pytest.raises(FileNotFoundError):
        read_matching_csv(spark, str(tmp_path), "result")


def test_csv_readers_validate_header_or_resolve_columns_by_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("ACCOUNT,NET,Id\n007,1.50,4.0\n")
    partial_schema = "id long, amount decimal(9,2)"
    df = read_csv_by_name(spark, str(path), partial_schema, renames={"NET": "amount"})
    assert collect_sorted_rows(df, "id", "account", "amount") == [
        (4, "007", Decimal("1.50"))
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(path), "id long, net double, account string").collect()


def test_read_table_loads_version_from_subdirectory(spark, tiny_dir, tmp_path):
    config_df = read_table(spark, tiny_dir, "tenant_config")
    config_df.write.parquet(f"{tmp_path}/tenant_config.parquet/2")
    versioned_df = read_table(spark, str(tmp_path), "tenant_config", version="2")
    assert collect_sorted_rows(versioned_df) == collect_sorted_rows(config_df)


def test_step_rerun_overwrites_only_its_own_metrics(spark, tmp_path):
    steps = [("01", "a", 1), ("01", "b", "x"), ("a/b:c", "a", 2), ("01", "a", 3)]
    for run_id, step, value in steps:
        RunLog(str(tmp_path), run_id).record(
            step, create_metric_rows(spark, "model", {step: value})
        )
    assert collect_sorted_rows(read_metrics(spark, str(tmp_path)).drop("subject")) == [
        ("01", "a", 3.0, None),
        ("01", "b", None, "x"),
        ("a/b:c", "a", 2.0, None),
    ]


def make_report_df(spark, run_time, num_rows=2500):
    return spark.range(num_rows, numPartitions=2).select(
        F.col("id").alias("customer_id"),
        F.lit(["NL", "TR", "JP", "ZZ"])[F.col("id") % 4].alias("country"),
        F.when(F.col("id") == 0, F.repeat(F.lit('é",'), 20_000)).alias(
            "source_customer_ids"
        ),
        (F.col("id") / 100).cast("decimal(38,2)").alias("sales_12m"),
        F.lit(str(run_time)).cast("timestamp_ntz").alias("execution_date"),
    )


class FailingSink:
    def append_run(self, df, run_time):
        raise ConnectionError("down")


def test_uncommitted_load_is_ignored_until_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    table.write(0, spark.range(1))
    no_success_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    spark.range(5, 7).write.options(**no_success_marker_options).parquet(
        f"{tmp_path}/load=1"
    )
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.write(1, spark.range(5, 8))
    assert collect_sorted_rows(table.read()) == [(0,), (5,), (6,), (7,)]


def test_range_partitioned_lookup_supports_full_bigint_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ebbwatch.sources.key_ranges.ROWS_PER_RANGE", 2)
    ids = [-(2**63), -1, 0, 5, *range(2**62, 2**62 + 5), 2**63 - 1]
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], range_by="id")
    table.upsert(0, create_small_dataframe(spark, zip(ids), "id bigint"))
    for lookup_ids in (ids[::3], [7], []):
        matched_df = table.lookup(
            create_small_dataframe(spark, zip(lookup_ids), "id bigint")
        )
        assert collect_sorted_rows(matched_df) == sort_rows(
            zip(set(lookup_ids) & set(ids))
        )
    assert len(list(tmp_path.rglob("key_range=*"))) > 1


@pytest.mark.parametrize("range_by", [None, "id"])
def test_upserts_match_reference_dict_across_snapshots_and_retries(
    spark, tmp_path, monkeypatch, range_by
):
    monkeypatch.setattr("ebbwatch.sources.key_ranges.ROWS_PER_RANGE", 1)
    table = KeyedTable(spark, str(tmp_path), "id int, value int", ["id"], 2, range_by)
    loads = [
        {1: 1, 2: 2, 9: None},
        {2: None, 3: 3},
        {1: 4},
        {},
        {2: 5, 3: None},
        {1: None},
    ]
    expected = {}
    for load_id, changes in enumerate(loads):
        previous_rows = sorted(expected.items())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        changes_df = create_small_dataframe(spark, changes.items(), "id int, value int")
        for _ in range(2):
            table.upsert(load_id, changes_df, delete_when=F.col("value").isNull())
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=load_id)) == previous_rows
        matched_df = table.lookup(create_small_dataframe(spark, [[2], [3]], "id int"))
        assert collect_sorted_rows(matched_df) == [
            item for item in sorted(expected.items()) if item[0] in (2, 3)
        ]
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(1, changes_df)
