"""Tests that the stored RFM summary matches a Python reference and that loads avoid full scans."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ebbwatch.jobs.incremental import SummaryTable
from ebbwatch.operators.running_rfm import apply_summary_corrections, initialize_summary
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources import key_ranges
from ebbwatch.sources.versioned import KeyedTable
from tests.helpers import collect_sorted_rows

MONDAY = date(2024, 1, 1)
CUSTOMER_DAYS_SCHEMA = (
    "country string, customer_id bigint, bill_date date, amount decimal(38,2)"
)


def make_customer_days_df(spark, amounts):
    """Build daily sales from amounts keyed by (country, customer ID, days since ``MONDAY``)."""
    rows = [
        (country, customer_id, MONDAY + timedelta(day), Decimal(amount))
        for (country, customer_id, day), amount in amounts.items()
    ]
    return create_small_dataframe(spark, rows, CUSTOMER_DAYS_SCHEMA)


def compute_expected_summary(amounts, customer_ids):
    weekly_totals = defaultdict(Counter)
    purchase_dates = defaultdict(list)
    for (_, customer_id, day), amount in amounts.items():
        weekly_totals[customer_id][MONDAY + timedelta(day - day % 7)] += Decimal(amount)
        purchase_dates[customer_id].append(MONDAY + timedelta(day))
    for customer_id in sorted(customer_ids):
        totals = weekly_totals[customer_id]
        last_date = max(purchase_dates[customer_id], default=None)
        yield customer_id, sorted(totals), last_date, totals.total(), (
            totals[min(totals)] if totals else None
        )


def assert_summary_corrected(spark, old_amounts, new_amounts):
    """Assert that the corrected summary matches ``new_amounts``; return the (customer, week) pairs read."""
    deltas = {
        key: new_amounts.get(key, 0) - old_amounts.get(key, 0)
        for key in old_amounts | new_amounts
    }
    deltas = {key: delta for key, delta in deltas.items() if delta}
    requested_weeks = set()

    def read_days(keys_df):
        requested_weeks.update(
            (customer_id, (day - MONDAY).days // 7)
            for customer_id, day in keys_df.collect()
        )
        return make_customer_days_df(spark, new_amounts).join(
            keys_df, keys_df.columns, "left_semi"
        )

    summary_df = initialize_summary(make_customer_days_df(spark, old_amounts))
    rows = apply_summary_corrections(
        summary_df, make_customer_days_df(spark, deltas), read_days
    ).collect()
    changed_ids = {customer_id for _, customer_id, _ in deltas}
    assert sorted(map(tuple, rows)) == list(
        compute_expected_summary(new_amounts, changed_ids)
    )
    return requested_weeks


def test_random_corrections_match_full_recomputation(spark):
    rng = random.Random(5)
    old_amounts = {}
    new_amounts = {}
    for customer_id in range(1500):
        for _ in range(rng.randint(1, 6)):
            key = (
                rng.choice(["NL", "BE"]),
                customer_id,
                rng.choice([0, 3, 6, 7, 13, 21, 22, 400]),
            )
            old_amounts[key], new_amounts[key] = rng.choices([0, 0, 1, 2, 3], k=2)
    assert assert_summary_corrected(
        spark, dict(+Counter(old_amounts)), dict(+Counter(new_amounts))
    )


def test_corrections_read_only_weeks_needed_to_apply_credits(spark):
    old_amounts = {
        ("NL", customer_id, 7 * week): 5
        for customer_id in range(5)
        for week in (1, 2, 4, 6, 9)
    }
    new_amounts = old_amounts | {
        ("NL", 0, 0): 1,
        ("NL", 0, 80): 1,
        ("BE", 5, 3): 1,
        ("NL", 1, 28): 2,
    }
    del new_amounts["NL", 2, 7], new_amounts["NL", 3, 63], new_amounts["NL", 4, 63]
    new_amounts["BE", 4, 64] = 5
    assert assert_summary_corrected(spark, old_amounts, new_amounts) == {
        (1, 4),
        (2, 1),
        (2, 2),
        (3, 9),
        (3, 6),
    }


def test_merge_updating_all_customers_avoids_full_history_scan(
    spark, tmp_path, monkeypatch, new_events
):
    num_customers, num_days = 100, 1400

    def make_lines_df(start_day, end_day, amount):
        return spark.range(
            start_day * num_customers, end_day * num_customers
        ).selectExpr(
            "'NL' AS country",
            f"id % {num_customers} AS customer_id",
            "id AS bill_number",
            f"date_add(DATE '{MONDAY}', int(id / {num_customers})) AS bill_date",
            f"{amount} AS amount",
            "1.00 AS units",
        )

    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 3200)
    table = SummaryTable(spark, str(tmp_path))
    table.merge(0, make_lines_df(0, num_days, "1.00"))
    event_offset = len(new_events())
    table.merge(
        1,
        make_lines_df(num_days, num_days + 1, "9.00").union(
            make_lines_df(num_days - 1, num_days, "-1.00")
        ),
    )
    tasks = [
        json.loads(event)
        for event in new_events()[event_offset:]
        if "TaskEnd" in event[:40]
    ]
    records_read = sum(
        task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
    )
    assert 0 < records_read < num_customers * num_days / 8

    def count_by_rfm_values(summary_df):
        rfm_columns = "last_purchase_date", "frequency", "monetary_value"
        return collect_sorted_rows(summary_df.groupBy(*rfm_columns).count())

    last_date = MONDAY + timedelta(num_days)
    assert count_by_rfm_values(table.read()) == [
        (last_date, 200, (199 * 7 - 1 + 9) / 200, num_customers)
    ]
    assert count_by_rfm_values(table.read(before=1)) == [
        (last_date - timedelta(1), 199, 7.0, num_customers)
    ]


def test_date_partitioned_lookup_handles_extreme_and_omitted_dates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 150)
    rows = [
        (key, date(1969, 11, 1) + timedelta(day))
        for key in range(-4, 4)
        for day in range(128)
    ]
    rows += [(2, date(1800, 5, 5)), (2, date(9999, 12, 31))]
    schema = "id bigint, day date"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id", "day"], range_by="id", dated_by="day"
    )
    table.upsert(0, create_small_dataframe(spark, rows, schema))
    assert (
        len(list(tmp_path.rglob("key_range=*")))
        > len(list(tmp_path.rglob("day_range=*")))
        > 4
    )

    lookup_keys = [*rows[::331], *rows[-2:]]
    assert set(
        collect_sorted_rows(
            table.lookup(create_small_dataframe(spark, lookup_keys, schema))
        )
    ) == set(lookup_keys)
    assert table.lookup(spark.range(2, 3)).count() == 130


def test_lookup_raises_when_partition_columns_are_missing(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "id bigint", ["id"]).upsert(0, spark.range(3))
    partitioned_table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], range_by="id"
    )
    with pytest.raises(ValueError, match="rebuild its table"):
        partitioned_table.lookup(spark.range(1))
    partitioned_table.upsert(0, spark.range(3), delete_when=F.lit(True))
    assert partitioned_table.lookup(spark.range(1)).isEmpty()
