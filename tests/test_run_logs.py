"""Tests for the run logs written by the churn and monitoring jobs."""

from datetime import date, timedelta

import pytest

from ebbwatch.jobs import monitoring
from ebbwatch.operators.indicators import NAMES
from ebbwatch.operators.tenants import Tenants
from ebbwatch.plans.churn import STORED_MODEL_PARAMS
from ebbwatch.plans.inputs import RUN_TIME
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schemas import SCORED_CONTACTS_SCHEMA
from ebbwatch.sources.metrics import RunLog, read_metrics
from ebbwatch.sources.tables import read_table
from tests.helpers import make_invoice_line, make_invoice_lines_df, collect_sorted_rows
from tests.test_month_close import make_monthly_bills
from tests.test_segments import make_contact_row

TENANTS = Tenants({"EU": ["TR", "NL", "BE", "BE", "AT"], "APAC": ["TR", "JP"]})
NEXT_WEEK = RUN_TIME + timedelta(weeks=1)
AUGUST = date(2024, 8, 19)
DECEMBER = date(2024, 12, 2)
AHEAD = date(2025, 2, 1)
NORMAL_RUN = [
    (RUN_TIME, "APAC", 9, 8, AUGUST, DECEMBER, "JP,TR", None, 1, "ok"),
    (RUN_TIME, "EU", 7, 6, AUGUST, AHEAD, "NL", "AT,BE,TR", 2, "ok"),
    (RUN_TIME, "eu", 1, 0, None, None, None, None, 0, "empty"),
]


@pytest.fixture
def lines(spark):
    """Invoice lines where the Turkish customer is billed by APAC and reported to EU."""
    return make_invoice_lines_df(
        spark,
        *make_monthly_bills(1, 4),
        *make_monthly_bills(2, 4, tenant="APAC", country="JP"),
        *make_monthly_bills(3, 4, tenant="APAC", country="TR"),
        make_invoice_line(1, 8, AHEAD, 5),
        make_invoice_line(1, 9, None, 5),
        make_invoice_line(4, 1, "2020-01-01", 5, country="be"),
        make_invoice_line(5, 1, "2020-01-01", 5, tenant="APAC"),
        make_invoice_line(6, 1, "2020-01-01", 5, tenant="eu"),
    )


def test_run_log_reports_empty_tenants_and_missing_indicators(
    spark, tiny_dir, tmp_path, caplog
):
    log = RunLog(f"{tmp_path}/metrics", "run")
    output_dir = str(tmp_path)
    baseline_df = read_table(spark, tiny_dir, "engagement_baseline")
    first_batch_df = create_small_dataframe(
        spark,
        [make_contact_row(0), make_contact_row(7, modules=3)],
        SCORED_CONTACTS_SCHEMA,
    )
    monitoring.run(
        baseline_df, first_batch_df, RUN_TIME, output_dir, log, tenants=["EU", "NEW"]
    )
    first_run_rows = collect_sorted_rows(monitoring.read_run_log(spark, log))
    statuses = {row[1:3]: row[5] for row in first_run_rows}
    assert (
        statuses["indicator", "learning_some"]
        == statuses["silhouette", "segments"]
        == "ok"
    )
    assert statuses["baseline", "NEW"] == statuses["current", "NEW"] == "missing"
    assert ("current", "APAC") not in statuses and statuses[
        "segment", "UNKNOWN"
    ] == "ok"

    current_rows = [
        make_contact_row(0),
        make_contact_row(0, opened=0),
        make_contact_row(None, modules=3),
    ]
    monitoring.run(
        baseline_df,
        create_small_dataframe(spark, current_rows, SCORED_CONTACTS_SCHEMA),
        NEXT_WEEK,
        output_dir,
        log,
    )
    log_rows = collect_sorted_rows(monitoring.read_run_log(spark, log))
    assert [row for row in log_rows if row[0] == RUN_TIME] == first_run_rows
    latest_entries = {row[1:3]: row[3:] for row in log_rows if row[0] == NEXT_WEEK}
    assert latest_entries["current", "EU"] == (
        3,
        "NL",
        "ok",
        date(2025, 1, 2),
        date(2025, 1, 2),
    )
    assert latest_entries["current", "APAC"] == (0, None, "missing", None, None)
    assert (
        latest_entries["baseline", "LA"][0]
        == baseline_df.where("tenant = 'LA'").count()
    )
    assert latest_entries["silhouette", "segments"][:3] == (1, None, "missing")
    assert latest_entries["segment", "PRO_KNOWLEDGE"][:3] == (0, None, "missing")
    indicator_counts = {
        name: count for name in NAMES if (count := latest_entries["indicator", name][0])
    }
    assert indicator_counts == {"learning_none": 2, "email_full": 1, "email_no": 1}
    for warning in (
        "scored contacts of APAC: no rows",
        "absent from the batch",
        "no silhouette",
    ):
        assert warning in caplog.text
    assert (
        read_metrics(spark, log.path).where("subject IN ('EU', 'email_no')").isEmpty()
    )
