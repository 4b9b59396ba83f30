"""Tests for the ledger and month close, covering re-sent files, cancelled invoices and restarts.

All billing exports, including the corrupted records, are synthetic test data.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from ebbwatch.jobs import month_close
from ebbwatch.jobs.ledger import Ledger
from ebbwatch.operators import billing
from ebbwatch.operators.bgnbd import bgnbd_fit, score_customers
from ebbwatch.operators.columns import SchemaError
from ebbwatch.operators.movement import invoice_changes
from ebbwatch.operators.reconciliation import (
    DISCREPANCY_TYPES,
    is_discrepancy,
    reconcile_lines,
)
from ebbwatch.operators.tenants import Tenants
from ebbwatch.plans import churn
from ebbwatch.plans.inputs import CLOSE_TIME, RUN_TIME, create_parquet_sinks
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import make_invoice_line, make_invoice_lines_df, collect_sorted_rows

TENANTS = Tenants({"EU": ["NL"], "APAC": ["JP"]})
NEXT_CLOSE = datetime(2025, 3, 5, 6)
SCORES = ("churn_probability", "expected_purchases")


def make_export_file(file_id, *records, name="billing.csv", tenant="EU"):
    header = "country,customer_id,bill_number,bill_date,amount"
    return file_id, tenant, name, "\n".join([header, *records])


def make_landed_files_df(spark, *files):
    return create_small_dataframe(
        spark, files, "file_id int, tenant string, file_name string, content string"
    )


def make_monthly_bills(customer_id, count, **line_kwargs):
    bill_dates = (date(2024, 12, 2) - timedelta(weeks=5 * i) for i in range(count))
    return [
        make_invoice_line(customer_id, bill, day, 100, **line_kwargs)
        for bill, day in enumerate(bill_dates)
    ]


@pytest.fixture
def ledger(spark, tmp_path):
    """Ledger where customers 1, 2 and 4 have the report's minimum purchase count and 3 is one short."""
    lines = [
        *make_monthly_bills(1, 4),
        *make_monthly_bills(2, 4),
        *make_monthly_bills(3, 3),
    ]
    seeded_ledger = Ledger(spark, f"{tmp_path}/ledger")
    seeded_ledger.open(
        make_invoice_lines_df(
            spark, *lines, *make_monthly_bills(4, 4, tenant="APAC", country="JP")
        )
    )
    return seeded_ledger


@pytest.fixture
def january(spark):
    records = (
        "NL,1,9,2025-01-10,5",
        "NL,1,9,2025-01-10,5",
        "NL,3,9,2025-01-20,7",
        "NL,x,9,,1",
    )
    return make_landed_files_df(
        spark,
        make_export_file(7, *records),
        make_export_file(5, *records),
        make_export_file(
            8, "NL,2,0,2025-01-03,-100", "NL,1,10,2025-02-01,1000", name="billing_2.csv"
        ),
        make_export_file(9, "NL,1,11,2025-01-10,1000", name="draft.csv"),
        make_export_file(10, "NL,1,12,2025-01-10,1000", tenant="APAC"),
    )


def close(ledger, files_df, sinks, output_dir, run_time=CLOSE_TIME, log=None):
    month_close.run(
        ledger,
        files_df,
        TENANTS,
        run_time,
        sinks,
        str(output_dir),
        log,
        churn.STORED_MODEL_PARAMS,
    )
    return month_close.read_movement(ledger.spark, str(output_dir), run_time)


def test_ledger_deduplicates_files_but_keeps_duplicate_lines(spark, ledger, january):
    ledger.add_files(january, CLOSE_TIME)
    loaded_rows = collect_sorted_rows(ledger.lines())
    assert (
        collect_sorted_rows(ledger.added_by(CLOSE_TIME), "customer_id", "amount").count(
            (1, 5)
        )
        == 2
    )
    assert (len(loaded_rows), ledger.lines_before(CLOSE_TIME).count()) == (21, 15)
    rejected_rows = [(5, 5, "EU", "NL,x,9,,1", "bad_value", "malformed customer_id")]

    ledger.add_files(january.withColumn("file_id", F.col("file_id") + 100), NEXT_CLOSE)
    assert (
        collect_sorted_rows(ledger.lines()),
        collect_sorted_rows(ledger.quarantine()),
    ) == (loaded_rows, rejected_rows)

    renamed_df = january.where("file_id = 8").withColumn(
        "file_name", F.lit("billing_3.csv")
    )
    reopened_ledger = Ledger(spark, ledger.folder)
    reopened_ledger.add_files(renamed_df, NEXT_CLOSE + timedelta(days=1))
    assert (
        reopened_ledger.lines().count(),
        collect_sorted_rows(reopened_ledger.lines(NEXT_CLOSE)),
    ) == (23, loaded_rows)


def test_next_load_ingests_files_from_failed_load(ledger, january, monkeypatch):
    def parse_and_fail(files_df):
        return original_parse(files_df).withColumn(
            "tenant", F.raise_error("lost").cast("string")
        )

    original_parse = billing.parse_records
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(billing, "parse_records", parse_and_fail)
        ledger.add_files(january, CLOSE_TIME)
    assert ledger.lines().count() == 15
    ledger.add_files(january, NEXT_CLOSE)
    assert ledger.lines().count() == 21
    with pytest.raises(ValueError, match="a run later than"):
        ledger.add_files(january, CLOSE_TIME)


def test_ledger_initializes_once_and_validates_inputs(spark, ledger, january, tmp_path):
    with pytest.raises(FileExistsError):
        ledger.open(make_invoice_lines_df(spark))
    with pytest.raises(FileNotFoundError):
        Ledger(spark, f"{tmp_path}/other").add_files(january, CLOSE_TIME)
    with pytest.raises(SchemaError, match="content is missing"):
        ledger.add_files(january.drop("content"), CLOSE_TIME)
    with pytest.raises(ValueError, match="no output table"):
        close(ledger, january, {}, tmp_path)
    assert ledger.lines().count() == 15


def test_invoice_changes_classifies_effect_of_added_lines(spark):
    amounts = {1: 100, 2: 100, 3: 100, 4: -5, 5: 100, 7: 100}
    existing_df = make_invoice_lines_df(
        spark,
        *(
            make_invoice_line(1, bill, "2024-05-10", amount)
            for bill, amount in amounts.items()
        ),
    )
    additions = [
        (1, 9, -1),
        (2, 11, 0),
        (3, 11, -100),
        (4, 10, 6),
        (5, 9, None),
        (6, 1, -3),
    ]
    added_lines = [
        make_invoice_line(1, bill, date(2024, 5, day), amount)
        for bill, day, amount in additions
    ]
    changes_df = invoice_changes(
        existing_df,
        make_invoice_lines_df(
            spark, *added_lines, make_invoice_line(1, None, "2024-05-01", 1)
        ),
    )
    assert collect_sorted_rows(
        changes_df, "bill_number", "effect", F.day("bill_date"), "amount"
    ) == [
        (1, "changed", 10, 99),
        (2, "redated", 11, 100),
        (3, "cancelled", 11, 0),
        (4, "revived", 10, 1),
        (5, "unchanged", 10, 100),
        (6, "new", 1, -3),
    ]


def test_month_close_compares_against_latest_report_from_earlier_month(
    ledger, january, tmp_path
):
    sinks = create_parquet_sinks(TENANTS, str(tmp_path))
    rerun_time = CLOSE_TIME + timedelta(weeks=1)
    first_run_rows = collect_sorted_rows(close(ledger, january, sinks, tmp_path))
    assert {row[3] for row in first_run_rows} == {"entered"}
    assert (
        collect_sorted_rows(close(ledger, january, sinks, tmp_path, rerun_time))
        == first_run_rows
    )
    march_df = close(ledger, january, sinks, tmp_path, NEXT_CLOSE).where(
        "customer_id = 1"
    )
    assert collect_sorted_rows(
        march_df, "movement", "previous_sales_12m", "sales_12m"
    ) == [("stayed", 410, 1410)]


def make_report_df(spark, *rows):
    report_df = create_small_dataframe(
        spark, rows, "tenant string, country string, customer_id long, sales int"
    )
    return report_df.withColumn("sales_12m", F.col("sales").cast("decimal(38,2)"))


def test_reconciliation_classifies_lines_by_first_matching_rule(spark):
    quarterly_dates = ("2023-04-03", "2023-07-03", "2023-10-02", "2024-01-01")
    lines_df = make_invoice_lines_df(
        spark,
        *make_monthly_bills(1, 4),
        make_invoice_line(1, 0, "2025-01-01", 1),
        make_invoice_line(1, 5, "2024-12-31", 2, tenant="APAC", country="JP"),
        make_invoice_line(1, 6, "2024-06-01", 4, country="JP"),
        make_invoice_line(1, 6, None, 8, country=None),
        make_invoice_line(None, 7, "2025-03-01", 16),
        make_invoice_line(1, 8, "2024-06-01", 32),
        make_invoice_line(1, 8, "2024-06-02", -32),
        make_invoice_line(1, 9, "2024-06-02", None),
        *(
            make_invoice_line(2, bill, day, 64)
            for bill, day in enumerate(quarterly_dates)
        ),
        *make_monthly_bills(3, 3),
    )
    report_df = make_report_df(spark, ("EU", "NL", 1, 402), ("APAC", "JP", 1, 402))
    assert set(reconcile_lines(lines_df, TENANTS, RUN_TIME, report_df).collect()) == {
        ("JP", 1, "not_owned", 1, 4),
        (None, 1, "not_owned", 1, 8),
        ("NL", None, "incomplete", 1, 16),
        ("NL", 1, "open_month", 1, 1),
        ("NL", 1, "no_purchase", 3, 0),
        ("NL", 2, "before_window", 3, 192),
        ("NL", 3, "ineligible", 3, 300),
        ("NL", 2, "dormant", 1, 64),
        ("NL", 1, "reported", 4, 400),
        ("JP", 1, "reported", 1, 2),
    }


def test_reconciliation_detects_every_discrepancy_type(spark):
    bills = [
        bill
        for customer_id in range(1, 6)
        for bill in make_monthly_bills(customer_id, 4)
    ]
    incomplete_line = make_invoice_line(5, None, None, 7, tenant="APAC", country="JP")
    lines_df = make_invoice_lines_df(
        spark, *bills, *make_monthly_bills(6, 3), incomplete_line
    )
    rows = [("EU", "NL", customer_id, 400) for customer_id in (2, 2, 5, 6, 7)]
    report_df = make_report_df(
        spark, *rows, ("APAC", "NL", 3, 400), ("EU", "NL", 4, None)
    )
    reconciled_df = reconcile_lines(lines_df, TENANTS, RUN_TIME, report_df)
    discrepancies = collect_sorted_rows(reconciled_df.where(is_discrepancy()))
    assert discrepancies == [
        ("JP", 5, "undelivered", 0, 0),
        ("NL", 1, "undelivered", 4, 400),
        ("NL", 2, "doubled", 4, 400),
        ("NL", 3, "misrouted", 4, 400),
        ("NL", 4, "misstated", 4, 400),
        ("NL", 6, "unexpected", 3, 300),
        ("NL", 7, "unexpected", 0, 0),
    ]
    assert {row[2] for row in discrepancies} == set(DISCREPANCY_TYPES)
    assert reconciled_df.groupBy().sum("lines", "amount").first() == (24, 2307)
