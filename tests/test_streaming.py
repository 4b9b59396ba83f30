"""Tests that streaming jobs match batch results despite out-of-order input and mid-batch crashes."""

import os
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ebbwatch.plans import billing_sql, streams_sql
from ebbwatch.plans.inputs import RUN_TIME, read_tenants
from ebbwatch.schemas import CARD_FEATURES
from ebbwatch.sources import versioned
from ebbwatch.sources.tables import read_table, stream_table
from ebbwatch.streaming.billing import BillingIngest
from ebbwatch.streaming.cards import CardDrift
from ebbwatch.streaming.sales import CustomerSummary, InvoiceTotals
from ebbwatch.streaming.segments import ContactSegments, SegmentHealth
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

# Modification times of the three input files. The last to arrive is years older than the others.
FILE_TIMES = (1_700_000_000, 1_700_000_060, 1_600_000_000)


@pytest.fixture
def run_with_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table as three files, with one crash and restart.

    The crash is injected right after the second micro-batch writes to the ``crash_after`` table.
    """

    def run(make_job, table_name, crash_after):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        landing_dir = tmp_path / f"{table_name}.parquet"
        row_indices = np.array_split(
            np.random.default_rng(2).permutation(source_table.num_rows), 3
        )
        landing_dir.mkdir()
        original_write = versioned.write_numbered

        def write_then_crash(df, folder, name, number, **kwargs):
            original_write(df, folder, name, number, **kwargs)
            if number == 1 and crash_after in Path(folder).parts:
                raise OSError("staged crash")

        def ingest_files(*file_ids):
            for file_id in file_ids:
                pq.write_table(
                    source_table.take(row_indices[file_id]),
                    landing_dir / f"{file_id}.parquet",
                )
                os.utime(landing_dir / f"{file_id}.parquet", (FILE_TIMES[file_id],) * 2)
            job = make_job(str(tmp_path / "job"))
            job.catch_up(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
            )
            return job

        with monkeypatch.context() as patch:
            patch.setattr(versioned, "write_numbered", write_then_crash)
            with pytest.raises(StreamingQueryException, match="staged crash"):
                ingest_files(0, 1)
        return ingest_files(2)

    return run


@pytest.fixture(scope="module")
def tenants(spark, awkward_dir):
    return read_tenants(spark, awkward_dir)


def test_invoice_totals_recover_after_crash(
    spark, awkward_dir, tenants, run_with_crash
):
    job = run_with_crash(
        lambda job_dir: InvoiceTotals(spark, job_dir, tenants),
        "invoice_lines",
        "invoices",
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.INVOICE_TOTALS)


@pytest.mark.parametrize("crash_after", ["invoices", "daily_sales", "summary"])
def test_customer_summary_recovers_when_restarted_in_later_month(
    spark, awkward_dir, tenants, run_with_crash, crash_after
):
    run_dates = iter([date(2024, 6, 15), RUN_TIME])

    def make_job(job_dir):
        return CustomerSummary(spark, job_dir, tenants, next(run_dates))

    job = run_with_crash(make_job, "invoice_lines", crash_after)
    assert_matches_sql(job.result(), awkward_dir, streams_sql.CUSTOMER_SUMMARY)


@pytest.mark.parametrize("crash_after", ["taken_files", "daily_totals"])
def test_billing_ingest_recovers_after_crash(
    spark, awkward_dir, tenants, run_with_crash, crash_after
):
    job = run_with_crash(
        lambda job_dir: BillingIngest(spark, job_dir, tenants),
        "billing_files",
        crash_after,
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.BILLING_FILE_TOTALS)
    sql = f"""WITH {billing_sql.RECORDS_CTE} SELECT line_no, line, reason FROM records
              WHERE file_id IN (SELECT original FROM originals)"""
    records = fetch_sql_rows(awkward_dir, sql)
    rejected = [record for record in records if record[2]]
    assert_same_rows(
        collect_sorted_rows(job.quarantine(), "line_no", "raw_text", "reason"), rejected
    )
    assert job.accepted().count() == len(records) - len(rejected)


def test_segment_health_recovers_after_crash(spark, awkward_dir, run_with_crash):
    job = run_with_crash(
        lambda job_dir: SegmentHealth(spark, job_dir), "engagement_history", "health"
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.SEGMENT_HEALTH_BY_DATE)


def test_contact_segments_recover_after_crash(spark, awkward_dir, run_with_crash):
    job = run_with_crash(
        lambda job_dir: ContactSegments(spark, job_dir),
        "engagement_history",
        "contacts",
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.LATEST_CONTACT_SEGMENTS)


def test_card_drift_recovers_after_crash(spark, awkward_dir, run_with_crash):
    baseline_df = read_table(spark, awkward_dir, "card_transactions")
    job = run_with_crash(
        lambda job_dir: CardDrift(spark, job_dir, baseline_df, CARD_FEATURES),
        "card_feed",
        "bin_counts",
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.DAILY_CARD_DRIFT)
