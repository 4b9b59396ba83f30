"""Test the CLI end to end, from argument parsing to written output."""

import json
import re

import pytest

from ebbwatch.cli import main
from ebbwatch.jobs import billing, monitoring, valuation
from ebbwatch.plans import billing_sql, churn_sql, drift_sql, segments_sql
from ebbwatch.plans.inputs import read_tenants
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.tables import read_table
from tests.helpers import assert_matches_sql, fetch_sql_rows


def run(command, output, *options):
    main([command, f"--output={output}", "--run-time=2025-01-15T07:00+01:00", *options])


def test_monitor_writes_report_and_curves_for_multi_tenant_tables(
    spark, tiny_dir, tmp_path
):
    datasets = "baseline", "current"
    input_args = [
        f"--{dataset}=*={tiny_dir}/engagement_{dataset}.parquet" for dataset in datasets
    ]
    run("monitor", tmp_path, *input_args, "--curves")
    report_df = monitoring.read_report(spark, str(tmp_path))
    assert_matches_sql(report_df, tiny_dir, segments_sql.MONITORING_REPORT)
    curves_df = read_csv(spark, f"{tmp_path}/density_curves")
    assert_matches_sql(curves_df, tiny_dir, drift_sql.DENSITY_CURVES)


def test_fraud_prepare_train_and_score(spark, tiny_dir, tmp_path, capsys):
    run("fraud-prepare", tmp_path, f"--payments={tiny_dir}/card_transactions.parquet")
    run(
        "fraud-train",
        tmp_path,
        f"--prepared={tmp_path}",
        "--trees=3",
        "--test-share=0.5",
    )
    assert "weighted avg" in capsys.readouterr().out
    run("fraud-score", tmp_path, f"--feed={tiny_dir}/card_feed.parquet")
    [(payment_count,)] = fetch_sql_rows(
        tiny_dir, "SELECT count(DISTINCT txn_id) FROM card_feed"
    )
    assert spark.read.parquet(f"{tmp_path}/scores").count() == payment_count


def test_fraud_retrain_from_csv_and_compare_versions(spark, tiny_dir, tmp_path, capsys):
    write_csv(
        read_table(spark, tiny_dir, "card_transactions"), f"{tmp_path}/payments.csv"
    )
    payments_arg = f"--payments={tmp_path}/payments.csv"
    run("fraud-retrain", tmp_path, payments_arg, "--until=3e6", "--trees=2")
    retrain_stdout = capsys.readouterr().out
    run("fraud-compare", tmp_path, payments_arg, "--versions", "1")
    assert "sole_alerts" in retrain_stdout == capsys.readouterr().out
    run("versions", tmp_path)
    assert re.search(r"trained_until *\|3000000", capsys.readouterr().out)


def test_month_close_and_lifetime_value(spark, tiny_dir, tmp_path, capsys):
    lines_arg = f"--lines=*={tiny_dir}/invoice_lines.parquet"
    tenants = read_tenants(spark, tiny_dir)
    country_args = [
        f"--countries={tenant}={' '.join(countries)}"
        for tenant, countries in tenants.countries.items()
    ]
    run("ledger-open", tmp_path, lines_arg)
    with pytest.raises(SystemExit, match="opened already"):
        run("ledger-open", tmp_path, lines_arg)
    run(
        "month-close",
        tmp_path,
        f"--files={tiny_dir}/billing_files.parquet",
        *country_args,
    )
    assert "from_entries" in capsys.readouterr().out
    run("runs", tmp_path)
    assert re.search(r"2025-01-15 06:00:00\|APAC .*\|ok ", capsys.readouterr().out)
    all_lines_sql = (
        f"FROM main.invoice_lines UNION ALL BY NAME ({billing_sql.BOOKED_LINES})"
    )
    report_sql = f"WITH invoice_lines AS ({all_lines_sql}) FROM ({churn_sql.STORED_MODEL_REPORT})"
    assert spark.read.parquet(f"{tmp_path}/movement").count() == len(
        fetch_sql_rows(tiny_dir, report_sql)
    )

    run("lifetime-value", tmp_path, lines_arg, *country_args, "--horizon-weeks=8")
    eligible_rows = fetch_sql_rows(tiny_dir, churn_sql.CHURN_SCORES_STORED_MODEL)
    assert valuation.read_values(spark, str(tmp_path)).count() == len(eligible_rows)


def test_segment_retraining_and_encoding(spark, tiny_dir, tmp_path, capsys):
    current_arg = f"--current=*={tiny_dir}/engagement_current.parquet"
    run(
        "segment-retrain",
        tmp_path,
        f"--training=*={tiny_dir}/engagement_history.parquet",
        current_arg,
    )
    retrain_stdout = capsys.readouterr().out
    run("segment-apply", tmp_path, current_arg, "--version=1")
    assert "model_performance" in retrain_stdout == capsys.readouterr().out
    run("segment-encode", tmp_path, current_arg)
    assert "email_bucket_low" in spark.read.parquet(f"{tmp_path}/encoded").columns


def test_billing_load_quarantines_records_with_source_and_reason(
    spark, awkward_dir, tmp_path
):
    run("billing-load", tmp_path, f"--files={awkward_dir}/billing_files.parquet")
    sql = f"""WITH {billing_sql.RECORDS_CTE}
              SELECT file_id, line_no, tenant, line AS raw_text, reason, detail
              FROM records WHERE reason IS NOT NULL"""
    assert_matches_sql(billing.read_quarantine(spark, str(tmp_path)), awkward_dir, sql)


def test_query_runs_as_of_given_run_time(spark, tiny_dir, tmp_path):
    options = [
        "--query=observation_window",
        f"--data={tiny_dir}",
        "--run-time=2023-03-10",
    ]
    run("query", tmp_path, *options)
    window = spark.read.parquet(f"{tmp_path}/observation_window").first()
    assert str(window.month_end) == "2023-02-28"


def test_invalid_input_schema_exits_with_one_line_error(spark, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="billing files: file_id is missing"):
        run("billing-load", tmp_path, f"--files={tiny_dir}/card_feed.parquet")
