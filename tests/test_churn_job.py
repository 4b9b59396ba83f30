"""Test the end-to-end churn job and its incrementally loaded tables."""

from datetime import date

import pytest

from ebbwatch.functions.bgnbd import BgNbdParams
from ebbwatch.jobs.incremental import PurchaseHistory, ScoreTable
from ebbwatch.operators.bgnbd import score_customers
from ebbwatch.operators.invoices import invoice_rollup
from ebbwatch.plans import churn
from ebbwatch.plans.inputs import read_tenants
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_invoice_line,
    make_invoice_lines_df,
    collect_sorted_rows,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "invoice_lines"), read_tenants(
        spark, awkward_dir
    )


def test_predict_job_scores_eligible_customers_with_fitted_model(spark, sample_dir):
    scores_df = churn.churn_predict_job(spark, sample_dir)
    fit = churn.bgnbd_fit(spark, sample_dir).first()
    eligible_df = churn.churn_scores_stored_model(spark, sample_dir)
    expected_df = score_customers(
        eligible_df, BgNbdParams(fit.r, fit.alpha, fit.a, fit.b)
    )
    assert_same_rows(
        scores_df.collect(), expected_df.select(scores_df.columns).collect(), 1e-6
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 2, 0])
def test_late_arriving_lines_update_redate_and_cancel_purchases(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ebbwatch.runtime.MAX_BROADCAST_ROWS", broadcast_rows)
    history = PurchaseHistory(spark, str(tmp_path))
    history.merge(
        0,
        make_invoice_lines_df(
            spark, *(make_invoice_line(n, n, "2024-01-10", 100) for n in (1, 2, 3, 4))
        ),
    )
    late_lines_df = make_invoice_lines_df(
        spark,
        make_invoice_line(1, 1, "2024-01-09", -40),
        make_invoice_line(2, 2, "2024-02-01", 1),
        make_invoice_line(3, 3, "2024-01-10", -100),
        make_invoice_line(5, 5, "2024-01-10", 7),
    )
    for _ in range(2):
        history.merge(1, late_lines_df)
        assert collect_sorted_rows(
            history.daily.read(), "customer_id", "bill_date", "amount"
        ) == [
            (1, date(2024, 1, 10), 60),
            (2, date(2024, 2, 1), 101),
            (4, date(2024, 1, 10), 100),
            (5, date(2024, 1, 10), 7),
        ]


def test_partial_load_must_be_retried_before_next_load(spark, tmp_path):
    history = PurchaseHistory(spark, str(tmp_path))
    lines_df = make_invoice_lines_df(spark, make_invoice_line(1, 1, "2024-01-10", 100))
    history.invoices.upsert(0, invoice_rollup(lines_df))
    with pytest.raises(ValueError, match="stopped halfway"):
        history.merge(1, lines_df)
    history.merge(0, lines_df)
    assert collect_sorted_rows(history.daily.read(), "amount") == [(100,)]


def test_upsert_of_older_run_preserves_newer_scores(spark, tmp_path):
    def make_scores_df(score, *customer_ids):
        schema = "customer_id long, churn_probability double, expected_purchases double"
        return create_small_dataframe(
            spark, [(customer_id, score, score) for customer_id in customer_ids], schema
        )

    table = ScoreTable(spark, str(tmp_path))
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    table.upsert(june, make_scores_df(0.6, 1, 2))
    table.upsert(may, make_scores_df(0.5, 2, 3))
    table.upsert(may, make_scores_df(0.5, 2, 3))
    assert collect_sorted_rows(table.read()) == [
        (1, june, june, 1, 0.6, 0.6),
        (2, may, june, 2, 0.6, 0.6),
        (3, may, may, 1, 0.5, 0.5),
    ]
