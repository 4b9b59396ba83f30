"""Queries on the churn model and its report. Jobs write under the session's shared folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import BgNbdParams
from ebbwatch.functions.dates import first_of_month
from ebbwatch.jobs import churn as job
from ebbwatch.jobs import month_close, valuation
from ebbwatch.jobs.incremental import ScoreTable
from ebbwatch.operators import (
    bgnbd,
    churn,
    customers,
    forecasts,
    invoices,
    profiling,
    rfm,
    risk,
)
from ebbwatch.operators.lifetime_value import ONE_YEAR, Horizon
from ebbwatch.operators.movement import risk_bridge
from ebbwatch.operators.reconciliation import control_totals
from ebbwatch.operators.spend import SPEND_FIT_SCHEMA, spend_fit
from ebbwatch.operators.tenants import Tenants
from ebbwatch.plans.inputs import (
    CLOSE_TIME,
    RUN_TIME,
    initialize_ledger,
    read_owned_lines,
    create_parquet_sinks,
    read_purchases,
    read_tenants,
)
from ebbwatch.runtime import materialize, new_scratch_folder, create_small_dataframe
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.sinks import read_delivered
from ebbwatch.sources.tables import read_table

# Default model parameters for scoring customers between refits.
STORED_MODEL_PARAMS = BgNbdParams(r=1.25, alpha=36.0, a=0.03, b=0.6)


def _prepare_folder(
    spark: SparkSession, data_dir: str, tenants: Tenants, as_of: date
) -> str:
    prepared_dir = new_scratch_folder(spark, "churn-prepared")
    job.prepare(
        read_table(spark, data_dir, "invoice_lines"), tenants, as_of, prepared_dir
    )
    return prepared_dir


def _get_eligible_customers(purchases: DataFrame) -> DataFrame:
    return rfm.filter_eligible_customers(rfm.compute_rfm_summary(purchases))


def _score_exposure(purchases: DataFrame, params: BgNbdParams) -> DataFrame:
    daily_sales = materialize(invoices.daily_sales(purchases).drop("units"))
    return risk.compute_exposure(
        daily_sales, bgnbd.score_customers(_get_eligible_customers(daily_sales), params)
    )


def churn_report_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full churn job with a refitted model and return each tenant's delivered report."""
    tenants = read_tenants(spark, data_dir)
    output_dir = new_scratch_folder(spark, "churn")
    sinks = create_parquet_sinks(tenants, output_dir)
    log = RunLog(f"{output_dir}/metrics", f"churn-{run_time:%Y-%m-%d}")
    job.run(read_table(spark, data_dir, "invoice_lines"), tenants, run_time, sinks, log)
    return read_delivered(spark, sinks)


def churn_month_close_job(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = RUN_TIME,
    close: datetime = CLOSE_TIME,
    params: BgNbdParams | None = None,
) -> DataFrame:
    """Deliver reports before and after ingesting the landed exports, and compare them."""
    tenants = read_tenants(spark, data_dir)
    output_dir = new_scratch_folder(spark, "month-close")
    ledger = initialize_ledger(spark, data_dir)
    sinks = create_parquet_sinks(tenants, output_dir)
    last_run_log, close_log = (
        RunLog.of_job(f"{output_dir}/metrics", "churn", run_time)
        for run_time in (last_run, close)
    )
    job.run(ledger.lines(), tenants, last_run, sinks, last_run_log, params)
    files = read_table(spark, data_dir, "billing_files")
    month_close.run(ledger, files, tenants, close, sinks, output_dir, close_log, params)
    return month_close.read_movement(spark, output_dir, close)


def sales_at_risk_bridge(
    spark: SparkSession, data_dir: str, params: BgNbdParams = STORED_MODEL_PARAMS
) -> DataFrame:
    """Break down each country's change in sales at risk over a month close, using a fixed model."""
    return risk_bridge(churn_month_close_job(spark, data_dir, params=params))


def month_close_reconciliation(
    spark: SparkSession,
    data_dir: str,
    close: datetime = CLOSE_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Close a month and reconcile the ledger to the delivered report, with exclusion reasons."""
    tenants = read_tenants(spark, data_dir)
    output_dir = new_scratch_folder(spark, "month-close")
    ledger = initialize_ledger(spark, data_dir)
    sinks = create_parquet_sinks(tenants, output_dir)
    ledger.add_files(read_table(spark, data_dir, "billing_files"), close)
    job.run(ledger.lines(close), tenants, close, sinks, params=params)
    return control_totals(
        month_close.reconcile(ledger, tenants, close, sinks, output_dir)
    )


def customer_lifetime_value_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    horizon: Horizon = ONE_YEAR,
) -> DataFrame:
    """Refit the purchase and spend models and predict eligible customers' value over a horizon."""
    lines = read_table(spark, data_dir, "invoice_lines")
    tenants = read_tenants(spark, data_dir)
    output_dir = new_scratch_folder(spark, "valuation")
    log = RunLog(f"{output_dir}/metrics", f"valuation-{as_of:%Y-%m-%d}")
    return valuation.run(lines, tenants, as_of, output_dir, log, horizon)


def lifetime_value_backtest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Backtest lifetime values predicted as of a year ago against subsequent actual sales."""
    lines = read_owned_lines(spark, data_dir)
    return forecasts.value_backtest(lines, first_of_month(as_of, -12), as_of)


def spend_model_fit(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Fit the spend model to all repeat buyers; return one row, or no rows if there are none."""
    fit = spend_fit(rfm.compute_rfm_summary(read_purchases(spark, data_dir, as_of)))
    return create_small_dataframe(
        spark, [list(fit.summary().values())] if fit else [], SPEND_FIT_SCHEMA
    )


def churn_prepare_job(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Run the churn prepare step and return the resulting repeat buyer summary."""
    prepared_dir = _prepare_folder(
        spark, data_dir, read_tenants(spark, data_dir), as_of
    )
    return job.read_summary(spark, prepared_dir)


def churn_predict_job(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Run the churn prepare and predict steps and return the resulting scores."""
    prepared_dir = _prepare_folder(
        spark, data_dir, read_tenants(spark, data_dir), as_of
    )
    scores_dir = new_scratch_folder(spark, "churn-scores")
    job.predict(spark, prepared_dir, scores_dir)
    return job.read_scores(spark, scores_dir)


def churn_overlay_job(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Run all three churn steps with a stored model and return the delivered report."""
    tenants = read_tenants(spark, data_dir)
    scores_dir = new_scratch_folder(spark, "churn-scores")
    prepared_dir = _prepare_folder(spark, data_dir, tenants, run_time)
    job.predict(spark, prepared_dir, scores_dir, params=params)
    sinks = create_parquet_sinks(tenants, new_scratch_folder(spark, "churn"))
    return job.overlay(spark, prepared_dir, scores_dir, tenants, run_time, sinks)


def churn_filter_funnel(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Count the lines, invoices and customers removed by each filter in the churn job."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return churn.CleanedSales(lines, read_tenants(spark, data_dir), as_of).funnel()


def bgnbd_fit(spark: SparkSession, data_dir: str, as_of: date = RUN_TIME) -> DataFrame:
    """Fit the BG/NBD model to eligible customers; return one row, or no rows if there are none."""
    fit = bgnbd.bgnbd_fit(
        _get_eligible_customers(read_purchases(spark, data_dir, as_of))
    )
    return create_small_dataframe(
        spark, [list(fit.summary().values())] if fit else [], bgnbd.FIT_SCHEMA
    )


def bgnbd_fit_by_country(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Fit a separate BG/NBD model per country for comparison with the global model."""
    summary = rfm.compute_rfm_summary(
        read_purchases(spark, data_dir, as_of), by=["country"]
    )
    fits = bgnbd.bgnbd_fit_by(rfm.filter_eligible_customers(summary), "country")
    rows = [(country, *fit.summary().values()) for country, fit in fits.items()]
    return create_small_dataframe(spark, rows, f"country string, {bgnbd.FIT_SCHEMA}")


def churn_scores_stored_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Compute the churn probability, twelve-week forecast and purchase flag without refitting."""
    eligible = _get_eligible_customers(read_purchases(spark, data_dir, as_of))
    return bgnbd.score_customers(eligible, params).select(*bgnbd.SCORE_COLUMNS)


def top_expected_buyers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Preview the scores of the top five customers by expected purchases."""
    scores = churn_scores_stored_model(spark, data_dir, as_of, params)
    return profiling.preview(scores, [F.desc("expected_purchases"), "customer_id"])


def expected_purchases_by_horizon(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Forecast each eligible customer's purchases and sales over 1, 3, 6 and 12 months."""
    return forecasts.forecast_by_horizon(
        _get_eligible_customers(read_purchases(spark, data_dir, as_of)), params
    )


def churn_refit_shift(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Measure the change in each churn probability when a six-month-old model is refitted."""
    cutoffs = first_of_month(as_of, -6), first_of_month(as_of)
    return forecasts.refit_shift(read_owned_lines(spark, data_dir), *cutoffs)


def churn_holdout_backtest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME
) -> DataFrame:
    """Backtest the model's forecast against actual purchases in a six-month holdout period."""
    lines = read_owned_lines(spark, data_dir)
    return forecasts.holdout_backtest(lines, first_of_month(as_of, -6), as_of)


def churn_score_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Backfill a year of monthly churn scores using only the data available at each run."""
    return forecasts.score_backfill(read_owned_lines(spark, data_dir), params, as_of)


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Compute each country's annual sales from customers who are likely to have churned."""
    return risk.compute_revenue_at_risk(
        _score_exposure(read_purchases(spark, data_dir, as_of), params)
    )


def top_customers_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Return each country's top twenty customers by sales at risk."""
    return risk.get_top_customers_at_risk(
        _score_exposure(read_purchases(spark, data_dir, as_of), params)
    )


def customer_priority_buckets(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Bucket the report's customers into terciles by value and by churn probability."""
    lines = read_owned_lines(spark, data_dir)
    daily_sales = materialize(
        invoices.daily_sales(invoices.purchases_before(lines, run_time))
    )
    scores = bgnbd.score_customers(_get_eligible_customers(daily_sales), params)
    report = churn.churn_report(
        scores, invoices.customer_source_ids(lines), daily_sales, run_time
    )
    return risk.assign_priority_buckets(
        report.select("country", "customer_id", "sales_12m", "churn_probability")
    )


def churn_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_TIME,
    params: BgNbdParams = STORED_MODEL_PARAMS,
) -> DataFrame:
    """Upsert the last three monthly runs, replay the second, and return the current scores."""
    cutoffs = [first_of_month(as_of, months) for months in (-2, -1, 0, -1)]
    history = rfm.compute_rfm_history(read_owned_lines(spark, data_dir), cutoffs)
    active_customers = customers.active_customers(
        rfm.filter_eligible_customers(history)
    )
    scores = materialize(bgnbd.score_customers(active_customers, params))
    table = ScoreTable(spark, new_scratch_folder(spark, "current-scores"))
    for cutoff in cutoffs:
        table.upsert(cutoff, scores.where(F.col("cutoff") == F.lit(cutoff)))
    return table.read()
