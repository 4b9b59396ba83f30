"""Run the batch and streaming jobs from a shell, a scheduler or spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import BgNbdParams
from ebbwatch.jobs import (
    billing,
    churn,
    fraud,
    monitoring,
    month_close,
    release,
    segmentation,
    valuation,
)
from ebbwatch.jobs.ledger import Ledger
from ebbwatch.operators.columns import conform
from ebbwatch.operators.forest import DEFAULT_SETTINGS, ForestSettings
from ebbwatch.operators.lifetime_value import ONE_YEAR, Horizon
from ebbwatch.operators.movement import risk_bridge
from ebbwatch.operators.paired_auc import DEFAULT_RULE, ReleaseRule
from ebbwatch.operators.payments import DEFAULT_COLUMNS, PaymentColumns
from ebbwatch.operators.reconciliation import control_totals, is_discrepancy
from ebbwatch.operators.run_checks import OK, against_previous_run
from ebbwatch.operators.splitting import TEST_SHARE
from ebbwatch.operators.tenants import TenantInputs, Tenants
from ebbwatch.plans import streams
from ebbwatch.plans.catalog import QUERIES, describe_queries
from ebbwatch.schemas import TABLE_SCHEMAS
from ebbwatch.session import build_session
from ebbwatch.sources.csv_files import read_csv_by_name
from ebbwatch.sources.jdbc import JdbcSink
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.models import (
    read_release_history,
    release_version,
    list_saved_versions,
    read_version_history,
)
from ebbwatch.sources.sinks import ParquetSink, ReportSink
from ebbwatch.streaming.cards import FraudScoring

Options = argparse.Namespace

MAX_DISPLAY_ROWS = 1000

STREAMS = {
    "billing-files": streams.stream_billing_file_totals,
    "invoice-totals": streams.stream_invoice_totals,
    "customer-summary": streams.stream_customer_rfm,
    "segment-health": streams.stream_segment_health,
    "contact-segments": streams.stream_contact_segment_upsert,
    "card-drift": streams.stream_card_drift,
    "fraud-scoring": streams.stream_fraud_scoring,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _repeatable_option(metavar: str, text: str, required: bool = True) -> dict:
    kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "required": required,
    }
    return {**kwargs, "metavar": metavar, "help": f"{text}; may be repeated"}


OPTIONS = {
    "lines": _repeatable_option("TENANT=PATH", "a tenant's invoice lines"),
    "baseline": _repeatable_option("TENANT=PATH", "a tenant's training contacts"),
    "current": _repeatable_option("TENANT=PATH", "a tenant's latest scored contacts"),
    "training": _repeatable_option(
        "TENANT=PATH", "a tenant's scored contacts to learn from"
    ),
    "tenants": {
        "nargs": "+",
        "help": "who should have sent contacts (default: as in training)",
    },
    "countries": _repeatable_option(
        "TENANT='NL BE'", "a tenant's countries, in routing order"
    ),
    "rename": _repeatable_option("OLD=NEW", "rename an input column", required=False),
    "curves": {
        "action": "store_true",
        "help": "also write each feature's density curves",
    },
    "files": {"required": True, "help": "the table of landed CSV exports"},
    "horizon-weeks": {"type": int, "default": ONE_YEAR.weeks},
    "discount-rate": {
        "type": float,
        "default": ONE_YEAR.discount_rate,
        "help": f"per {ONE_YEAR.period_weeks} weeks",
    },
    "until": {
        "type": float,
        "required": True,
        "help": "learn from payments before this time",
    },
    "version": {
        "type": int,
        "help": "default: the one released last, or else the latest",
    },
    "to-version": {
        "type": int,
        "required": True,
        "help": "the version to put in service",
    },
    "reason": {"required": True, "help": "why, for the history of releases"},
    "margin": {
        "type": float,
        "default": DEFAULT_RULE.margin,
        "help": "tolerated loss of ROC area",
    },
    "confidence": {"type": float, "default": DEFAULT_RULE.confidence},
    "versions": {
        "type": int,
        "nargs": "+",
        "default": [],
        "help": "default: the last two",
    },
    "segment-model": {"default": segmentation.MODEL_NAME},
    "payments": {"required": True, "help": "labelled payments"},
    "feed": {"required": True, "help": "new payments"},
    "prepared": {"required": True, "help": "the output folder of the prepare step"},
    "scores": {"required": True, "help": "the output folder of churn-predict"},
    "databases": {
        "type": Path,
        "help": "JSON file of each tenant's url, table and properties",
    },
    "params": {
        "type": float,
        "nargs": 4,
        "metavar": ("R", "ALPHA", "A", "B"),
        "help": "score with this model instead of refitting",
    },
    "models": {"help": "the folder of saved models (default: OUTPUT/models)"},
    "model-name": {"default": fraud.MODEL_NAME},
    "test-share": {"type": float, "default": TEST_SHARE},
    "trees": {"type": int, "default": DEFAULT_SETTINGS.trees},
    "max-training-rows": {
        "type": int,
        "default": DEFAULT_SETTINGS.max_training_rows,
        "help": "fit on a stratified sample of at most so many rows; 0 fits on all",
    },
    "key-column": {"default": DEFAULT_COLUMNS.key},
    "time-column": {"default": DEFAULT_COLUMNS.time},
    "label-column": {"default": DEFAULT_COLUMNS.label},
    "name": {"required": True, "choices": STREAMS},
    "query": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": describe_queries(),
    },
    "data": {"required": True, "help": "the folder of <table>.parquet inputs"},
    "output": {"required": True, "help": "the folder for results and metrics"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC, default now; restart a stopped run with the time it was given",
    },
}

COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], list[str]]] = {}
_PAYMENT_COLUMN_OPTIONS = "key-column time-column label-column"
_TRAINING_OPTIONS = (
    f"model-name test-share trees max-training-rows {_PAYMENT_COLUMN_OPTIONS}"
)


def _register_command(name: str, options: str) -> Callable:
    def register(handler: Callable[[SparkSession, Options], None]) -> Callable:
        COMMANDS[name] = handler, [*options.split(), "output", "run-time"]
        return handler

    return register


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read_table(
    spark: SparkSession, options: Options, path: str, table: str
) -> DataFrame:
    renames = dict(options.rename)
    if _is_csv(path):
        return read_csv_by_name(spark, path, TABLE_SCHEMAS[table], renames=renames)
    return conform(spark.read.parquet(path), renames)


def _read_tenant_inputs(
    spark: SparkSession, options: Options, option: str, table: str
) -> TenantInputs:
    """Read one table per tenant. The tenant ``*`` denotes a table with its own tenant column."""
    paths = dict(getattr(options, option))
    dfs = {
        tenant: _read_table(spark, options, path, table)
        for tenant, path in paths.items()
    }
    return dfs["*"] if list(dfs) == ["*"] else dfs


def _build_tenants(options: Options) -> Tenants:
    return Tenants(
        {tenant: countries.split() for tenant, countries in options.countries}
    )


def _build_report_sinks(options: Options) -> dict[str, ReportSink]:
    if options.databases:
        databases = json.loads(options.databases.read_text())
        return {tenant: JdbcSink(**settings) for tenant, settings in databases.items()}
    return {
        name: ParquetSink(f"{options.output}/report/{name}")
        for name, _ in options.countries
    }


def _build_run_log(options: Options, job: str) -> RunLog:
    return RunLog.of_job(f"{options.output}/metrics", job, options.run_time)


def _get_ledger(spark: SparkSession, options: Options) -> Ledger:
    return Ledger(spark, f"{options.output}/ledger")


def _build_bgnbd_params(options: Options) -> BgNbdParams | None:
    return BgNbdParams(*options.params) if options.params else None


def _read_payments(spark: SparkSession, options: Options) -> DataFrame:
    if _is_csv(options.payments):
        return fraud.read_payments(
            spark, options.payments, _build_payment_columns(options)
        )
    return spark.read.parquet(options.payments)


def _build_payment_columns(options: Options) -> PaymentColumns:
    return PaymentColumns(options.key_column, options.time_column, options.label_column)


def _build_training_kwargs(options: Options) -> dict:
    return {
        "folder": options.output,
        "model_name": options.model_name,
        "log": _build_run_log(options, "fraud"),
        "test_share": options.test_share,
        "settings": ForestSettings(
            options.trees, max_training_rows=options.max_training_rows
        ),
        "columns": _build_payment_columns(options),
    }


@_register_command("churn", "lines countries rename params databases")
def _run_churn(spark: SparkSession, options: Options) -> None:
    """Build the churn report from invoice lines and write it to each tenant's sink."""
    lines = _read_tenant_inputs(spark, options, "lines", "invoice_lines")
    log = _build_run_log(options, "churn")
    churn.run(
        lines,
        _build_tenants(options),
        options.run_time,
        _build_report_sinks(options),
        log,
        _build_bgnbd_params(options),
    )


@_register_command("churn-prepare", "lines countries rename")
def _run_churn_prepare(spark: SparkSession, options: Options) -> None:
    """Churn step 1: clean the invoice lines and aggregate them per customer."""
    lines = _read_tenant_inputs(spark, options, "lines", "invoice_lines")
    log = _build_run_log(options, "churn")
    churn.prepare(lines, _build_tenants(options), options.run_time, options.output, log)


@_register_command("churn-predict", "prepared params")
def _run_churn_predict(spark: SparkSession, options: Options) -> None:
    """Churn step 2: fit the model and score the eligible customers."""
    churn.predict(
        spark,
        options.prepared,
        options.output,
        _build_run_log(options, "churn"),
        _build_bgnbd_params(options),
    )


@_register_command("churn-overlay", "prepared scores countries databases")
def _run_churn_overlay(spark: SparkSession, options: Options) -> None:
    """Churn step 3: build the report from the outputs of steps 1 and 2 and publish it."""
    tenants = _build_tenants(options)
    sinks = _build_report_sinks(options)
    log = _build_run_log(options, "churn")
    churn.overlay(
        spark, options.prepared, options.scores, tenants, options.run_time, sinks, log
    )


@_register_command("ledger-open", "lines rename")
def _run_ledger_open(spark: SparkSession, options: Options) -> None:
    """Initialise the month-close ledger with historical invoice lines."""
    _get_ledger(spark, options).open(
        _read_tenant_inputs(spark, options, "lines", "invoice_lines")
    )


@_register_command("month-close", "files countries params databases")
def _run_month_close(spark: SparkSession, options: Options) -> None:
    """Post exports to the ledger, publish the churn report and print the sales-at-risk bridge."""
    inputs = (
        _get_ledger(spark, options),
        spark.read.parquet(options.files),
        _build_tenants(options),
    )
    outputs = (
        _build_report_sinks(options),
        options.output,
        _build_run_log(options, "churn"),
    )
    month_close.run(*inputs, options.run_time, *outputs, _build_bgnbd_params(options))
    bridge = risk_bridge(
        month_close.read_movement(spark, options.output, options.run_time)
    )
    bridge.orderBy("tenant", "country").show(MAX_DISPLAY_ROWS)


@_register_command("reconcile", "countries databases")
def _run_reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile the ledger with the month-close report for --run-time; fail on discrepancies."""
    close_args = (
        _build_tenants(options),
        options.run_time,
        _build_report_sinks(options),
        options.output,
    )
    reconciliation = month_close.reconcile(_get_ledger(spark, options), *close_args)
    control_totals(reconciliation).orderBy("country", "fate").show(MAX_DISPLAY_ROWS)
    if discrepancy_count := reconciliation.where(is_discrepancy()).count():
        raise ValueError(f"{discrepancy_count} report rows disagree with the ledger")


@_register_command(
    "lifetime-value", "lines countries rename horizon-weeks discount-rate"
)
def _run_lifetime_value(spark: SparkSession, options: Options) -> None:
    """Estimate the lifetime value of each eligible customer."""
    lines = _read_tenant_inputs(spark, options, "lines", "invoice_lines")
    log = _build_run_log(options, "valuation")
    horizon = Horizon(options.horizon_weeks, options.discount_rate)
    valuation.run(
        lines, _build_tenants(options), options.run_time, options.output, log, horizon
    )


@_register_command("monitor", "baseline current tenants rename curves")
def _run_monitor(spark: SparkSession, options: Options) -> None:
    """Check the latest scored contacts for drift and for misclassified segments."""
    baseline = _read_tenant_inputs(spark, options, "baseline", "engagement_baseline")
    current = _read_tenant_inputs(spark, options, "current", "engagement_current")
    outputs = options.output, _build_run_log(options, "monitor")
    monitoring.run(
        baseline, current, options.run_time, *outputs, options.curves, options.tenants
    )
    monitoring.read_report(spark, options.output).show(truncate=False, vertical=True)


@_register_command("segment-retrain", "training current rename segment-model")
def _run_segment_retrain(spark: SparkSession, options: Options) -> None:
    """Retrain and save the segment model, relabel both batches and monitor the current batch."""
    training = _read_tenant_inputs(spark, options, "training", "engagement_history")
    current = _read_tenant_inputs(spark, options, "current", "engagement_current")
    outputs = options.output, _build_run_log(options, "segment-retrain")
    if segmentation.retrain(
        training, current, options.segment_model, options.run_time, *outputs
    ):
        monitoring.read_report(spark, options.output).show(
            truncate=False, vertical=True
        )


@_register_command("segment-apply", "current rename segment-model version")
def _run_segment_apply(spark: SparkSession, options: Options) -> None:
    """Relabel a new batch with the retrained model and monitor it against the model's baseline."""
    current = _read_tenant_inputs(spark, options, "current", "engagement_current")
    outputs = options.output, _build_run_log(options, "monitor")
    segmentation.apply(
        current, options.segment_model, options.run_time, *outputs, options.version
    )
    monitoring.read_report(spark, options.output).show(truncate=False, vertical=True)


@_register_command("segment-encode", "current rename")
def _run_segment_encode(spark: SparkSession, options: Options) -> None:
    """Write the engaged contacts with a one-hot encoded column for each observed bucket."""
    segmentation.encode(
        _read_tenant_inputs(spark, options, "current", "engagement_current"),
        options.output,
    )


@_register_command("fraud", f"payments {_TRAINING_OPTIONS}")
def _run_fraud(spark: SparkSession, options: Options) -> None:
    """Prepare labelled payments, then train and save the fraud model."""
    fraud.run(
        spark, _read_payments(spark, options), **_build_training_kwargs(options)
    ).show()


@_register_command("fraud-prepare", f"payments {_PAYMENT_COLUMN_OPTIONS}")
def _run_fraud_prepare(spark: SparkSession, options: Options) -> None:
    """Fraud step 1: log the shape of the payments table and drop its time column."""
    log = _build_run_log(options, "fraud")
    fraud.prepare(
        spark,
        _read_payments(spark, options),
        options.output,
        log,
        _build_payment_columns(options),
    )


@_register_command("fraud-train", f"prepared {_TRAINING_OPTIONS}")
def _run_fraud_train(spark: SparkSession, options: Options) -> None:
    """Fraud step 2: train and save the model, and print its test-set evaluation report."""
    fraud.train(spark, options.prepared, **_build_training_kwargs(options)).show()


@_register_command("fraud-retrain", f"payments until {_TRAINING_OPTIONS}")
def _run_fraud_retrain(spark: SparkSession, options: Options) -> None:
    """Train and save a new model version and compare it with the previous one on later payments."""
    payments = _read_payments(spark, options)
    models_dir = f"{options.output}/models"
    fraud.retrain(payments, options.until, **_build_training_kwargs(options))
    fraud.compare(
        payments,
        models_dir,
        options.model_name,
        columns=_build_payment_columns(options),
    ).show()


@_register_command(
    "fraud-compare", f"payments models model-name versions {_PAYMENT_COLUMN_OPTIONS}"
)
def _run_fraud_compare(spark: SparkSession, options: Options) -> None:
    """Compare saved model versions on payments that none of them was trained on."""
    payments = _read_payments(spark, options)
    models_dir = options.models or f"{options.output}/models"
    fraud.compare(
        payments,
        models_dir,
        options.model_name,
        options.versions,
        _build_payment_columns(options),
    ).show()


@_register_command(
    "fraud-review",
    f"payments models model-name margin confidence {_PAYMENT_COLUMN_OPTIONS}",
)
def _run_fraud_review(spark: SparkSession, options: Options) -> None:
    """Release the latest version if it is non-inferior to the current one on out-of-time AUC."""
    model_ref = options.models or f"{options.output}/models", options.model_name
    rule = ReleaseRule(options.margin, options.confidence)
    payments = _read_payments(spark, options)
    release.review(
        payments, *model_ref, options.run_time, rule, _build_payment_columns(options)
    ).show(vertical=True)


@_register_command("fraud-release", "models model-name to-version reason")
def _run_fraud_release(spark: SparkSession, options: Options) -> None:
    """Release a saved version without evaluation (e.g. to roll back) and list all releases."""
    model_ref = options.models or f"{options.output}/models", options.model_name
    release_version(
        spark, *model_ref, options.to_version, options.run_time, options.reason
    )
    read_release_history(spark, *model_ref).orderBy("released_at").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@_register_command("fraud-score", "feed rename models model-name version")
def _run_fraud_score(spark: SparkSession, options: Options) -> None:
    """Score new payments with a saved model."""
    feed = _read_table(spark, options, options.feed, "card_feed")
    models_dir = options.models or f"{options.output}/models"
    fraud.score(feed, models_dir, options.model_name, options.output, options.version)


@_register_command("billing-load", "files")
def _run_billing_load(spark: SparkSession, options: Options) -> None:
    """Load landed CSV exports into a typed table and quarantine invalid records."""
    billing.load(spark.read.parquet(options.files), options.output)


@_register_command("runs", "")
def _runs(spark: SparkSession, options: Options) -> None:
    """Print the churn run log and the monitoring log entries that are not OK, latest first."""
    log = _build_run_log(options, "runs")
    latest_first = F.desc("execution_date")
    churn_runs = against_previous_run(churn.read_run_log(spark, log))
    churn_runs.orderBy(latest_first, "tenant").show(MAX_DISPLAY_ROWS, truncate=False)
    issues = monitoring.read_run_log(spark, log).where(F.col("status") != OK)
    issues.orderBy(latest_first, "kind", "subject").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@_register_command("versions", "models model-name")
def _run_versions(spark: SparkSession, options: Options) -> None:
    """Print the parameters and metrics of a saved model, with a column for each version."""
    models_dir = options.models or f"{options.output}/models"
    history = read_version_history(spark, models_dir, options.model_name).groupBy(
        "subject", "metric"
    )
    pivoted = history.pivot(
        "version", list_saved_versions(spark, models_dir, options.model_name)
    )
    value = F.coalesce("value_text", F.col("value_number").cast("string"))
    pivoted.agg(F.max(value)).orderBy("subject", "metric").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@_register_command("stream", "name data models")
def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    models_dir = options.models or FraudScoring.pinned_models(spark, options.output)
    job_kwargs = {
        "customer-summary": {"as_of": options.run_time},
        "fraud-scoring": {"models": models_dir or f"{options.output}/models"},
    }
    stream_job = STREAMS[options.name]
    stream_job(
        spark, options.data, options.output, **job_kwargs.get(options.name, {})
    ).show()


@_register_command("query", "query data")
def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result as Parquet to a directory named after it."""
    query = QUERIES[options.query]
    time_parameters = {"as_of", "run_time"} & set(inspect.signature(query).parameters)
    result = query(
        spark, options.data, **dict.fromkeys(time_parameters, options.run_time)
    )
    result.write.parquet(f"{options.output}/{options.query}", mode="overwrite")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="ebbwatch", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (handler, options) in COMMANDS.items():
        command = subcommands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for option in options:
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    run_time = options.run_time or datetime.now(timezone.utc).replace(microsecond=0)
    run_time_utc = run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    options.run_time = run_time_utc.replace(tzinfo=None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("ebbwatch")
    logger.setLevel(logging.INFO)
    logger.info("%s with run time %s", options.command, options.run_time.isoformat())
    handler, _ = COMMANDS[options.command]
    try:
        handler(build_session(f"ebbwatch {options.command}"), options)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as exc:
        raise SystemExit(f"ebbwatch {options.command}: {exc}") from exc
