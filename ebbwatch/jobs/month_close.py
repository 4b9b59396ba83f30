"""Month close job: ingest landed exports, deliver a new churn report and record the changes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.bgnbd import BgNbdParams
from ebbwatch.functions.dates import first_of_month
from ebbwatch.jobs import churn
from ebbwatch.jobs.ledger import Ledger
from ebbwatch.operators.movement import invoice_changes, report_movement
from ebbwatch.operators.reconciliation import reconcile_lines
from ebbwatch.operators.tenants import Tenants, filter_by_tenant_ownership
from ebbwatch.runtime import run_in_parallel
from ebbwatch.sources.folders import to_run_number, write_numbered
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.sinks import ReportSink, read_delivered, require_sinks


def run(
    ledger: Ledger,
    files: DataFrame,
    tenants: Tenants,
    run_time: datetime,
    sinks: Mapping[str, ReportSink],
    folder: str,
    log: RunLog | None = None,
    params: BgNbdParams | None = None,
) -> None:
    """Ingest the landed ``files`` and run the churn job on the full ledger.

    The model is refitted unless ``params`` are given, and the report is appended to the tenants'
    ``sinks``. The run adds a partition to two tables in ``folder``: ``movement`` compares the
    report with the last one delivered in an earlier month, and ``invoice_changes`` lists how the
    new lines changed each bill. To resume an interrupted close, rerun with the same ``run_time``.
    """
    require_sinks(tenants, sinks)
    spark = ledger.spark
    run_number = to_run_number(run_time)
    ledger.add_files(files, run_time)

    def deliver_and_compare() -> None:
        churn.run(ledger.lines(run_time), tenants, run_time, sinks, log, params)
        write_numbered(
            _compute_movement(spark, sinks, run_time),
            f"{folder}/movement",
            "run",
            run_number,
        )

    def write_invoice_changes() -> None:
        changes = compute_invoice_changes(ledger, tenants, run_time)
        write_numbered(changes, f"{folder}/invoice_changes", "run", run_number)

    run_in_parallel(spark, [deliver_and_compare, write_invoice_changes])


def compute_invoice_changes(
    ledger: Ledger, tenants: Tenants, run_time: datetime
) -> DataFrame:
    """Return the invoices created, updated, re-dated or cancelled by the run's new ledger lines."""
    existing_df = ledger.lines_before(run_time)
    added_df = ledger.added_by(run_time)
    return invoice_changes(
        filter_by_tenant_ownership(existing_df, tenants),
        filter_by_tenant_ownership(added_df, tenants),
    )


def reconcile(
    ledger: Ledger,
    tenants: Tenants,
    run_time: datetime,
    sinks: Mapping[str, ReportSink],
    folder: str,
) -> DataFrame:
    """Reconcile a run's ledger snapshot against its report as currently stored in the sinks.

    The result is also written to ``<folder>/reconciliation``. Can be rerun for any past run.
    """
    require_sinks(tenants, sinks)
    spark = ledger.spark
    table_path = f"{folder}/reconciliation"
    run_number = to_run_number(run_time)
    report = read_delivered(spark, sinks, run_time)
    reconciled_df = reconcile_lines(ledger.lines(run_time), tenants, run_time, report)
    write_numbered(reconciled_df, table_path, "run", run_number)
    return spark.read.schema(reconciled_df.schema).parquet(
        f"{table_path}/run={run_number}"
    )


def read_movement(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Read the report comparison written by :func:`run`."""
    return spark.read.parquet(f"{folder}/movement/run={to_run_number(run_time)}")


def read_invoice_changes(
    spark: SparkSession, folder: str, run_time: datetime
) -> DataFrame:
    """Read the invoice changes written by :func:`run`."""
    return spark.read.parquet(f"{folder}/invoice_changes/run={to_run_number(run_time)}")


def _compute_movement(
    spark: SparkSession, sinks: Mapping[str, ReportSink], run_time: datetime
) -> DataFrame:
    """Compare the current and previous reports as actually stored in the tenants' sinks.

    If no report exists for an earlier month, every customer counts as having entered the report.
    """
    run_times = {time for sink in sinks.values() for time in sink.run_times(spark)}
    prior_times = [time for time in run_times if time.date() < first_of_month(run_time)]
    current = read_delivered(spark, sinks, run_time)
    previous = (
        read_delivered(spark, sinks, max(prior_times))
        if prior_times
        else current.limit(0)
    )
    return report_movement(previous, current)
