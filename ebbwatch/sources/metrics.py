"""Append-only tables of per-run metrics, used to compare runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ebbwatch.functions.dates import timestamp_literal
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources.folders import to_run_number
from ebbwatch.sources.versioned import AppendTable

METRIC_FIELDS = "subject string, metric string, value_number double, value_text string"


def to_metric_rows(df: DataFrame, subject: Column, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one metric row per input row and column, keeping null values."""

    def build_metric_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number, text = (
            (F.col(name), F.lit(None)) if is_numeric else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("metric"),
            number.cast("double").alias("value_number"),
            text.cast("string").alias("value_text"),
        )

    return df.select(
        subject.alias("subject"), F.inline(F.array(*map(build_metric_struct, columns)))
    )


def create_metric_rows(
    spark: SparkSession, subject: str, values: Mapping[str, float | str | None]
) -> DataFrame:
    """Create metric rows from driver-side values, such as job parameters."""
    rows = [
        (
            subject,
            name,
            *((None, value) if isinstance(value, str | None) else (float(value), None)),
        )
        for name, value in values.items()
    ]
    return create_small_dataframe(spark, rows, METRIC_FIELDS)


def write_metrics(metrics_df: DataFrame, run_id: str, path: str, step: str) -> None:
    """Write one step's metric rows. Rerunning a step overwrites only its own partition."""
    tagged_df = metrics_df.withColumns({"run_id": F.lit(run_id), "step": F.lit(step)})
    writer = tagged_df.hint("rebalance").write.partitionBy("run_id", "step")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metric rows of all runs."""
    metrics_df = spark.read.schema(
        f"{METRIC_FIELDS}, run_id string, step string"
    ).parquet(path)
    return metrics_df.select(
        "run_id", "subject", "metric", "value_number", "value_text"
    )


@dataclass(frozen=True)
class RunLog:
    """Reader and writer for a single run's rows in a metrics table."""

    path: str
    run_id: str

    @classmethod
    def of_job(cls, path: str, job_name: str, run_time: datetime) -> "RunLog":
        """Create a log whose run ID is derived from the job name and run time."""
        return cls(path, f"{job_name}-{run_time:%Y%m%dT%H%M%S}")

    def table(self, spark: SparkSession, name: str, metrics_schema: str) -> "RunTable":
        """Return the typed table with ``metrics_schema`` at the sibling path ``<path>_<name>``."""
        return RunTable(spark, f"{self.path.rstrip('/')}_{name}", metrics_schema)

    def record(self, step: str, metrics_df: DataFrame) -> None:
        """Write the metrics for one step of this run."""
        write_metrics(metrics_df, self.run_id, self.path, step)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all metrics recorded for this run."""
        return read_metrics(spark, self.path).where(F.col("run_id") == self.run_id)


class RunTable:
    """A typed table to which each run appends a few rows, tagged with its ``execution_date``."""

    def __init__(self, spark: SparkSession, path: str, metrics_schema: str):
        self._runs = AppendTable(
            spark, path, f"execution_date timestamp_ntz, {metrics_schema}"
        )

    def record(self, run_time: datetime, metrics_df: DataFrame) -> None:
        """Write a run's rows. A rerun overwrites only its own rows."""
        timestamped_df = metrics_df.withColumn(
            "execution_date", timestamp_literal(run_time)
        )
        self._runs.write(to_run_number(run_time), timestamped_df.hint("rebalance"))

    def read(self) -> DataFrame:
        """Read the rows of all runs."""
        return self._runs.read()

    def read_recent(self, run_time: datetime, num_runs: int = 1) -> DataFrame:
        """Read the rows of the latest ``num_runs`` runs at or before ``run_time``."""
        recent_load_ids = self._runs.loads(before=to_run_number(run_time) + 1)[
            -num_runs:
        ]
        return self._runs.read_loads(recent_load_ids).drop("load")
