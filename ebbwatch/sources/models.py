"""A file-based registry of fitted models by name and version, with metrics and release history."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.runtime import run_in_parallel, create_small_dataframe
from ebbwatch.sources.folders import (
    finished_numbers,
    mark_finished,
    to_run_number,
    list_partition_numbers,
)
from ebbwatch.sources.metrics import METRIC_FIELDS
from ebbwatch.sources.versioned import AppendTable

RELEASE_SCHEMA = "released_at timestamp_ntz, version int, reason string"


def save_version(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> int:
    """Call ``write_fn`` with the path of the next version of ``name`` and return that version.

    Earlier versions are retained. Readers see the new version only after the write completes.
    """
    version = (
        max(list_partition_numbers(spark, f"{folder}/{name}", "version"), default=0) + 1
    )
    path = f"{folder}/{name}/version={version}"
    write_fn(path)
    mark_finished(spark, path)
    return version


def list_saved_versions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """List the fully saved versions of the named model, oldest first."""
    return finished_numbers(spark, f"{folder}/{name}", "version")


def resolve_saved_version(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> int:
    """Return the requested model version (default: latest), raising if it is not fully saved."""
    versions = list_saved_versions(spark, folder, name)
    target_version = max(versions, default=1) if version is None else version
    if target_version not in versions:
        raise FileNotFoundError(
            f"{folder} holds no version {target_version} of the model {name!r}"
        )
    return target_version


def get_version_path(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> str:
    """Return the path of the version selected by :func:`resolve_saved_version`."""
    return (
        f"{folder}/{name}/version={resolve_saved_version(spark, folder, name, version)}"
    )


def save_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str
) -> int:
    """Save an MLlib model as the next version of ``name`` and return that version.

    MLlib writes stages sequentially, so they are saved in parallel as single-stage pipelines.
    """

    def write_stages(path: str) -> None:
        parts = enumerate(PipelineModel([stage]) for stage in model.stages)
        run_in_parallel(
            spark, [partial(part.save, f"{path}/part={index}") for index, part in parts]
        )

    return save_version(spark, folder, name, write_stages)


def load_model(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> PipelineModel:
    """Load a model version (default: latest), whether saved per stage or as a single pipeline."""
    path = get_version_path(spark, folder, name, version)
    part_paths = [
        f"{path}/part={index}" for index in list_partition_numbers(spark, path, "part")
    ] or [path]
    parts = run_in_parallel(
        spark, [partial(PipelineModel.load, part_path) for part_path in part_paths]
    )
    return PipelineModel([stage for part in parts for stage in part.stages])


def record_version_metrics(
    metrics_df: DataFrame, folder: str, name: str, version: int
) -> None:
    """Write a model version's training metrics to their own partition."""
    _get_metrics_table(metrics_df.sparkSession, folder, name).write(version, metrics_df)


def read_version_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the recorded parameters and metrics of every ``version`` of the named model."""
    table = _get_metrics_table(spark, folder, name)
    metrics_df = table.read_loads(table.loads())
    return metrics_df.select(
        F.col("load").cast("int").alias("version"), *metrics_df.drop("load").columns
    )


def release_version(
    spark: SparkSession,
    folder: str,
    name: str,
    version: int,
    run_time: datetime,
    reason: str,
) -> None:
    """Promote a saved version to serving. Replaying any earlier release is a no-op."""
    releases = _get_releases_table(spark, folder, name)
    run_number = to_run_number(run_time)
    if run_number not in releases.loads():
        require_no_later_release(spark, folder, name, run_time)
        row = run_time, resolve_saved_version(spark, folder, name, version), reason
        releases.write(run_number, create_small_dataframe(spark, [row], RELEASE_SCHEMA))
    elif releases.read_loads([run_number]).first().version != version:
        raise ValueError(f"another version of {name!r} was released at {run_time}")


def require_no_later_release(
    spark: SparkSession, folder: str, name: str, run_time: datetime
) -> None:
    """Raise ``ValueError`` if a release exists at or after ``run_time``."""
    if any(
        run_number >= to_run_number(run_time)
        for run_number in _get_releases_table(spark, folder, name).loads()
    ):
        raise ValueError(f"a version of {name!r} was released at or after {run_time}")


def get_released_version(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return the most recently released version, or ``None`` if there are no releases."""
    latest_release = _get_releases_table(spark, folder, name).read_latest().first()
    return latest_release.version if latest_release else None


def get_serving_version(spark: SparkSession, folder: str, name: str) -> int:
    """Return the version to score with: the latest release, or else the latest saved version."""
    return resolve_saved_version(
        spark, folder, name, get_released_version(spark, folder, name)
    )


def read_release_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the timestamp, version and reason of each release of the named model."""
    return _get_releases_table(spark, folder, name).read()


def _get_releases_table(spark: SparkSession, folder: str, name: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/{name}/releases", RELEASE_SCHEMA)


def _get_metrics_table(spark: SparkSession, folder: str, name: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/{name}/metrics", METRIC_FIELDS)
