"""Path, metadata and partition helpers for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_RUN_NUMBER_FORMAT = "%Y%m%d%H%M%S"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under ``folder``, or an empty list if it does not exist."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that later runs resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON object, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(json.dumps(metadata).encode())
    stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict | None:
    """What :func:`write_note` stored; None if it never ran or was stopped halfway."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def to_run_number(run_time: datetime) -> int:
    """Convert a run time to the ``yyyyMMddHHmmss`` integer used as its partition value."""
    return int(run_time.strftime(_RUN_NUMBER_FORMAT))


def parse_run_number(number: int) -> datetime:
    """Convert a run number from :func:`to_run_number` back to a datetime."""
    return datetime.strptime(str(number), _RUN_NUMBER_FORMAT)


def write_numbered(
    df: DataFrame, folder: str, name: str, number: int, by: Sequence[str] = ()
) -> None:
    """Write ``<folder>/<name>=<number>`` as Parquet, overwriting any previous attempt.

    ``by`` lists additional partition columns.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer = writer.option("partitionOverwriteMode", "static").partitionBy(*by)
    writer.parquet(f"{folder}/{name}={number}", mode="overwrite")


def _parse_partition_numbers(paths: list[str], name: str) -> list[int]:
    return sorted(int(re.findall(rf"/{name}=(\d+)", path)[-1]) for path in paths)


def list_partition_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted numbers of all ``<folder>/<name>=N`` partitions, complete or not."""
    return _parse_partition_numbers(glob_paths(spark, folder, f"{name}=*"), name)


def finished_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted numbers of ``<folder>/<name>=N`` partitions with a ``_SUCCESS`` marker."""
    return _parse_partition_numbers(
        glob_paths(spark, folder, f"{name}=*/{_SUCCESS_MARKER}"), name
    )


def mark_finished(spark: SparkSession, path: str) -> None:
    """Add a ``_SUCCESS`` marker to a folder that was written in multiple steps."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{path}/{_SUCCESS_MARKER}")
    fs.create(marker_path).close()
