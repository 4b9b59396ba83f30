"""Helpers for storing intermediate results and for size-limited collects and broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="ebbwatch-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer to :func:`materialize` for large results read often."""
    path = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, raising rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {description}")
    return rows


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough, avoiding a shuffle join."""
    row_count = stored.count() if known_rows is None else known_rows
    return F.broadcast(stored) if fits_broadcast(row_count) else stored


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def ensure_min_partitions(stored: DataFrame) -> DataFrame:
    """Ensure a materialized table has at least one partition per core for costly per-row work.

    Tables that already have enough partitions, as large tables do, are not shuffled.
    """
    min_partitions = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored
        if stored.rdd.getNumPartitions() >= min_partitions
        else stored.repartition(min_partitions)
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
