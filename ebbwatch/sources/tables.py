"""Batch and streaming readers for named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.schemas import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, version: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    A ``version`` selects the subfolder of that name.
    """
    path = f"{data_dir}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{path}/{version}" if version else path
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    # By default, Spark skips late-arriving files over a week older than the newest it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
