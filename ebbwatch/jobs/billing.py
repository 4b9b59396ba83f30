"""Batch and incremental ingestion of tenants' CSV exports into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import billing
from ebbwatch.runtime import broadcast_if_small
from ebbwatch.sources.versioned import AppendTable


def load(files: DataFrame, folder: str) -> DataFrame:
    """Parse and write all records in one pass, and return the accepted records.

    ``<folder>/records`` is partitioned into ``outcome=accepted`` and ``outcome=quarantine``.
    """
    records = billing.parse_records(billing.validate_files(files))
    writer = records.write.option("partitionOverwriteMode", "static")
    writer.partitionBy("outcome").parquet(f"{folder}/records", mode="overwrite")
    return billing.accepted_records(_read_records(files.sparkSession, folder))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records rejected by :func:`load`, with file, line number, raw text and reason."""
    return billing.rejected_records(_read_records(spark, folder))


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(billing.RECORD_SCHEMA).parquet(f"{folder}/records")


class ExportStore:
    """Incremental store of export ``records`` that deduplicates redelivered files.

    Ingested files are tracked by digest, so deduplication never stores or shuffles their contents.
    A digest only counts once its load's records are committed, so interrupted loads lose no files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._taken = AppendTable(
            spark, f"{folder}/taken_files", "digest binary, file_id bigint"
        )
        self.records = AppendTable(
            spark, f"{folder}/records", billing.RECORD_SCHEMA, ["outcome"]
        )

    def add(self, load_id: int, files: DataFrame) -> None:
        """Ingest exports not seen in earlier loads, keeping the smallest file id per digest."""
        exports = files.where(billing.is_export())
        digests = exports.groupBy(billing.fingerprint().alias("digest")).agg(
            F.min("file_id").alias("file_id")
        )
        ingested = self._taken.read_loads(self.records.loads(before=load_id))
        self._taken.write(load_id, digests.join(ingested, "digest", "left_anti"))
        new_ids = broadcast_if_small(
            self._taken.read_loads([load_id]).select("file_id")
        )
        self.records.write(
            load_id,
            billing.parse_records(exports.join(new_ids, "file_id", "left_semi")),
        )
