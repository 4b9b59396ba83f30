"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.sources.folders import glob_paths

# Per-invoice or per-contact state outgrows the heap, so use the RocksDB state store unless the
# session is configured otherwise.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint in ``<output>/<name>``.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. Every table
    stores a batch under that ID, so the replay overwrites the first attempt and no input is lost
    or double-counted. There are no watermarks: these jobs must count arbitrarily late rows.
    """

    name: str
    output_mode = "append"
    large_state = False

    def __init__(self, spark: SparkSession, output: str):
        if glob_paths(spark, output, "checkpoint/offsets"):
            raise ValueError(
                f"{output} is one stream's own folder, not a folder for streams"
            )
        self.spark = spark
        self.folder = f"{output}/{self.name}"

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful aggregation."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from :meth:`transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last stored batch."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with an interval such as '1 minute', or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.foreachBatch(self.store)
        with _temporary_conf_defaults(
            self.spark, ROCKSDB_STATE_STORE_CONF if self.large_state else {}
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the :meth:`result`."""
        query = self.start(source_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
