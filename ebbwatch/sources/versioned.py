"""Parquet tables versioned by load ID, so that writes are idempotent.

Each load has its own partition and is committed only once Spark has finished writing it. A table
supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_table,
    create_small_dataframe,
)
from ebbwatch.sources.folders import (
    finished_numbers,
    read_json_metadata,
    write_json_metadata,
    write_numbered,
)
from ebbwatch.sources.key_ranges import (
    RANGE_COLUMNS,
    RANGE_FIELDS,
    build_partition_filter,
    with_key_range,
)


class AppendTable:
    """A table to which each load appends rows, subpartitioned by the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._revision: dict | None = None
        self._finished: list[int] = []

    def write(self, load_id: int, rows: DataFrame) -> None:
        """Write a load's rows, overwriting any previous attempt with the same ID."""
        committed_ids = sorted({*self.loads(), load_id})
        write_json_metadata(self.spark, f"{self.path}/_revision", {})
        typed_df = rows.to(StructType.fromDDL(self.schema))
        write_numbered(typed_df, self.path, "load", load_id, by=self._partition_by)
        self._revision, self._finished = {"id": uuid.uuid4().hex}, committed_ids
        write_json_metadata(self.spark, f"{self.path}/_revision", self._revision)

    def loads(self, before: int | None = None) -> list[int]:
        """Return the committed load IDs in ascending order.

        The cached listing is refreshed only if the revision has changed, or is empty because a
        write has not completed.
        """
        revision = read_json_metadata(self.spark, f"{self.path}/_revision")
        if not revision or revision != self._revision:
            committed_ids = finished_numbers(self.spark, self.path, "load")
            self._revision, self._finished = revision, committed_ids
        return self._finished[
            : None if before is None else bisect_left(self._finished, before)
        ]

    def folders(self, load_ids: Sequence[int]) -> list[str]:
        """Return the partition paths of the given loads."""
        return [f"{self.path}/load={load_id}" for load_id in load_ids]

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads, with each row's load ID in a ``load`` column."""
        read_schema = f"{self.schema}, load bigint"
        if not load_ids:
            return create_small_dataframe(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*self.folders(load_ids))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all loads, or only those with an ID less than ``before``."""
        return self.read_loads(self.loads(before)).drop("load")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest load, for tables in which each load is a full snapshot."""
        return self.read_loads(self.loads(before)[-1:]).drop("load")


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A load writes only changed rows, which readers merge with the latest snapshot. Changes are
    compacted into a new snapshot every ``snapshot_every`` loads to bound the read cost.
    Keys must not be null. If ``range_by`` names an integer key column, the table is
    range-partitioned on it so that lookups can prune partitions. ``dated_by`` optionally names a
    date column in the key that further subdivides those partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
        range_by: str | None = None,
        dated_by: str | None = None,
    ):
        def create_layer(name: str, layer_schema: str) -> AppendTable:
            if range_by is None:
                return AppendTable(spark, f"{path}/{name}", layer_schema)
            return AppendTable(
                spark,
                f"{path}/{name}",
                f"{layer_schema}, {RANGE_FIELDS}",
                RANGE_COLUMNS,
            )

        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._range_by = range_by
        self._dated_by = dated_by
        self._snapshots = create_layer("snapshots", schema)
        self._changes = create_layer("changes", f"{schema}, deleted boolean")

    def loads(self, before: int | None = None) -> list[int]:
        """Return the applied load IDs in ascending order."""
        return sorted({*self._snapshots.loads(before), *self._changes.loads(before)})

    def upsert(
        self, load_id: int, rows: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert ``rows`` (one per key), deleting those that match ``delete_when`` instead."""
        applied_ids = self.loads()
        if applied_ids and load_id < applied_ids[-1]:
            raise ValueError(f"load {load_id} cannot follow load {applied_ids[-1]}")
        changes_df = rows.withColumn(
            "deleted", F.lit(False) if delete_when is None else delete_when
        )
        if applied_ids in ([], [load_id]):
            self._write(self._snapshots, load_id, changes_df.where(~F.col("deleted")))
            return
        self._write(self._changes, load_id, changes_df)
        snapshot_id = self._snapshots.loads(before=load_id)[-1]
        change_ids = [
            change_id for change_id in self._changes.loads() if change_id > snapshot_id
        ]
        if len(change_ids) >= self._snapshot_every:
            self._write(
                self._snapshots, load_id, self._overlay([snapshot_id], change_ids)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table's state prior to load ``before``."""
        return self._overlay(*self._layers(before))

    def lookup(
        self, keys_df: DataFrame, before: int | None = None, block: Column | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df``.

        ``keys_df`` is a materialized DataFrame with a subset of the key columns. Small key sets are
        broadcast, so the files are only scanned; large ones need a shuffle join. In that case
        ``block``, a coarser form of the key such as its date, filters out rows in non-matching
        blocks before the shuffle.
        """
        key_count, blocks_df = keys_df.count(), None
        if block is not None and not fits_broadcast(key_count):
            blocks_df = broadcast_if_small(
                materialize(keys_df.select(block.alias("block")).distinct())
            )

        def read_matching_rows(layer: AppendTable, load_ids: list[int]) -> DataFrame:
            df = layer.read_loads(load_ids)
            if self._range_by in keys_df.columns:
                load_paths = layer.folders(load_ids)
                df = df.where(
                    build_partition_filter(
                        keys_df, self._range_by, load_paths, self._dated_by
                    )
                )
            if blocks_df is not None:
                df = df.join(blocks_df, block == F.col("block"), "left_semi")
            return df.join(
                broadcast_if_small(keys_df, key_count), keys_df.columns, "left_semi"
            )

        return self._overlay(*self._layers(before), read_matching_rows)

    def _write(self, layer: AppendTable, load_id: int, rows: DataFrame) -> None:
        if self._range_by:
            rows = with_key_range(
                materialize_table(rows), self._range_by, self._dated_by
            )
        layer.write(load_id, rows)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the load IDs of the latest snapshot, if any, and of the subsequent changes."""
        snapshot_ids = self._snapshots.loads(before)[-1:]
        return snapshot_ids, [
            load_id
            for load_id in self._changes.loads(before)
            if load_id > snapshot_ids[0]
        ]

    def _overlay(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        read_fn: Callable[[AppendTable, list[int]], DataFrame] = AppendTable.read_loads,
    ) -> DataFrame:
        snapshot_df = read_fn(self._snapshots, snapshot_ids).drop(
            "load", *RANGE_COLUMNS
        )
        if not change_ids:
            return snapshot_df
        changes_df = read_fn(self._changes, change_ids)
        recency_window = Window.partitionBy(*self.key).orderBy(F.desc("load"))
        upserts_df = changes_df.withColumn(
            "age", F.row_number().over(recency_window)
        ).where((F.col("age") == 1) & ~F.col("deleted"))
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        return upserts_df.select(*snapshot_df.columns).unionByName(unchanged_df)
