"""Size-balanced sharding by range partitioning on sampled splitters.

Rows are ordered by a key. A size-weighted sample of keys gives quantile boundaries for many small
ranges per shard. The ranges are then measured exactly, and oversized ones are resampled and split
on a finer key. Each shard consists of consecutive ranges, so balancing uses measured sizes and no
task holds more than a few ranges.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.tasks import make_arrow_udf, shuffle_partitions
from ebbwatch.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize_table,
    create_small_dataframe,
)

RANGES_PER_SHARD = 64
RANGE_BYTES = 256 << 20
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 16
MAX_RANGE_SKEW = 4

_SORT_COLUMNS = ("key", "tie", "ordinal")
_MIN_INT64 = -(1 << 63)

Splitter = tuple[int, int, int]


class _Range(NamedTuple):
    number: int
    rows: int
    size: int


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator, or 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    key: Column,
    tiebreaker: Column,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive index within its shard.

    Shards and slots are ordered by the integers ``key`` and then ``tiebreaker``; use a hash as the
    key for a random order. Rows with equal keys stay together unless they fill about a sixteenth
    of a shard. A shard differs from the mean size by at most that much or by the largest row.

    Null keys and tiebreakers sort first. A size that is null or below 1 counts as 1. Rows with the
    same key and tiebreaker get consecutive slots in arbitrary order. Small inputs may leave some
    shards empty, and empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.coalesce(key.cast("bigint"), F.lit(_MIN_INT64)).alias("key"),
        F.coalesce(tiebreaker.cast("bigint"), F.lit(_MIN_INT64)).alias("tie"),
        F.lit(0).cast("bigint").alias("ordinal"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
    )
    keyed_df, splitters, ranges = _range_partition(keyed_df, num_shards, seed)

    num_tasks = max(1, min(shuffle_partitions(df), len(ranges)))
    schema = "range int, shard int, first_slot bigint, task int"
    assignments = create_small_dataframe(
        df.sparkSession, _assign_ranges(ranges, num_shards, num_tasks), schema
    )
    assigned_df = _with_range(keyed_df, splitters).join(
        broadcast_if_small(assignments, len(ranges)), "range"
    )
    range_window = Window.partitionBy("shard", "task", "range").orderBy(*_SORT_COLUMNS)
    slot = F.col("first_slot") + F.row_number().over(range_window) - 1
    other_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.repartitionById(num_tasks, "task").select(
        *(F.col("row")[name].alias(name) for name in other_columns),
        "shard",
        slot.alias("slot"),
    )


def shard_documents(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shard documents by ``text`` size, in seeded hash order with identical texts adjacent."""
    text_hash = F.xxhash64(F.lit(seed), F.col("text"))
    return assign_shards(
        docs, num_shards, text_size("text"), text_hash, F.col("doc_id"), seed
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and read it back."""
    sharded_df.write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _range_partition(
    df: DataFrame, num_shards: int, seed: int
) -> tuple[DataFrame, list[Splitter], list[_Range]]:
    """Compute key ranges, splitting oversized ones by tiebreaker and then by arbitrary ordinal."""
    keys = materialize_table(df.drop("row"))
    splitters: list[Splitter] = []
    ranges = _collect_range_stats(keys, splitters)
    total_size = sum(key_range.size for key_range in ranges)
    target_ranges = max(
        num_shards * RANGES_PER_SHARD, min(total_size // RANGE_BYTES, MAX_RANGES)
    )
    range_size = max(total_size / target_ranges, 1)

    for depth, split_column in enumerate(_SORT_COLUMNS, start=1):
        oversized = [
            key_range
            for key_range in ranges
            if key_range.size > MAX_RANGE_SKEW * range_size
        ]
        if not (
            oversized := [key_range for key_range in oversized if key_range.rows > 1]
        ):
            break
        if split_column == "ordinal":
            # Ordinals are nondeterministic, so they must be materialized with the rows.
            df = materialize_table(
                df.withColumn("ordinal", F.monotonically_increasing_id())
            )
            keys = df.drop("row")
        sample = _weighted_sample(keys, splitters, oversized, depth, range_size, seed)
        splitters = sorted(
            {*splitters, *_quantile_boundaries(sample, splitters, range_size)}
        )
        ranges = _collect_range_stats(keys, splitters)
    return df, splitters, ranges


def _encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode composite keys as order-preserving byte strings."""
    unsigned = (keys.astype(np.int64) ^ _MIN_INT64).astype(">i8")
    return unsigned.reshape(-1).view(f"S{8 * len(_SORT_COLUMNS)}")


def _with_range(df: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    boundaries = df.sparkSession.sparkContext.broadcast(
        _encode_sort_keys(np.array(splitters))
    )

    def find_range(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            boundaries.value, _encode_sort_keys(keys.flatten().to_numpy()), "right"
        )
        return pa.array(range_ids, pa.int32())

    range_udf = make_arrow_udf(df.sparkSession, find_range, "int")
    # The coalesce stops the optimizer from re-evaluating the UDF in a null filter before a join.
    return df.withColumn(
        "range", F.coalesce(range_udf(F.array(*_SORT_COLUMNS)), F.lit(0))
    )


def _collect_range_stats(
    keys: DataFrame, splitters: Sequence[Splitter]
) -> list[_Range]:
    sizes = (
        _with_range(keys, splitters).groupBy("range").agg(F.count("*"), F.sum("size"))
    )
    return sorted(
        _Range(*row) for row in collect_bounded(sizes, len(splitters) + 1, "key ranges")
    )


def _weighted_sample(
    keys: DataFrame,
    splitters: Sequence[Splitter],
    oversized: Sequence[_Range],
    depth: int,
    range_size: float,
    seed: int,
) -> list[tuple[Splitter, float]]:
    """Return a sorted sample of key prefixes from the oversized ranges, with weights in bytes."""
    prefix = _SORT_COLUMNS[:depth]
    bytes_per_sample = range_size / SAMPLES_PER_RANGE
    if splitters:
        oversized_df = create_small_dataframe(
            keys.sparkSession,
            [[key_range.number] for key_range in oversized],
            "range int",
        )
        keys = _with_range(keys, splitters).join(
            broadcast_if_small(oversized_df, len(oversized)), "range"
        )
    sizes = keys.groupBy(*prefix).agg(F.sum("size").alias("size"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *prefix), 11) / float(
        1 << 53
    )
    expected_count = int(
        sum(key_range.size for key_range in oversized) / bytes_per_sample
    )
    sample = collect_bounded(
        sizes.where(uniform * bytes_per_sample < F.col("size")),
        2 * expected_count + 1000,
        "keys",
    )
    padding = (_MIN_INT64,) * (len(_SORT_COLUMNS) - depth)
    return sorted(
        ((*row[:depth], *padding), max(row["size"], bytes_per_sample)) for row in sample
    )


def _quantile_boundaries(
    sample: Sequence[tuple[Splitter, float]],
    splitters: Sequence[Splitter],
    range_size: float,
) -> list[Splitter]:
    """Split each existing range wherever cumulative sample weight would exceed ``range_size``."""
    boundaries = []
    for _, range_sample in groupby(
        sample, lambda item: bisect_right(splitters, item[0])
    ):
        running_size = 0.0
        for key, weight in range_sample:
            if running_size and running_size + weight > range_size:
                boundaries.append(key)
                running_size = 0.0
            running_size += weight
    return boundaries


def _assign_ranges(
    ranges: Sequence[_Range], num_shards: int, num_tasks: int
) -> list[tuple[int, ...]]:
    """Assign each range to a shard and a task by the cumulative byte offset of its midpoint."""
    total_size = sum(key_range.size for key_range in ranges)
    offset = 0
    assignments, next_slots = [], [0] * num_shards
    for key_range in ranges:
        twice_midpoint = 2 * offset + key_range.size
        shard, task = (
            twice_midpoint * parts // (2 * total_size)
            for parts in (num_shards, num_tasks)
        )
        assignments.append((key_range.number, shard, next_slots[shard], task))
        next_slots[shard] += key_range.rows
        offset += key_range.size
    return assignments
