"""Range partitioning that co-locates adjacent keys to enable partition pruning.

A row's ``key_range`` is its integer key shifted right by ``range_bits``, modulo ``range_count``.
If there is a date column, ``day_range`` is derived likewise from the epoch day and ``day_bits``.
These parameters are chosen per write and stored as partition columns too, so readers can recover
the layout from the paths alone. The modulus prevents outlier keys and dates from each creating
their own partition.
"""

import math
import re
from collections.abc import Iterable
from itertools import pairwise
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.runtime import collect_bounded
from ebbwatch.sources.folders import glob_paths

ROWS_PER_RANGE = 2_000_000
RANGE_COLUMNS = ("day_bits", "range_bits", "range_count", "day_range", "key_range")
RANGE_FIELDS = ", ".join(f"{name} int" for name in RANGE_COLUMNS)

_NUM_QUANTILES = 16
# A range spans at least 32 days, so ranges that share a partition are over 22 years apart.
_MIN_DAY_BITS, _DAY_RANGES = 5, 256
_LAYOUT_PATTERN = re.compile(r"day_bits=(\d+)/range_bits=(\d+)/range_count=(\d+)$")


class _PartitionLayout(NamedTuple):
    """Partitioning parameters for one load. ``day_bits=0`` disables date partitioning."""

    day_bits: int = 0
    range_bits: int = 0
    range_count: int = 1

    def key_range(self, key: str) -> Column:
        shifted_key = F.shiftright(F.col(key).cast("bigint"), self.range_bits)
        return F.pmod(shifted_key, F.lit(self.range_count)).cast("int")

    def day_range(self, date_col: str | None) -> Column:
        if not (date_col and self.day_bits):
            return F.lit(0)
        return F.pmod(
            F.shiftright(F.unix_date(date_col), self.day_bits), F.lit(_DAY_RANGES)
        )


def _estimate_span(quantiles: list[int]) -> float:
    return _NUM_QUANTILES * median(high - low for low, high in pairwise(quantiles))


def _choose_layout(df: DataFrame, key: str, date_col: str | None) -> _PartitionLayout:
    probabilities = [i / _NUM_QUANTILES for i in range(_NUM_QUANTILES + 1)]
    columns = F.col(key), F.unix_date(date_col) if date_col else F.lit(0)
    quantile_exprs = [
        F.percentile_approx(column, probabilities, 1000) for column in columns
    ]
    row_count, key_quantiles, day_quantiles = df.agg(
        F.count(key), *quantile_exprs
    ).first()
    if row_count <= ROWS_PER_RANGE:
        return _PartitionLayout()
    num_ranges = row_count / ROWS_PER_RANGE
    day_span = _estimate_span(day_quantiles)
    day_bits = math.ceil(math.log2(max(day_span / num_ranges, 1 << _MIN_DAY_BITS)))
    num_day_ranges = max(day_span / (1 << day_bits), 1)
    num_key_ranges = num_ranges / num_day_ranges
    range_bits = min(
        int(math.log2(max(_estimate_span(key_quantiles) / num_key_ranges, 1))), 63
    )
    # Key sequences often start at round numbers; a modulus coprime to 10 reduces collisions.
    min_count = 2 * math.ceil(num_key_ranges)
    range_count = next(
        n for n in range(min_count, min_count + 4) if math.gcd(n, 10) == 1
    )
    return _PartitionLayout(
        day_bits if num_day_ranges > 1 else 0, range_bits, range_count
    )


def with_key_range(
    materialized_df: DataFrame, key: str, date_col: str | None = None
) -> DataFrame:
    """Add ``RANGE_COLUMNS``, then rebalance and sort by range in preparation for writing.

    At typical key density, a range holds up to ``ROWS_PER_RANGE`` rows. A skewed range, such as
    one with a dominant customer, is written by multiple tasks. If ``date_col`` is given, rows are
    partitioned by date first, since a load usually spans many keys but few dates.
    """
    layout = _choose_layout(materialized_df, key, date_col)
    partition_exprs = (
        *map(F.lit, layout),
        layout.day_range(date_col),
        layout.key_range(key),
    )
    with_ranges_df = materialized_df.withColumns(
        dict(zip(RANGE_COLUMNS, partition_exprs, strict=True))
    )
    rebalanced_df = with_ranges_df.hint("rebalance", "day_range", "key_range")
    return rebalanced_df.sortWithinPartitions(*RANGE_COLUMNS, key)


def _discover_layouts(spark: SparkSession, folder: str) -> set[_PartitionLayout]:
    paths = glob_paths(spark, folder, "day_bits=*/range_bits=*/range_count=*")
    if not paths and glob_paths(spark, folder, "[a-z]*"):
        raise ValueError(
            f"{folder} is not partitioned by {RANGE_COLUMNS}; rebuild its table"
        )
    return {
        _PartitionLayout(*map(int, _LAYOUT_PATTERN.search(path).groups()))
        for path in paths
    }


def build_partition_filter(
    keys_df: DataFrame, key: str, folders: Iterable[str], date_col: str | None = None
) -> Column:
    """Build a partition filter for ``folders`` that keeps every row whose key is in ``keys_df``.

    If ``keys_df`` has no ``date_col`` column, no dates are pruned. At most one row per range is
    collected, regardless of the number of keys.
    """
    date_col = date_col if date_col in keys_df.columns else None
    layouts = {
        layout
        for folder in folders
        for layout in _discover_layouts(keys_df.sparkSession, folder)
    }
    ranges_by_layout = {
        layout: [] for layout in sorted(layouts) if layout.range_count > 1
    }

    def build_partition_key(layout: _PartitionLayout) -> Column:
        range_id = layout.day_range(date_col) * layout.range_count + layout.key_range(
            key
        )
        return F.array(*map(F.lit, layout), range_id)

    if ranges_by_layout:
        partitions_df = keys_df.select(
            F.explode(F.array(*map(build_partition_key, ranges_by_layout)))
        ).distinct()
        max_ranges = sum(layout.range_count for layout in ranges_by_layout) * (
            _DAY_RANGES if date_col else 1
        )
        for ((*layout, range_id),) in collect_bounded(
            partitions_df, max_ranges, "key ranges"
        ):
            ranges_by_layout[_PartitionLayout(*layout)].append(str(range_id))
    range_id_expr = "day_range * range_count + key_range" if date_col else "key_range"
    predicates = [
        f"day_bits = {day_bits} AND range_bits = {range_bits} AND range_count = {range_count} "
        f"AND {range_id_expr} IN ({', '.join(range_ids)})"
        for (day_bits, range_bits, range_count), range_ids in ranges_by_layout.items()
        if range_ids
    ]
    return F.expr(" OR ".join(["range_count = 1", *predicates]))
