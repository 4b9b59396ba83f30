"""Exact running totals over groups that are too large for one task.

A window partitioned by group alone sorts each group in a single task. Instead, values are bucketed
into ranges of similar size, each range is summed independently, and the totals of preceding ranges
are added as an offset. The range boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import finite_or_null

ROWS_PER_RANGE = 20_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 50


def _range_boundaries(df: DataFrame, order_col: str) -> list[float]:
    """Estimate split points for similarly sized ranges, at least one per shuffle partition."""
    num_rows = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(2 * num_partitions, min(num_rows // ROWS_PER_RANGE, MAX_RANGES))
    sample = df.sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1)), seed=0
    )
    probs = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    quantiles = sample.agg(
        F.percentile_approx(F.col(order_col).cast("double"), probs, 4 * num_ranges)
    )
    return sorted({0.0, *filter(math.isfinite, quantiles.first()[0] or ())})


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    **per_group: Column,
) -> DataFrame:
    """For each column in ``count_cols``, add ``<name>_through`` and ``<name>_total``.

    The first is the group's inclusive running total, ordered by ``order_col`` ascending; the second
    is the group total. ``df`` is scanned several times and must have one row per group and numeric
    ``order_col`` value. Neither ``group_cols`` nor ``order_col`` may contain null or NaN.

    ``per_group`` adds group-level columns without an extra scan. Its expressions may reference the
    totals, as well as ``least`` and ``greatest``, the group's finite min and max of ``order_col``.
    """
    splits = [-math.inf, *_range_boundaries(df, order_col), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="value_range"
    ).transform(df)
    bucketed = bucketed.withColumn("value_range", F.col("value_range").cast("int"))
    range_keys = ["value_range", *group_cols]

    group_window = Window.partitionBy(*group_cols)
    preceding = group_window.orderBy("value_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = bucketed.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.min(finite_or_null(F.col(order_col))).alias("least"),
        F.max(finite_or_null(F.col(order_col))).alias("greatest"),
    )
    offsets = range_sums.select(
        *range_keys,
        *(F.sum(name).over(preceding).alias(f"{name}_before") for name in count_cols),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
        F.min("least").over(group_window).alias("least"),
        F.max("greatest").over(group_window).alias("greatest"),
    ).fillna(
        0, [f"{name}_{suffix}" for name in count_cols for suffix in ("before", "total")]
    )
    offsets = offsets.withColumns(per_group).drop("least", "greatest")

    range_window = Window.partitionBy(*range_keys).orderBy(order_col)
    running = range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.withColumns(
        {f"{name}_through": F.sum(name).over(running) for name in count_cols}
    )
    cumulative_cols = {
        f"{name}_through": F.col(f"{name}_before") + F.col(f"{name}_through")
        for name in count_cols
    }
    # The rows are already partitioned by the join keys, so only the offsets are shuffled.
    joined = summed.join(offsets, range_keys).withColumns(cumulative_cols)
    return joined.drop("value_range", *(f"{name}_before" for name in count_cols))
