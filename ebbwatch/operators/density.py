"""Kernel density estimates for plotting a feature's baseline and current distributions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.drift import SIDES
from ebbwatch.runtime import ensure_min_partitions

# At this many bandwidths the kernel is below 1e-42 of its peak, which is negligible at double
# precision for any reported density.
KERNEL_RADIUS = 14
MIN_DENSITY = 1e-12

_CURVE_KEY = ["feature", "side"]


def _curve_parameters(values: DataFrame, num_points: int) -> DataFrame:
    """Compute each curve's grid and bandwidth (Scott's rule), with at most two rows per feature."""
    value, count = F.col("value"), F.col("count")
    sample_size = F.sum(count)
    value_range = F.max(value) - F.min(value)
    means = values.groupBy(*_CURVE_KEY).agg(
        (F.sum(count * value) / sample_size).alias("mean")
    )
    variance = F.try_divide(
        F.sum(count * F.pow(value - F.col("mean"), 2)), sample_size - 1
    )
    return (
        values.join(F.broadcast(means), _CURVE_KEY)
        .groupBy(*_CURVE_KEY)
        .agg(
            sample_size.alias("size"),
            (F.min(value) - value_range / 2).alias("start"),
            (value_range * 2 / (num_points - 1)).alias("step"),
            (F.sqrt(variance) * F.pow(sample_size, -0.2)).alias("bandwidth"),
        )
        .where(F.col("step") > 0)
    )


def density_curves(counts: DataFrame, num_points: int = 1000) -> DataFrame:
    """Compute Gaussian KDEs from ungrouped value counts, on a grid twice as wide as the data.

    Each distinct value contributes only to grid points within the kernel radius, and the bandwidth
    shrinks as the sample size grows. No curve is returned for a side whose values are constant.
    """
    count_cols = [F.col(f"n_{side}").alias(side) for side in SIDES]
    values = ensure_min_partitions(counts).unpivot(
        ["feature", "value"], count_cols, "side", "count"
    )
    values = values.where(F.col("count") > 0)
    params = _curve_parameters(values, num_points)

    value = F.col("value")
    bandwidth = F.col("bandwidth")
    step = F.col("step")
    centre = (value - F.col("start")) / step
    radius = bandwidth * KERNEL_RADIUS / step
    points_in_radius = F.sequence(
        F.greatest(F.floor(centre - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(centre + radius), F.lit(num_points - 1)).cast("int"),
    )
    x = F.col("start") + F.col("point_no") * step
    kernel_sums = (
        values.join(F.broadcast(params), _CURVE_KEY)
        .withColumn("point_no", F.explode(points_in_radius))
        .groupBy(*_CURVE_KEY, "point_no")
        .agg(
            F.sum(F.col("count") * F.exp(F.pow((x - value) / bandwidth, 2) / -2)).alias(
                "height"
            )
        )
    )

    grid = params.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    density = F.col("height") / (F.col("size") * bandwidth * math.sqrt(2 * math.pi))
    return grid.join(kernel_sums, [*_CURVE_KEY, "point_no"], "left").select(
        *_CURVE_KEY,
        "point_no",
        x.alias("x"),
        bandwidth,
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )
