"""Unpivot feature columns to long format so that a single aggregation covers all features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import finite_or_null


def feature_values(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``feature`` index, with a finite or null ``value``."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    long_df = df.select(*by, F.posexplode(values).alias("feature", "value"))
    return long_df.withColumn("value", finite_or_null(F.col("value")))


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace feature indices with names. Indices are cheaper to group by, so do this last."""
    return df.withColumn("feature", F.lit(list(features))[F.col("feature")])


def group_by_value(
    values: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per feature and distinct value."""
    # Spark's first-level aggregation hash map uses only a double's low bits, which are the same for
    # all whole numbers. Adding a redundant hash to the grouping key avoids these collisions.
    keys = [*by, "feature", "value", F.hash("value").alias("mixed_bits")]
    return values.groupBy(*keys).agg(*aggregates).drop("mixed_bits")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that even empty input yields a result row for every feature."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)
