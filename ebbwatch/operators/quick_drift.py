"""Drift detection for many batches against one baseline, using bins derived from the baseline only.

Only per-bin counts are shuffled or stored, regardless of feature cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.bins import BINS_TYPE, bin_index, sturges_rule
from ebbwatch.functions.numeric import finite_or_null
from ebbwatch.operators.drift import (
    SIDES,
    kl_divergence,
    value_counts_per_batch,
    fill_empty_bins,
)
from ebbwatch.operators.long_form import feature_values, with_feature_names
from ebbwatch.runtime import materialize

HISTOGRAM_SCHEMA = (
    f"feature int, smallest double, largest double, bins {BINS_TYPE}, bin int, "
    "baseline_count bigint"
)


def _assign_bins(values: DataFrame, bin_specs: DataFrame) -> DataFrame:
    joined_df = values.join(F.broadcast(bin_specs), "feature", "left")
    return joined_df.withColumn("bin", bin_index(F.col("bins"), F.col("value")))


def baseline_histogram(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the range, Sturges bins and bin counts per feature index (at most 64 rows each)."""
    values = feature_values(baseline, features).dropna()
    min_value = F.min("value")
    max_value = F.max("value")
    bin_specs = materialize(
        values.groupBy("feature").agg(
            min_value.alias("smallest"),
            max_value.alias("largest"),
            sturges_rule(min_value, max_value, F.count("*")).alias("bins"),
        )
    )
    counts = (
        _assign_bins(values, bin_specs)
        .groupBy("feature", "bin")
        .agg(F.count("*").alias("baseline_count"))
        .join(F.broadcast(bin_specs), "feature")
    )
    dense_counts = fill_empty_bins(counts, [], ["baseline_count"]).drop("bins")
    return dense_counts.join(F.broadcast(bin_specs), "feature")


class FixedBins:
    """Compares each ``by`` group of incoming rows with a stored :func:`baseline_histogram`."""

    def __init__(
        self, histogram: DataFrame, features: Sequence[str], by: Sequence[str]
    ):
        self._features, self._by = features, list(by)
        self._layouts = histogram.where(F.col("bin") == 0).drop("bin", "baseline_count")
        self._baseline = with_feature_names(
            histogram.select("feature", "bin", "baseline_count"), features
        )

    def count(self, df: DataFrame, prior_counts: DataFrame | None = None) -> DataFrame:
        """Count values, and those outside the baseline range, per bin; add any ``prior_counts``."""
        keys = [*self._by, "feature", "bin"]
        value = F.col("value")
        is_out_of_range = ~value.between(F.col("smallest"), F.col("largest"))
        binned_df = _assign_bins(
            feature_values(df, self._features, self._by), self._layouts
        ).select(
            *keys,
            value.isNotNull().cast("long").alias("current_count"),
            is_out_of_range.eqNullSafe(True).cast("long").alias("out_of_range"),
        )
        sums = [F.sum(name).alias(name) for name in ("current_count", "out_of_range")]
        counts = with_feature_names(binned_df.groupBy(*keys).agg(*sums), self._features)
        return (
            counts
            if prior_counts is None
            else counts.unionByName(prior_counts).groupBy(*keys).agg(*sums)
        )

    def drift(self, counts: DataFrame) -> DataFrame:
        """Compute totals and KL divergence per group and feature; KL is null if a side is empty."""
        keys = [*self._by, "feature"]
        totals = counts.groupBy(*keys).agg(
            F.sum("current_count").alias("n_current"),
            F.sum("out_of_range").alias("out_of_range"),
        )
        histogram = (
            totals.where(F.col("n_current") > 0)
            .select(*keys)
            .join(F.broadcast(self._baseline), "feature")
            .join(counts, [*keys, "bin"], "left")
            .fillna(0, ["current_count"])
        )
        return totals.join(kl_divergence(histogram, self._by), keys, "left")


def _quantile_splits(
    baseline: DataFrame, features: Sequence[str], max_fraction: float
) -> list[list[float]]:
    """Return splits per feature; each bin holds one value or at most ``max_fraction`` of rows."""
    # Adjacent quantiles are 0.8 * max_fraction apart, each with error up to 0.1 * max_fraction.
    steps = math.ceil(1 / (0.8 * max_fraction))
    probabilities = [step / steps for step in range(steps + 1)]
    return [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *quantiles,
                *(math.nextafter(q, math.inf) for q in quantiles),
            }
        )
        for quantiles in baseline.approxQuantile(
            list(features), probabilities, 0.1 * max_fraction
        )
    ]


def approx_ks(
    baseline: DataFrame,
    batches: DataFrame,
    features: Sequence[str],
    date_col: str,
    max_error: float = 0.005,
) -> DataFrame:
    """Compute exact sample sizes and an approximate KS statistic per date and feature.

    The statistic is underestimated by at most ``max_error``. Bins are split at the baseline
    quantiles, and each quantile also gets its own bin so the bound holds when many values tie.
    """
    finite_cols = [finite_or_null(F.col(name)).alias(name) for name in features]
    baseline = baseline.select(*finite_cols)
    batches = batches.dropna(subset=date_col).select(date_col, *finite_cols)
    bin_col_to_feature = {f"{name}_cell": name for name in features}
    bucketizer = Bucketizer(
        splitsArray=_quantile_splits(baseline, features, max_error),
        inputCols=list(features),
        outputCols=list(bin_col_to_feature),
    )
    combined_df = bucketizer.transform(
        batches.unionByName(baseline, allowMissingColumns=True)
    )
    binned_df = combined_df.drop(*features).withColumnsRenamed(bin_col_to_feature)
    counts = value_counts_per_batch(
        binned_df.where(F.col(date_col).isNull()), binned_df, features, date_col
    )

    feature_window = Window.partitionBy(date_col, "feature")
    cumulative_window = feature_window.orderBy("value")
    count_cols = [f"n_{side}" for side in SIDES]
    cdfs = [
        F.try_divide(
            F.sum(name).over(cumulative_window), F.sum(name).over(feature_window)
        )
        for name in count_cols
    ]
    return (
        counts.withColumn("gap", F.abs(cdfs[0] - cdfs[1]))
        .groupBy(date_col, "feature")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("gap").alias("ks_statistic"),
        )
    )
