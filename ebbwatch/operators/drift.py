"""Detect feature drift between a model's training data and current data.

Both datasets are scanned once to build a *value counts* table: one row per ``feature`` and distinct
``value``, with ``n_baseline`` and ``n_current``. All metrics are computed exactly from that table.
``by`` lists extra grouping columns, such as country; each group is compared separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.bins import bin_edge, bin_index, sturges_rule
from ebbwatch.functions.kolmogorov import are_small_samples, ks_p_value
from ebbwatch.functions.numeric import round_even, total
from ebbwatch.operators.cumulative import running_totals
from ebbwatch.operators.long_form import (
    feature_values,
    group_by_value,
    with_feature_names,
    append_null_row,
)
from ebbwatch.runtime import broadcast_if_small, materialize, materialize_table

SIDES = ("baseline", "current")
SIZES = tuple(f"n_{side}" for side in SIDES)
SIGNIFICANCE = 0.05

# Empty bins are smoothed to EMPTY_BIN_SHARE. If the sample's smallest nonzero share is at or below
# that value, they get that smallest share divided by EMPTY_BIN_DIVISOR instead.
EMPTY_BIN_SHARE = 0.0001
EMPTY_BIN_DIVISOR = 1_000_000


def _tag_side(values: DataFrame, side: str, count: Column | None = None) -> DataFrame:
    """Add counts attributing rows to ``side``. Nulls count as 0, so their group is retained."""
    row_count = F.col("value").isNotNull().cast("long") if count is None else count
    zero_counts = {f"n_{name}": F.lit(0) for name in SIDES}
    return values.withColumns({**zero_counts, f"n_{side}": row_count})


def _sum_value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    sums = [F.sum(f"n_{side}").alias(f"n_{side}") for side in SIDES]
    return materialize_table(with_feature_names(group_by_value(df, sums, by), features))


def value_counts(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return materialized value counts for both datasets, excluding rows with a null in ``by``."""
    if by:
        baseline = baseline.dropna(subset=list(by))
        current = current.dropna(subset=list(by))
    else:
        baseline = append_null_row(baseline.select(*features))
    combined_df = _tag_side(
        feature_values(baseline, features, by), "baseline"
    ).unionByName(_tag_side(feature_values(current, features, by), "current"))
    return _sum_value_counts(combined_df, features, by)


def value_counts_per_batch(
    baseline: DataFrame, batches: DataFrame, features: Sequence[str], date_col: str
) -> DataFrame:
    """Return value counts grouped by ``date_col``, pairing each batch with the full baseline.

    The baseline is aggregated to counts before it is replicated for each batch.
    """
    dated_df = batches.dropna(subset=[date_col])
    baseline_counts = (
        group_by_value(
            feature_values(baseline, features), [F.count("value").alias("n")]
        )
        .withColumn(
            "days",
            dated_df.select(date_col).distinct().agg(F.collect_list(date_col)).scalar(),
        )
        .withColumn(date_col, F.explode("days"))
    )
    tagged_baseline = _tag_side(baseline_counts, "baseline", F.col("n")).drop(
        "n", "days"
    )
    tagged_current = _tag_side(
        feature_values(dated_df, features, [date_col]), "current"
    )
    return _sum_value_counts(
        tagged_current.unionByName(tagged_baseline), features, [date_col]
    )


def sturges_bins(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``bins`` over the pooled range of each feature that has values in both samples."""
    sizes = [F.sum(f"n_{side}") for side in SIDES]
    bins = sturges_rule(F.min("value"), F.max("value"), sizes[0] + sizes[1])
    return (
        counts.groupBy(*by, "feature")
        .agg(bins.alias("bins"), F.least(*sizes).alias("smaller_side"))
        .where(F.col("smaller_side") > 0)
        .drop("smaller_side")
    )


def fill_empty_bins(
    binned_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for missing bins to a table with one row per feature and ``bin``.

    Sturges' rule yields at most 64 bins per feature, so they can be collected into a small map.
    """
    counts_by_bin = F.map_from_entries(
        F.collect_list(F.struct("bin", F.struct(*count_cols)))
    )
    bin_counts = F.try_element_at("filled", "bin")
    return (
        binned_df.groupBy(*by, "feature")
        .agg(F.first("bins").alias("bins"), counts_by_bin.alias("filled"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins.count") - 1)))
        .withColumns(
            {name: F.coalesce(bin_counts[name], F.lit(0)) for name in count_cols}
        )
        .drop("filled")
    )


def paired_histogram(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the edges and the baseline and current counts of every bin, including empty bins."""
    keys = [*by, "feature"]
    bins = F.col("bins")
    bin_idx = F.col("bin")
    bin_specs = sturges_bins(counts, by)
    # Ungrouped data has one bin spec per feature; grouped data needs a size check to broadcast.
    bin_specs = (
        broadcast_if_small(materialize(bin_specs)) if by else F.broadcast(bin_specs)
    )
    joined_df = counts.dropna(subset=["value"]).join(bin_specs, keys)
    binned_df = joined_df.groupBy(
        *keys, bins, bin_index(bins, F.col("value")).alias("bin")
    ).agg(*(F.sum(f"n_{side}").alias(f"{side}_count") for side in SIDES))
    count_cols = [f"{side}_count" for side in SIDES]
    return fill_empty_bins(binned_df, by, count_cols).select(
        *keys,
        bin_idx,
        bin_edge(bins, bin_idx).alias("lower_edge"),
        bin_edge(bins, bin_idx + 1).alias("upper_edge"),
        *count_cols,
    )


def smooth_shares(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each sample's share per bin, smoothing empty bins to keep the KL divergence finite."""
    feature_window = Window.partitionBy(*by, "feature")

    def compute_share(count: Column) -> Column:
        sample_size = F.sum(count).over(feature_window)
        min_share = F.try_divide(
            F.min(F.when(count > 0, count)).over(feature_window), sample_size
        )
        return (
            F.when(count > 0, F.try_divide(count, sample_size))
            .when(min_share > EMPTY_BIN_SHARE, EMPTY_BIN_SHARE)
            .otherwise(min_share / EMPTY_BIN_DIVISOR)
        )

    return histogram.withColumns(
        {f"{side}_share": compute_share(F.col(f"{side}_count")) for side in SIDES}
    )


def kl_divergence(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute KL(baseline || current) to 4 decimal places from normalized, smoothed shares."""
    p = F.col("baseline_share")
    q = F.col("current_share")
    divergence = F.sum(p * F.log(p / q)) / F.sum(p) + F.log(F.sum(q) / F.sum(p))
    return (
        smooth_shares(histogram, by)
        .groupBy(*by, "feature")
        .agg(round_even(F.abs(divergence), 4).alias("kl"))
    )


def _bin_summary(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return both samples' counts and the maximum empirical CDF ``gap`` per non-empty bin.

    The small result is materialized for reuse by the KL divergence and the KS test. A feature with
    an empty sample has a single row with null ``bins``.
    """
    keys = [*by, "feature"]
    totals = [F.col(f"{size}_total") for size in SIZES]
    bins = sturges_rule(F.col("least"), F.col("greatest"), totals[0] + totals[1])
    filled_df = counts.fillna(float("-inf"), ["value"])
    cumulative_df = running_totals(
        filled_df, keys, "value", SIZES, bins=F.when(F.least(*totals) > 0, bins)
    )
    ecdfs = [F.try_divide(f"{size}_through", f"{size}_total") for size in SIZES]
    bin_idx = bin_index(F.col("bins"), F.col("value")).alias("bin")
    return materialize(
        cumulative_df.groupBy(*keys, "bins", bin_idx).agg(
            *(total(size).alias(size) for size in SIZES),
            F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("gap"),
        )
    )


def _ks_tests(summary: DataFrame, by: Sequence[str], method: str) -> DataFrame:
    sizes = [F.col(size) for size in SIZES]
    ks_stats = summary.groupBy(*by, "feature").agg(
        *(total(size).alias(size) for size in SIZES), F.max("gap").alias("ks_statistic")
    )
    # Only exact p-values need a Python worker.
    if method == "auto" and ks_stats.where(are_small_samples(*sizes)).isEmpty():
        method = "asymp"
    p_value = ks_p_value(F.col("ks_statistic"), *sizes, method)
    return ks_stats.withColumn("p_value", round_even(p_value, 4))


def ks_two_sample(
    counts: DataFrame, by: Sequence[str] = (), method: str = "auto"
) -> DataFrame:
    """Return sample sizes, the Kolmogorov-Smirnov statistic and its p-value to 4 decimal places.

    The last two are null if either sample is empty. For ``method``, see :func:`ks_p_value`.
    """
    return _ks_tests(_bin_summary(counts, by), by, method)


def drift_report(
    counts: DataFrame,
    by: Sequence[str] = (),
    method: str = "auto",
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Report KL, KS results and drift status per feature. Status uses only the rounded p-value."""
    keys, p_value = [*by, "feature"], F.col("p_value")
    drift_status = F.when(p_value < alpha, "DETECTED").when(
        p_value >= alpha, "NOT_DETECTED"
    )
    summary = _bin_summary(counts, by)
    rename_map = {f"n_{side}": f"{side}_count" for side in SIDES}
    histogram = fill_empty_bins(summary, by, SIZES).withColumnsRenamed(rename_map)
    return (
        _ks_tests(summary, by, method)
        .join(kl_divergence(histogram, by), keys, "left")
        .select(*keys, "n_baseline", "n_current", "kl", "ks_statistic", p_value)
        .withColumn("drift", drift_status)
    )
