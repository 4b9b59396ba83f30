"""Queries that measure drift between current data and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import density, drift, payments
from ebbwatch.operators.contacts import MONITORED_FEATURES, with_ratios
from ebbwatch.operators.quick_drift import approx_ks
from ebbwatch.schemas import CARD_FEATURES
from ebbwatch.sources.tables import read_table


def _count_engagement_values(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    baseline = read_table(spark, data_dir, "engagement_baseline")
    current = with_ratios(read_table(spark, data_dir, "engagement_current"))
    return drift.value_counts(baseline, current, MONITORED_FEATURES, by)


def _read_card_baseline_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed = payments.deduplicate_payments(
        read_table(spark, data_dir, "card_feed"), CARD_FEATURES
    )
    return read_table(spark, data_dir, "card_transactions"), feed


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared-bin histograms per monitored feature, with the proportions used for drift."""
    return drift.smooth_shares(
        drift.paired_histogram(_count_engagement_values(spark, data_dir))
    )


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each monitored feature."""
    return drift.ks_two_sample(_count_engagement_values(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KL divergence, p-value and drift status for each monitored feature."""
    report = drift.drift_report(_count_engagement_values(spark, data_dir))
    return report.select("feature", "kl", "p_value", "drift")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density plot points for each monitored feature in the baseline and current data."""
    return density.density_curves(_count_engagement_values(spark, data_dir))


def drift_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-country drift, which the pooled report can mask."""
    group_cols = ["country"]
    return drift.drift_report(
        _count_engagement_values(spark, data_dir, group_cols),
        group_cols,
        method="asymp",
    )


def drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical scoring batch with the training data to show when drift began."""
    baseline = read_table(spark, data_dir, "engagement_baseline")
    history = with_ratios(read_table(spark, data_dir, "engagement_history"))
    counts = drift.value_counts_per_batch(
        baseline, history, MONITORED_FEATURES, "execution_date"
    )
    return drift.drift_report(counts, ["execution_date"], method="asymp")


def card_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between new card payments and the fraud model's training data."""
    return drift.drift_report(
        drift.value_counts(
            *_read_card_baseline_and_feed(spark, data_dir), CARD_FEATURES
        )
    )


def approx_card_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily KS statistics per card feature as a cheap check for drift from training data."""
    return approx_ks(
        *_read_card_baseline_and_feed(spark, data_dir), CARD_FEATURES, "payment_date"
    )
