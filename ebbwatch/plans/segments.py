"""Queries for monitoring the health of the contact segmentation model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import monitoring as job
from ebbwatch.jobs import segmentation
from ebbwatch.operators import contacts, segments, silhouette
from ebbwatch.operators.encoding import describe_encoding
from ebbwatch.operators.indicators import IndicatorSpace
from ebbwatch.operators.panel_silhouette import approx_silhouette
from ebbwatch.plans.inputs import RUN_TIME
from ebbwatch.runtime import new_scratch_folder
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.tables import read_table


def _features(
    spark: SparkSession, data_dir: str, table: str = "engagement_current"
) -> DataFrame:
    return contacts.engagement_features(read_table(spark, data_dir, table))


def _read_baseline_and_current(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"engagement_{side}")
        for side in ("baseline", "current")
    ]


def _run_monitoring_job(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> tuple[str, RunLog]:
    folder = new_scratch_folder(spark, "monitoring")
    log = RunLog(f"{folder}/metrics", f"monitor-{run_time:%Y-%m-%d}")
    job.run(*_read_baseline_and_current(spark, data_dir), run_time, folder, log)
    return folder, log


def monitoring_report_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the monitoring job and return its drift, silhouette and model health report."""
    folder, _ = _run_monitoring_job(spark, data_dir, run_time)
    return job.read_report(spark, folder)


def monitoring_metrics_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the monitoring job and return the rows it wrote to the metrics table."""
    _, log = _run_monitoring_job(spark, data_dir, run_time)
    return log.read(spark)


def segment_retrain_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Retrain the segment model on the latest historical batch and summarise label changes."""
    folder = new_scratch_folder(spark, "segmentation")
    model_name = segmentation.MODEL_NAME
    training_df = contacts.latest_batch(
        read_table(spark, data_dir, "engagement_history")
    )
    current_df = read_table(spark, data_dir, "engagement_current")
    log = RunLog.of_job(f"{folder}/metrics", "segment-retrain", run_time)
    segmentation.retrain(training_df, current_df, model_name, run_time, folder, log)
    return segmentation.summarise_relabelling(
        segmentation.read_labelled(spark, folder, model_name)
    )


def engagement_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and completeness of each tenant's monitoring inputs for pre-run checks."""
    return contacts.engagement_source_profile(
        *_read_baseline_and_current(spark, data_dir)
    )


def batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, model version and activity period of the latest scoring batch."""
    return contacts.batch_metadata(read_table(spark, data_dir, "engagement_current"))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored contact's segment, engagement ratios and buckets."""
    columns = ["contact_id", "tenant", "segment", *contacts.RATIOS, *contacts.BUCKETS]
    return _features(spark, data_dir).select(*columns)


def engagement_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode engaged contacts' buckets using the categories present in the batch."""
    current_df = read_table(spark, data_dir, "engagement_current")
    return describe_encoding(
        segmentation.encode(current_df, new_scratch_folder(spark, "encoding"))
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each segment in the latest batch."""
    return segments.count_by_segment(_features(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and channel usage, including expected segments that are empty."""
    return segments.build_segment_profile(
        segments.aggregate_segment_stats(_features(spark, data_dir))
    )


def segment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each segment matches its training profile, with its report description."""
    status_df = segments.add_segment_status(segment_profile(spark, data_dir))
    return segments.add_segment_description(status_df).select(
        "segment", "status", "description"
    )


def segment_health_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the segment rules per country to find where the model has degraded."""
    features_df = _features(spark, data_dir).dropna(subset=["country"])
    return segments.evaluate_segment_health(
        segments.aggregate_segment_stats(features_df, ["country"]), ["country"]
    )


def missing_segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected segments missing from each country, which campaigns cannot target."""
    features_df = _features(spark, data_dir).dropna(subset=["country"])
    return segments.find_missing_segments(features_df, ["country"])


def model_health_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model health for each historical batch to show when it first degraded."""
    group_cols = ["execution_date", "model_version"]
    stats_df = segments.aggregate_segment_stats(
        _features(spark, data_dir, "engagement_history"), group_cols
    )
    return segments.evaluate_model_health(
        segments.add_segment_status(
            segments.build_segment_profile(stats_df, group_cols)
        ),
        group_cols,
    )


def segment_indicator_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode engaged contacts as the ten scaled indicators used to train the model."""
    return IndicatorSpace(_features(spark, data_dir)).matrix()


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engaged contacts per training indicator; 0 means the indicator no longer occurs."""
    return IndicatorSpace(_features(spark, data_dir)).coverage()


def segment_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project engaged contacts onto two principal components for plotting segment separation."""
    return IndicatorSpace(_features(spark, data_dir)).principal_components()


def segment_kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means (k=4) on engaged contacts and return new clusters with existing segments."""
    return IndicatorSpace(_features(spark, data_dir)).kmeans()


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score, overall and per segment."""
    return silhouette.silhouette(_features(spark, data_dir))


def segment_misfit_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relabelling candidates: contacts closer to another segment than to their own."""
    return silhouette.find_misassigned_contacts(_features(spark, data_dir))


def silhouette_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each historical batch and model version."""
    history_df = _features(spark, data_dir, "engagement_history")
    return silhouette.compute_silhouette_by_group(
        history_df, ["execution_date", "model_version"]
    )


def approx_silhouette_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score on the ten unbucketed features."""
    engaged_df = contacts.filter_engaged(_features(spark, data_dir))
    return approx_silhouette(engaged_df, contacts.MONITORED_FEATURES)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise segment transitions between each contact's consecutive scoring dates."""
    history_df = read_table(spark, data_dir, "engagement_history")
    current_df = read_table(spark, data_dir, "engagement_current")
    return contacts.segment_migration(history_df.unionByName(current_df))
