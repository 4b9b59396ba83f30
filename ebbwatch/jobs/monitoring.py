"""Monitoring job: check the segment model for feature drift and degraded segment quality."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators import contacts, drift, run_checks, segments, silhouette
from ebbwatch.operators.columns import add_run_metadata
from ebbwatch.operators.density import density_curves
from ebbwatch.operators.indicators import with_pattern
from ebbwatch.operators.tenants import TenantInputs, validate_and_union_inputs
from ebbwatch.runtime import collect_bounded, run_in_parallel, materialize
from ebbwatch.schemas import BASELINE_FIELDS, SCORED_FIELDS
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.metrics import (
    RunLog,
    RunTable,
    to_metric_rows,
    create_metric_rows,
)

logger = logging.getLogger(__name__)

# The segment model's silhouette score at training time, logged for comparison.
TRAINING_SILHOUETTE = 0.84
# Label for the drift metric in the report.
DRIFT_TEST = "KL(P||Q)"

# Maps each row kind in the run log to the warning logged when its data is missing.
WARNINGS = {
    "baseline": "training contacts of %s: no rows",
    "current": "scored contacts of %s: no rows",
    "indicator": "the training indicator %s is absent from the batch",
    "segment": "the segment %s did not form",
    "silhouette": "no silhouette, as the batch has too few engaged %s",
}

REPORT_SCHEMA = (
    "report_period string, silhouette double, cluster_digital string, cluster_non_digital string, "
    "cluster_selectively_engaged string, cluster_pro_knowledge string, cluster_not_engaged string, "
    "drift_test string, kl_remote_calls double, kl_face_to_face_app double, kl_email_sent double, "
    "kl_webinar_invited double, kl_module_started double, kl_meeting_invited double, "
    "kl_email_engagement double, kl_learning_engagement double, kl_event_engagement double, "
    "kl_meeting_engagement double, model_version string, execution_date timestamp_ntz, "
    "model_performance string"
)


def run(
    baseline: TenantInputs,
    current: TenantInputs,
    run_time: datetime,
    folder: str,
    log: RunLog,
    with_curves: bool = False,
    tenants: Collection[str] | None = None,
) -> None:
    """Compare the latest scored batch with the training data.

    ``log`` records drift per feature, status per segment, and the model's silhouette score and
    health. A one-row CSV summary overwrites ``monitoring_report`` in ``folder``. The run is then
    added to the run log (see :func:`read_run_log`), which flags an input as missing if any of the
    ``tenants`` has no rows in it. ``tenants`` defaults to those in the training data.
    ``with_curves`` also writes ``density_curves`` for plotting each feature's baseline and current
    distributions.
    """
    input_tenants = [
        set(inputs) if isinstance(inputs, Mapping) else set()
        for inputs in (baseline, current)
    ]
    baseline = union_tenant_contacts(baseline, BASELINE_FIELDS, "training contacts")
    current = union_tenant_contacts(current, SCORED_FIELDS, "scored contacts")
    spark = current.sparkSession
    features = contacts.engagement_features(current)

    def measure_drift() -> DataFrame:
        counts = drift.value_counts(baseline, features, contacts.MONITORED_FEATURES)
        if with_curves:
            write_csv(density_curves(counts), f"{folder}/density_curves")
        return materialize(compute_drift_metrics(counts))

    def evaluate_segments() -> list[DataFrame]:
        group_cols = ["execution_date", "model_version", "pattern"]
        stats = materialize(
            segments.aggregate_segment_stats(with_pattern(features), group_cols)
        )
        result_dfs = compute_segment_metrics(stats), run_checks.model_coverage(stats)
        return run_in_parallel(spark, [partial(materialize, df) for df in result_dfs])

    def measure_input_coverage() -> DataFrame:
        expected = set(tenants or ())
        baseline_coverage = materialize(
            run_checks.tenant_coverage(
                baseline, "baseline", expected | input_tenants[0]
            )
        )
        if tenants is None:
            tenant_rows = collect_bounded(
                baseline_coverage, run_checks.MAX_SUBJECTS, "tenants"
            )
            expected = {row.subject for row in tenant_rows}
        current_coverage = run_checks.tenant_coverage(
            current, "current", expected | input_tenants[1], "execution_date"
        )
        return materialize(baseline_coverage.union(current_coverage))

    drift_metrics, (segment_metrics, model_coverage), input_coverage = run_in_parallel(
        spark, [measure_drift, evaluate_segments, measure_input_coverage]
    )
    metrics = drift_metrics.unionByName(segment_metrics)
    metrics_to_log = metrics.where(F.col("metric") != "model_version")
    run_in_parallel(
        spark,
        [
            lambda: log.record("monitoring", metrics_to_log),
            lambda: write_csv(
                build_monitoring_report(metrics, run_time),
                f"{folder}/monitoring_report",
            ),
        ],
    )
    table = _get_run_table(spark, log)
    table.record(
        run_time, input_coverage.unionByName(model_coverage, allowMissingColumns=True)
    )
    for row in run_checks.shortfalls(table.read_recent(run_time)):
        logger.warning(WARNINGS[row.kind], row.subject)


def read_run_log(spark: SparkSession, log: RunLog) -> DataFrame:
    """Read input, indicator and segment coverage for all runs that share the table of ``log``.

    A row's ``kind`` is one of the keys of ``WARNINGS``.
    """
    return _get_run_table(spark, log).read()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by :func:`run`."""
    return read_csv(spark, f"{folder}/monitoring_report", REPORT_SCHEMA, multiline=True)


def build_monitoring_report(metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Pivot the drift and segment metrics into a single-row report."""

    def get_metric(subject: str, metric: str, value_type: str = "text") -> Column:
        is_match = (F.col("subject") == subject) & (F.col("metric") == metric)
        return F.max(F.when(is_match, F.col(f"value_{value_type}")))

    pivoted_df = metrics.agg(
        get_metric("model", "report_period").alias("report_period"),
        get_metric("model", "model_version").alias("model_version"),
        get_metric("model", "silhouette", "number").alias("silhouette"),
        F.initcap(get_metric("model", "performance")).alias("model_performance"),
        *(
            get_metric(segment, "description").alias(f"cluster_{segment.lower()}")
            for segment in segments.EXPECTED_SEGMENTS
        ),
        *(
            get_metric(feature, "kl", "number").alias(f"kl_{feature}")
            for feature in contacts.MONITORED_FEATURES
        ),
    )
    report = add_run_metadata(pivoted_df, run_time, {"drift_test": F.lit(DRIFT_TEST)})
    return report.to(StructType.fromDDL(REPORT_SCHEMA))


def compute_drift_metrics(counts: DataFrame) -> DataFrame:
    """Convert value counts to metric rows: KL divergence, p-value and drift status per feature."""
    return to_metric_rows(
        drift.drift_report(counts), F.col("feature"), ["kl", "p_value", "drift"]
    )


def union_tenant_contacts(
    inputs: TenantInputs, fields: str, input_name: str
) -> DataFrame:
    """Validate that each tenant's contacts have the required ``fields``, then union them."""
    return validate_and_union_inputs(
        inputs, f"country string, {fields}", input_name, {"country"}
    )


def _get_run_table(spark: SparkSession, log: RunLog) -> RunTable:
    return log.table(spark, "monitoring_runs", run_checks.COVERAGE_FIGURES)


def compute_segment_metrics(stats: DataFrame) -> DataFrame:
    """Compute segment status and model-level metric rows from materialized segment statistics."""
    profile = segments.build_segment_profile(segments.merge_segment_stats(stats))
    statuses = segments.add_segment_description(segments.add_segment_status(profile))
    health = segments.evaluate_model_health(statuses).select(
        F.upper("model_performance").alias("performance")
    )
    patterns = (
        contacts.filter_engaged(stats)
        .groupBy("segment", "pattern")
        .agg(F.sum("segment_size").alias("points"))
    )
    silhouette_df = silhouette.score_patterns(patterns).agg(
        silhouette.mean_silhouette().alias("silhouette")
    )
    subject = F.lit("model")
    metric_dfs = [
        to_metric_rows(statuses, F.col("segment"), ["description", "status"]),
        to_metric_rows(
            contacts.batch_metadata(stats), subject, ["report_period", "model_version"]
        ),
        to_metric_rows(silhouette_df, subject, ["silhouette"]),
        to_metric_rows(health, subject, ["performance"]),
        create_metric_rows(
            stats.sparkSession, "model", {"training_silhouette": TRAINING_SILHOUETTE}
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)
