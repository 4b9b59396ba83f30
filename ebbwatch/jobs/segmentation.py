"""Segmentation job: retrain the segment model after monitoring detects degradation."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.jobs import monitoring
from ebbwatch.operators import contacts, segments
from ebbwatch.operators.encoding import encode_categories
from ebbwatch.operators.indicators import pattern_text
from ebbwatch.operators.segment_model import SegmentModel, fit_segment_model
from ebbwatch.operators.tenants import TenantInputs
from ebbwatch.runtime import run_in_parallel, materialize
from ebbwatch.schemas import (
    BASELINE_CONTACTS_SCHEMA,
    SCORED_CONTACTS_SCHEMA,
    SCORED_FIELDS,
)
from ebbwatch.sources import models
from ebbwatch.sources.folders import (
    read_json_metadata,
    to_run_number,
    write_json_metadata,
)
from ebbwatch.sources.metrics import RunLog, create_metric_rows
from ebbwatch.sources.versioned import AppendTable

logger = logging.getLogger(__name__)

MODEL_NAME = "contact_segments"
ENCODED_BUCKETS = ("email_bucket", "learning_bucket", "event_bucket", "meeting_bucket")
LABELLED_CONTACTS_SCHEMA = (
    f"{SCORED_CONTACTS_SCHEMA}, segment string, old_label int, old_segment string, indicators string, "
    "batch string"
)


def retrain(
    training: TenantInputs,
    current: TenantInputs,
    model_name: str,
    run_time: datetime,
    folder: str,
    log: RunLog,
) -> int | None:
    """Fit a new model version on the scored ``training`` batch and monitor it on ``current``.

    The model is saved under ``<folder>/models``, then reloaded to label both batches. The training
    batch becomes the version's baseline; see :func:`read_labelled` and :func:`read_baseline`. The
    monitoring job then writes its report on the relabelled ``current`` batch to ``folder``.
    Returns the new version. If no training contact is engaged, writes nothing and returns None.
    """
    batches = {
        "training": _features(training, "training contacts"),
        "current": _features(current, "scored contacts"),
    }
    spark = batches["current"].sparkSession
    model_folder = f"{folder}/models"
    fitted_model = fit_segment_model(batches["training"])
    if fitted_model is None:
        logger.warning(
            "the segment model stays as it is, as no training contact is engaged"
        )
        return None
    version = save_segment_model(spark, fitted_model, model_folder, model_name)
    model = load_segment_model(spark, model_folder, model_name, version)

    training_df, current_df = (
        df.withColumn("batch", F.lit(name)) for name, df in batches.items()
    )
    labelled_df = model.relabel(training_df.union(current_df)).select(
        "*", pattern_text()
    )
    metrics = create_metric_rows(
        spark, "segment_model", _get_model_metrics(model, model_name, version)
    )
    run_in_parallel(
        spark,
        [
            lambda: _get_labelled_table(spark, folder, model_name).write(
                version, labelled_df
            ),
            lambda: _get_baseline_table(spark, folder, model_name).write(
                version, batches["training"]
            ),
            lambda: models.record_version_metrics(
                metrics, model_folder, model_name, version
            ),
            lambda: log.record("segment_model", metrics),
        ],
    )

    relabelled_df = read_labelled(spark, folder, model_name).where(
        F.col("batch") == "current"
    )
    baseline = read_baseline(spark, folder, model_name, version)
    monitoring.run(baseline, relabelled_df, run_time, folder, log)
    return version


def apply(
    current: TenantInputs,
    model_name: str,
    run_time: datetime,
    folder: str,
    log: RunLog,
    version: int | None = None,
) -> DataFrame:
    """Relabel and return a new batch using a model from :func:`retrain`, by default the latest.

    The batch is stored by run number in ``<folder>/batches`` and monitored against the baseline
    of the same model version.
    """
    features = _features(current, "scored contacts").withColumn(
        "batch", F.lit("current")
    )
    spark = features.sparkSession
    version = models.resolve_saved_version(
        spark, f"{folder}/models", model_name, version
    )
    baseline = read_baseline(spark, folder, model_name, version)
    model = load_segment_model(spark, f"{folder}/models", model_name, version)

    batch_table = AppendTable(
        spark, f"{folder}/batches/{model_name}", LABELLED_CONTACTS_SCHEMA
    )
    batch_table.write(
        to_run_number(run_time), model.relabel(features).select("*", pattern_text())
    )
    labelled_df = batch_table.read_loads([to_run_number(run_time)]).drop("load")
    monitoring.run(baseline, labelled_df, run_time, folder, log)
    return labelled_df


def save_segment_model(
    spark: SparkSession, model: SegmentModel, folder: str, name: str
) -> int:
    """Save the model as the next version of ``name`` and return that version."""

    def write(path: str) -> None:
        write_json_metadata(spark, f"{path}/model.json", asdict(model))

    return models.save_version(spark, folder, name, write)


def load_segment_model(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> SegmentModel:
    """Load a version of the named model, by default the latest."""
    path = models.get_version_path(spark, folder, name, version)
    return SegmentModel(**read_json_metadata(spark, f"{path}/model.json"))


def read_labelled(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    """Read both batches from the latest retraining, with each row's old and new label."""
    return _get_labelled_table(spark, folder, model_name).read_latest()


def read_baseline(
    spark: SparkSession, folder: str, model_name: str, version: int
) -> DataFrame:
    """Read a model version's training data, the monitoring baseline for the batches it labels."""
    baseline_table = _get_baseline_table(spark, folder, model_name)
    if version not in baseline_table.loads():
        raise FileNotFoundError(
            f"{folder} holds no baseline for version {version}; retrain"
        )
    return baseline_table.read_loads([version]).drop("load")


def summarise_relabelling(labelled_df: DataFrame) -> DataFrame:
    """Count engaged contacts per batch and segment transition, with the new segment's status."""
    group_cols = ["batch", "indicators", "old_segment"]
    engaged_df = contacts.filter_engaged(contacts.with_ratios(labelled_df))
    stats = materialize(segments.aggregate_segment_stats(engaged_df, group_cols))
    profile = segments.build_segment_profile(
        segments.merge_segment_stats(stats, ["batch"]), ["batch"]
    )
    statuses = segments.add_segment_status(profile).select("batch", "segment", "status")
    return stats.join(statuses, ["batch", "segment"]).select(
        *group_cols, F.col("segment_size").alias("row_count"), "segment", "status"
    )


def encode(current: TenantInputs, folder: str) -> DataFrame:
    """One-hot encode engaged contacts for training, then write and return ``<folder>/encoded``.

    Each bucket column becomes one 0/1 column per category present in this batch.
    """
    engaged_df = contacts.filter_engaged(_features(current, "scored contacts"))
    buckets = engaged_df.select("contact_id", "segment", *ENCODED_BUCKETS)
    encode_categories(buckets, ENCODED_BUCKETS).write.parquet(
        f"{folder}/encoded", mode="overwrite"
    )
    return engaged_df.sparkSession.read.parquet(f"{folder}/encoded")


def _features(inputs: TenantInputs, input_name: str) -> DataFrame:
    scored_df = monitoring.union_tenant_contacts(
        inputs, f"contact_id bigint, {SCORED_FIELDS}", input_name
    )
    return contacts.engagement_features(scored_df)


def _get_model_metrics(
    model: SegmentModel, name: str, version: int
) -> dict[str, float | str]:
    return {
        "name": name,
        "version": version,
        "clusters": len(model.labels),
        "training_rows": model.training_rows,
        "kept_rows": model.kept_rows,
        "squared_distance": model.squared_distance,
    }


def _get_labelled_table(
    spark: SparkSession, folder: str, model_name: str
) -> AppendTable:
    return AppendTable(
        spark, f"{folder}/labelled/{model_name}", LABELLED_CONTACTS_SCHEMA, ["batch"]
    )


def _get_baseline_table(
    spark: SparkSession, folder: str, model_name: str
) -> AppendTable:
    return AppendTable(
        spark, f"{folder}/baseline/{model_name}", BASELINE_CONTACTS_SCHEMA
    )
