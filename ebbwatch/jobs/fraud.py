"""Fraud job: prepare labelled card payments, train and compare forests, and score new payments."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.columns import SchemaError
from ebbwatch.operators.evaluation import classification_report
from ebbwatch.operators.forest import (
    DEFAULT_SETTINGS,
    ForestSettings,
    forest_predict,
    model_features,
    require_features,
)
from ebbwatch.operators.payments import (
    DEFAULT_COLUMNS,
    PaymentColumns,
    deduplicate_payments,
    feature_table,
    is_usable,
)
from ebbwatch.operators.profiling import dataset_shape
from ebbwatch.operators.splitting import TEST_SHARE
from ebbwatch.operators.validation import (
    IS_HELD_OUT,
    Holdout,
    compare_models,
    split_metrics,
)
from ebbwatch.runtime import run_in_parallel, materialize, materialize_table
from ebbwatch.sources.csv_files import read_csv_by_name, write_csv
from ebbwatch.sources.metrics import RunLog, to_metric_rows, create_metric_rows
from ebbwatch.sources.models import (
    load_model,
    record_version_metrics,
    save_model,
    resolve_saved_version,
    list_saved_versions,
    read_version_history,
    get_serving_version,
)

logger = logging.getLogger(__name__)

MODEL_NAME = "card_fraud"
TRAINED_UNTIL = "trained_until"


class _TrainingRun(NamedTuple):
    """Input folder, quarantine location, run log and extra metadata for one training run."""

    prepared_folder: str
    folder: str
    log: RunLog
    notes: Mapping[str, float | str]


def run(
    spark: SparkSession,
    payments: DataFrame | str,
    folder: str,
    model_name: str,
    log: RunLog,
    test_share: float = TEST_SHARE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Run :func:`prepare` and then :func:`train`, both writing to ``folder``."""
    prepare(spark, payments, folder, log, columns)
    return train(spark, folder, folder, model_name, log, test_share, settings, columns)


def prepare(
    spark: SparkSession,
    payments: DataFrame | str,
    folder: str,
    log: RunLog,
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> None:
    """Step 1: log the dataset shape and write ``processed_data`` without the time column.

    ``payments`` is a DataFrame or a path to CSV with a header. A surrogate key is generated if the
    key column is missing. No rows are dropped.
    """
    if isinstance(payments, str):
        payments = read_payments(spark, payments, columns)
    _require_time_and_label(payments, columns)
    if columns.key not in payments.columns:
        payments = payments.select(
            F.monotonically_increasing_id().alias(columns.key), "*"
        )
    shape = dataset_shape(payments, not_features=[columns.key, columns.label])
    run_in_parallel(
        spark,
        [
            lambda: write_csv(
                feature_table(payments, columns), f"{folder}/processed_data"
            ),
            lambda: log.record(
                "fraud_prepare", to_metric_rows(shape, F.lit("data"), shape.columns)
            ),
        ],
    )


def train(
    spark: SparkSession,
    prepared_folder: str,
    folder: str,
    model_name: str,
    log: RunLog,
    test_share: float = TEST_SHARE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    columns: PaymentColumns = DEFAULT_COLUMNS,
    metadata: Mapping[str, float | str] | None = None,
) -> DataFrame:
    """Step 2: fit the forest, save it under ``<folder>/models`` and return its holdout report.

    Payments missing a label or a finite feature value are quarantined in ``<folder>/unusable``.
    ``log`` records their count, the parameters and any ``metadata``, the fitted row count, and
    evaluation metrics for the full training and holdout splits. The same metrics are stored with
    the model version.
    """
    runs = [_TrainingRun(prepared_folder, folder, log, metadata or {})]
    [(_, report)] = _train_many(
        spark, runs, folder, model_name, test_share, settings, columns
    )
    return report


def retrain(
    payments: DataFrame,
    until: float,
    folder: str,
    model_name: str,
    log: RunLog,
    test_share: float = TEST_SHARE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> int:
    """Run the full job on usable payments before ``until`` and return the new model version.

    The cutoff is recorded as the version's ``trained_until``, so :func:`compare` can evaluate on
    later payments. Payments without a time are excluded from both training and comparison.
    """
    run_specs = [(until, log)]
    return retrain_many(
        payments, run_specs, folder, model_name, test_share, settings, columns
    )[0]


def retrain_many(
    payments: DataFrame,
    run_specs: Sequence[tuple[float, RunLog]],
    folder: str,
    model_name: str,
    test_share: float = TEST_SHARE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> list[int]:
    """Like :func:`retrain`, but train one forest per ``(until, log)`` pair in parallel.

    Versions are saved in input order. The last run stages its data in ``folder``, and each earlier
    run in ``<folder>/history-<number>``.
    """
    spark, runs = payments.sparkSession, []
    _require_time_and_label(payments, columns)
    for number, (until, log) in enumerate(run_specs, 1):
        run_folder = (
            folder if number == len(run_specs) else f"{folder}/history-{number}"
        )
        history_df = payments.where(
            is_usable(payments, columns) & (F.col(columns.time) < until)
        )
        prepare(spark, history_df, run_folder, log, columns)
        runs.append(_TrainingRun(run_folder, run_folder, log, {TRAINED_UNTIL: until}))
    results = _train_many(
        spark, runs, folder, model_name, test_share, settings, columns
    )
    return [version for version, _ in results]


def compare(
    payments: DataFrame,
    model_folder: str,
    model_name: str,
    versions: Sequence[int] = (),
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Evaluate model versions (default: the last two) on :func:`filter_unseen_payments` output.

    ``input_rows`` is the input row count of each version's training run.
    """
    spark = payments.sparkSession
    versions = (
        list(versions)
        or list_saved_versions(spark, model_folder, model_name)[-2:]
        or [1]
    )
    unseen_df = filter_unseen_payments(
        payments, model_folder, model_name, versions, columns
    )
    models = {
        version: load_model(spark, model_folder, model_name, version)
        for version in versions
    }
    metrics = compare_models(models, unseen_df, columns.label)
    input_counts = _read_version_metric(spark, model_folder, model_name, "input_rows")
    return metrics.join(input_counts, "version", "left").select(
        "version", F.col("input_rows").cast("bigint"), *metrics.drop("version").columns
    )


def filter_unseen_payments(
    payments: DataFrame,
    model_folder: str,
    model_name: str,
    versions: Sequence[int],
    columns: PaymentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return usable payments at or after the latest ``trained_until`` among ``versions``.

    For versions not created by :func:`retrain`, the caller must exclude their training data.
    """
    _require_time_and_label(payments, columns)
    usable_df = payments.where(is_usable(payments, columns))
    cutoffs = _read_version_metric(
        payments.sparkSession, model_folder, model_name, TRAINED_UNTIL
    )
    [cutoff] = (
        cutoffs.where(F.col("version").isin(*versions))
        .agg(F.max(TRAINED_UNTIL))
        .first()
    )
    if cutoff is None:
        return usable_df
    time_col = F.col(columns.time)
    start_time = int(cutoff) if cutoff.is_integer() else cutoff
    return usable_df.where((time_col >= start_time) & ~F.isnan(time_col))


def score(
    feed: DataFrame,
    model_folder: str,
    model_name: str,
    folder: str,
    version: int | None = None,
) -> DataFrame:
    """Deduplicate a payment feed, score it with a saved model and write ``<folder>/scores``.

    Defaults to the serving version: the most recently released, or the latest if none is released.
    """
    spark = feed.sparkSession
    path = f"{folder}/scores"
    if version is None:
        version = get_serving_version(spark, model_folder, model_name)
    model = load_model(spark, model_folder, model_name, version)
    require_features(model, feed)
    status = F.when(F.col("fraud_probability").isNull(), "incomplete").otherwise(
        "scored"
    )
    scores = forest_predict(
        model, deduplicate_payments(feed, model_features(model))
    ).select("txn_id", status.alias("status"), "fraud_probability", "prediction")
    scores.write.parquet(path, mode="overwrite")
    return spark.read.schema(scores.schema).parquet(path)


def read_payments(
    spark: SparkSession, path: str, columns: PaymentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Read payments from CSV with a header. All columns except the key and label are doubles."""
    return read_csv_by_name(
        spark, path, f"`{columns.key}` bigint, `{columns.label}` int", "double"
    )


def read_processed(
    spark: SparkSession, folder: str, columns: PaymentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Read the payments written by :func:`prepare`."""
    return read_payments(spark, f"{folder}/processed_data", columns)


def _train_many(
    spark: SparkSession,
    runs: Sequence[_TrainingRun],
    folder: str,
    model_name: str,
    test_share: float,
    settings: ForestSettings,
    columns: PaymentColumns,
) -> list[tuple[int, DataFrame]]:
    """Train one model per run and return each version with its holdout report.

    Fitting and evaluation run in parallel; only saving models and recording metrics are sequential.
    """
    model_folder = f"{folder}/models"

    def fit(spec: _TrainingRun) -> tuple[Holdout, dict[str, int]]:
        payments = materialize_table(
            read_processed(spark, spec.prepared_folder, columns)
        )
        usable = is_usable(payments, columns)
        payments.where(~usable).write.parquet(
            f"{spec.folder}/unusable", mode="overwrite"
        )
        num_unusable = (
            spark.read.schema(payments.schema)
            .parquet(f"{spec.folder}/unusable")
            .count()
        )
        logger.info("set aside %d unusable payments", num_unusable)
        row_counts = {"input_rows": payments.count(), "unusable_rows": num_unusable}
        return (
            Holdout(payments.where(usable), settings, test_share, columns),
            row_counts,
        )

    def evaluate(
        holdout: Holdout, row_counts: dict[str, int]
    ) -> tuple[DataFrame, DataFrame]:
        predictions = materialize_table(holdout.predictions(held_out_only=False))
        eval_df = split_metrics(predictions, columns.label)
        num_fitted = settings.fitted_rows(
            predictions.where(~F.expr(IS_HELD_OUT)).count()
        )
        metrics = materialize(
            to_metric_rows(eval_df, F.col("split"), eval_df.drop("split").columns)
        )
        report = classification_report(predictions.where(IS_HELD_OUT), columns.label)
        return (
            metrics.union(
                create_metric_rows(
                    spark, "data", row_counts | {"fitted_rows": num_fitted}
                )
            ),
            report,
        )

    def save_models() -> list[int]:
        return [
            save_model(spark, holdout.model, model_folder, model_name)
            for holdout, _ in fit_results
        ]

    fit_results = run_in_parallel(spark, [partial(fit, spec) for spec in runs])
    versions, *evaluations = run_in_parallel(
        spark, [save_models, *(partial(evaluate, *result) for result in fit_results)]
    )
    for spec, version, (metrics, _) in zip(runs, versions, evaluations, strict=True):
        params = {"name": model_name, "version": version, "test_share": test_share}
        params_df = create_metric_rows(
            spark, "model", params | asdict(settings) | dict(spec.notes)
        )
        run_metrics = materialize(metrics.union(params_df).hint("rebalance"))
        record_version_metrics(run_metrics, model_folder, model_name, version)
        spec.log.record("fraud_train", run_metrics)
    return [
        (version, report)
        for version, (_, report) in zip(versions, evaluations, strict=True)
    ]


def _read_version_metric(
    spark: SparkSession, model_folder: str, model_name: str, metric: str
) -> DataFrame:
    metric_df = read_version_history(spark, model_folder, model_name).where(
        F.col("metric") == metric
    )
    return metric_df.select("version", F.col("value_number").alias(metric))


def _require_time_and_label(payments: DataFrame, columns: PaymentColumns) -> None:
    missing = [
        name for name in (columns.time, columns.label) if name not in payments.columns
    ]
    if missing:
        raise SchemaError(f"payments: missing {' and '.join(missing)}")
