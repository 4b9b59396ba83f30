"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

A bounded sample of labelled texts is split into folds. Each fold's features use an out-of-fold
lexicon, so the training features reflect how the lexicon behaves on unseen text. One fold is held
out from tree training for calibration. A document's score depends only on its text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.lexicon import learn_lexicons
from ebbwatch.llm.tasks import make_arrow_udf
from ebbwatch.llm.toxicity_features import FEATURES, dense_features
from ebbwatch.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize_table,
    create_small_dataframe,
)

FOLDS = 4
THRESHOLD = 0.7

# Weight of the raw score, blended in to break ties since the calibrated score is a step function.
_RAW_SHARE = 1e-3
_MAX_SAMPLE_FILES = 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limit and gradient-boosted tree hyperparameters."""

    max_labelled_rows: int = 12_000
    trees: int = 16
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. All scores are 0 if ``trees`` is None (e.g. single-class labels)."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

        Each row is scored on its full ``text``, without a shuffle. Null text is treated as empty,
        and empty input returns an empty DataFrame.
        """
        passthrough = [
            name for name in docs.columns if name.lower() not in ("score", "predicted")
        ]
        predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
        columns = [F.col("row")[name].alias(name) for name in passthrough]
        return self._scored_rows(docs).select(*columns, "score", predicted)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, unchanged."""
        return self._scored_rows(docs).where(F.col("score") < threshold).select("row.*")

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(0.0).alias("score"))
        features_df = docs.select(row, _features(docs.sparkSession, self.lexicon))
        calibrated_df = self.calibration.transform(
            _with_raw_score(self.trees, features_df)
        )
        score = (1 - _RAW_SHARE) * F.col("calibrated") + _RAW_SHARE * F.col("raw")
        return calibrated_df.select("row", score.alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled_rows`` documents, sampled by a hash of ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1, null ids and ids
    with no matching document are skipped. Identical texts are deduplicated and labelled toxic if
    any copy is. If an id has several texts, the lexicographically smallest is used.
    """
    settings = settings or ToxicitySettings()
    spark = docs.sparkSession
    sample = _labelled_sample(docs, labels, settings)
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel({})

    *out_of_fold_lexicons, lexicon = learn_lexicons(
        sample, FOLDS, settings.max_labelled_rows
    )
    fold_dfs = [
        sample.where(F.col("fold") == fold).select(
            "number", "fold", "toxic", _features(spark, out_of_fold_lexicons[fold])
        )
        for fold in range(FOLDS)
    ]
    # The features total only about 1 MB. A single sorted file makes training deterministic.
    features_df = (
        reduce(DataFrame.union, fold_dfs).repartition(1).sortWithinPartitions("number")
    )
    features_df = materialize_table(features_df)
    is_holdout = F.col("fold") == FOLDS - 1

    gbt_model = GBTClassifier(
        labelCol="toxic",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=3,
        maxBins=256,
        seed=settings.seed,
    ).fit(features_df.where(~is_holdout))

    # The two endpoints keep the calibration curve defined if the holdout fold is missing a class.
    endpoints = create_small_dataframe(
        spark, [(0.0, 0), (1.0, 1)], "raw double, toxic int"
    )
    holdout = _with_raw_score(gbt_model, features_df.where(is_holdout)).select(
        "raw", "toxic"
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
    )
    return ToxicityModel(
        lexicon, gbt_model, isotonic.fit(holdout.union(endpoints).coalesce(1))
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct texts with a ``toxic`` label, a row ``number`` and a stratified ``fold``."""
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.where(toxic.isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    hash_ordered_labels = doc_labels.orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
    sampled_labels = hash_ordered_labels.limit(settings.max_labelled_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(broadcast_if_small(materialize_table(sampled_labels)), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    n_files = min(docs.sparkSession.sparkContext.defaultParallelism, _MAX_SAMPLE_FILES)
    texts = materialize_table(
        texts.withColumn("digest", F.xxhash64("text")).repartition(n_files)
    )

    keys = collect_bounded(
        texts.select("toxic", "digest"), settings.max_labelled_rows, "labels"
    )
    fold_rows = [
        (*key, i, i % FOLDS) for i, key in enumerate(sorted(keys, reverse=True))
    ]
    folds = create_small_dataframe(
        docs.sparkSession, fold_rows, "toxic int, digest bigint, number int, fold int"
    )
    return texts.join(broadcast_if_small(folds, len(fold_rows)), ["toxic", "digest"])


def _features(spark: SparkSession, lexicon: Mapping[str, float]) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = len(FEATURES) * np.arange(len(texts) + 1)
        return pa.ListArray.from_arrays(offsets, dense_features(texts, lexicon).ravel())

    feature_array = make_arrow_udf(spark, extract_features, "array<double>")("text")
    return array_to_vector(feature_array).alias("features")


def _with_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
