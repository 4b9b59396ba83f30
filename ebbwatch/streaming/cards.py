"""Streaming jobs for card payments, which may be duplicated or arrive days late."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.dates import hour_start
from ebbwatch.operators.forest import forest_predict, model_features, require_features
from ebbwatch.operators.payments import deduplicate_payments
from ebbwatch.operators.quick_drift import (
    HISTOGRAM_SCHEMA,
    FixedBins,
    baseline_histogram,
)
from ebbwatch.runtime import collect_bounded, run_in_parallel, materialize
from ebbwatch.sources.folders import (
    qualify_path,
    glob_paths,
    read_json_metadata,
    write_json_metadata,
)
from ebbwatch.sources.models import (
    load_model,
    resolve_saved_version,
    get_serving_version,
)
from ebbwatch.sources.versioned import AppendTable, KeyedTable
from ebbwatch.streaming.job import StreamJob

MAX_DAYS = date.max.toordinal()


class PaymentIdStore:
    """A table of processed payment IDs, for deduplication without unbounded streaming state.

    Duplicates have the same payment date as the original. The table is partitioned by that date,
    so a batch reads only the matching partitions, however long the stream has been running.
    """

    SCHEMA = "txn_id bigint, payment_date date, load bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def take(
        self, batch_df: DataFrame, features: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return the deduplicated payments not seen in earlier batches, and record their IDs."""
        new_df = deduplicate_payments(batch_df, features)
        if partition_paths := self._stored_days(batch_df):
            reader = self._spark.read.schema(self.SCHEMA).option("basePath", self._path)
            new_df = new_df.join(
                reader.parquet(*partition_paths).where(F.col("load") < batch_id),
                "txn_id",
                "anti",
            )
        new_df = materialize(new_df)
        ids_df = new_df.select("txn_id", "payment_date", F.lit(batch_id).alias("load"))
        writer = ids_df.write.partitionBy("payment_date", "load")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )
        return new_df

    def _stored_days(self, batch_df: DataFrame) -> list[str]:
        """Return the existing partition paths for the payment dates in the batch."""
        partition_paths = glob_paths(self._spark, self._path, "payment_date=*")
        if not partition_paths:
            return []
        dates_df = batch_df.select(F.col("occurred_at").cast("date")).distinct()
        batch_dates = {
            str(day) for (day,) in collect_bounded(dates_df, MAX_DAYS, "payment dates")
        }
        return [
            path for path in partition_paths if path.rpartition("=")[2] in batch_dates
        ]


class CardDrift(StreamJob):
    """Compute the daily KL divergence of each feature, using fixed bins from the training data.

    The baseline is binned on the first start. Restarts reuse those bins because the stored counts
    depend on them.
    """

    name = "card-drift"
    COUNTS_SCHEMA = "payment_date date, feature string, bin int, current_count bigint, out_of_range bigint"
    SCHEMA = "payment_date date, feature string, n_current bigint, out_of_range bigint, kl double"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        baseline: DataFrame,
        features: Sequence[str],
    ):
        super().__init__(spark, output)
        self.features = features
        histogram_table = AppendTable(
            spark, f"{self.folder}/baseline", HISTOGRAM_SCHEMA
        )
        if not histogram_table.loads():
            histogram_table.write(0, baseline_histogram(baseline, features))
        self.bins = FixedBins(histogram_table.read(), features, by=["payment_date"])
        self.ledger = PaymentIdStore(spark, f"{self.folder}/taken_payments")
        self.counts = AppendTable(
            spark, f"{self.folder}/bin_counts", self.COUNTS_SCHEMA
        )
        self.drift = AppendTable(spark, f"{self.folder}/daily_drift", self.SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self.ledger.take(batch_df, self.features, batch_id)
        self.counts.write(
            batch_id,
            self.bins.count(payments_df, self.counts.read_latest(before=batch_id)),
        )
        self.drift.write(batch_id, self.bins.drift(self.counts.read_latest()))

    def result(self) -> DataFrame:
        return self.drift.read_latest()


class FraudScoring(StreamJob):
    """Alert once per suspicious payment, quarantine incomplete ones and maintain hourly counts.

    The first start pins the model's folder, name and version (default: the serving version).
    Restarts load the pinned version regardless of later saves or releases. To change it, use a
    different output folder.
    """

    name = "fraud-scoring"
    COUNTS = ("payments", "incomplete", "scored", "alerts")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_folder: str,
        model_name: str,
        version: int | None = None,
    ):
        super().__init__(spark, output)
        self.version = self._pin_model(
            qualify_path(spark, model_folder), model_name, version
        )
        self.model = load_model(spark, model_folder, model_name, self.version)
        self.ledger = PaymentIdStore(spark, f"{self.folder}/taken_payments")
        payment_fields = "txn_id bigint, occurred_at timestamp_ntz"
        feature_fields = ", ".join(
            f"`{name}` double" for name in model_features(self.model)
        )
        count_fields = ", ".join(f"{name} bigint" for name in self.COUNTS)
        alert_schema = f"{payment_fields}, fraud_probability double, model_version int"
        self.alerts = AppendTable(spark, f"{self.folder}/alerts", alert_schema)
        self.incomplete = AppendTable(
            spark, f"{self.folder}/incomplete", f"{payment_fields}, {feature_fields}"
        )
        self.hourly = KeyedTable(
            spark,
            f"{self.folder}/hourly",
            f"hour_start timestamp_ntz, {count_fields}",
            ["hour_start"],
        )

    @classmethod
    def pinned_models(cls, spark: SparkSession, output: str) -> str | None:
        """Return the model folder pinned by the stream under ``output``, if it has ever started."""
        return (read_json_metadata(spark, f"{output}/{cls.name}/model.json") or {}).get(
            "folder"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        require_features(self.model, source_df)
        return source_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self.ledger.take(batch_df, model_features(self.model), batch_id)
        scored_df = materialize(forest_predict(self.model, payments_df))
        alerts_df = scored_df.where("prediction = 1").withColumn(
            "model_version", F.lit(self.version)
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.alerts.write(batch_id, alerts_df),
                lambda: self.incomplete.write(
                    batch_id, scored_df.where("prediction IS NULL")
                ),
                lambda: self.hourly.upsert(
                    batch_id, self._touched_hours(scored_df, batch_id)
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.hourly.read()

    def _pin_model(self, folder: str, name: str, version: int | None) -> int:
        pinned = read_json_metadata(self.spark, f"{self.folder}/model.json")
        if pinned is None:
            target_version = (
                get_serving_version(self.spark, folder, name)
                if version is None
                else version
            )
            version = resolve_saved_version(self.spark, folder, name, target_version)
            pinned = {"folder": folder, "name": name, "version": version}
            write_json_metadata(self.spark, f"{self.folder}/model.json", pinned)
        if pinned != {
            "folder": folder,
            "name": name,
            "version": version or pinned["version"],
        }:
            raise ValueError(
                f"the stream in {self.folder} was started with the model {pinned}"
            )
        return pinned["version"]

    def _touched_hours(self, scored_df: DataFrame, batch_id: int) -> DataFrame:
        batch_counts_df = scored_df.groupBy(
            hour_start(F.col("occurred_at")).alias("hour_start")
        ).agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("prediction").isNull()).alias("incomplete"),
            F.count("prediction").alias("scored"),
            F.count_if(F.col("prediction") == 1).alias("alerts"),
        )
        batch_counts_df = materialize(batch_counts_df)
        previous_counts_df = self.hourly.lookup(
            batch_counts_df.select("hour_start"), before=batch_id
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.COUNTS]
        return (
            batch_counts_df.unionByName(previous_counts_df)
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )
