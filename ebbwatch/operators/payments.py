"""Row filtering and feature selection for card payment fraud models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import all_finite, finite_or_null, nan_to_null

CLASSES = (0, 1)


@dataclass(frozen=True)
class PaymentColumns:
    """Names of the key, time and label columns. All other columns are treated as features."""

    key: str = "row_id"
    time: str = "elapsed"
    label: str = "label"

    def features(self, payments: DataFrame) -> list[str]:
        """Return the feature column names."""
        return payments.drop(self.key, self.time, self.label).columns


DEFAULT_COLUMNS = PaymentColumns()


def feature_table(
    payments: DataFrame, columns: PaymentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Replace NaN with null and drop the time column, which does not generalize to new payments."""
    cleaned_features = {
        name: nan_to_null(F.col(name)) for name in columns.features(payments)
    }
    return payments.drop(columns.time).withColumns(cleaned_features)


def is_labelled(label_col: str = DEFAULT_COLUMNS.label) -> Column:
    """Return whether the payment is labelled legitimate or fraudulent; never null."""
    return F.col(label_col).isin(*CLASSES).eqNullSafe(True)


def is_usable(payments: DataFrame, columns: PaymentColumns = DEFAULT_COLUMNS) -> Column:
    """Return whether the payment has the label and finite features needed to train or evaluate."""
    return is_labelled(columns.label) & all_finite(columns.features(payments))


def deduplicate_payments(feed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate on ``txn_id`` and add ``payment_date``. Assumes duplicates are exact copies."""
    payments = feed.select("txn_id", "occurred_at", *features).dropDuplicates(
        ["txn_id"]
    )
    return payments.withColumn("payment_date", F.col("occurred_at").cast("date"))


def amount_limit_rule(payments: DataFrame, limit: float) -> DataFrame:
    """Add a baseline fraud ``prediction``: 1 if the amount exceeds ``limit``, otherwise 0."""
    above_limit = finite_or_null(F.col("amount")) > limit
    return payments.withColumn("prediction", F.when(above_limit, 1).otherwise(0))
