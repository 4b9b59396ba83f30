"""Test data splits, evaluation metrics, random forest holdout performance and the fraud jobs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.jobs import fraud as job
from ebbwatch.operators.columns import SchemaError
from ebbwatch.operators.payments import PaymentColumns, is_usable
from ebbwatch.schemas import CARD_FEATURES
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.metrics import RunLog
from ebbwatch.sources.tables import read_table
from tests.helpers import collect_sorted_rows

FINITE_FEATURES_FILTER = " AND ".join(f"isfinite({name})" for name in CARD_FEATURES)


def make_labelled_df(spark, legitimate_count, fraud_count):
    return spark.range(legitimate_count + fraud_count).select(
        "id", (F.col("id") >= legitimate_count).cast("int").alias("y")
    )


def compute_pairwise_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.fixture(scope="module")
def usable(spark, awkward_dir):
    payments_df = read_table(spark, awkward_dir, "card_transactions")
    return payments_df.where(is_usable(payments_df))


def test_prepare_preserves_values_from_csv_export(spark, any_dir, tmp_path):
    payments_df = read_table(spark, any_dir, "card_transactions")
    write_csv(payments_df, f"{tmp_path}/export")
    job.prepare(
        spark, f"{tmp_path}/export", str(tmp_path), RunLog(f"{tmp_path}/metrics", "run")
    )
    expected_df = payments_df.drop("elapsed").replace(
        math.nan, None, list(CARD_FEATURES)
    )
    assert collect_sorted_rows(
        job.read_processed(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_df)


def test_prepare_accepts_custom_column_names_and_assigns_row_ids(spark, tmp_path):
    source_path = tmp_path / "payments.csv"
    run_log = RunLog(f"{tmp_path}/metrics", "run")
    source_path.write_text(
        'Time,V1,Class\n0,0.30000000000000004,"0"\n1e+05,NaN,"1"\n2,,\n'
    )
    with pytest.raises(SchemaError, match="missing elapsed and label"):
        job.prepare(spark, str(source_path), str(tmp_path), run_log)
    columns = PaymentColumns(time="Time", label="Class")
    job.prepare(spark, str(source_path), str(tmp_path), run_log, columns)
    processed_df = job.read_processed(spark, str(tmp_path), columns)
    assert collect_sorted_rows(processed_df) == [
        (0, 0.1 + 0.2, 0),
        (1, None, 1),
        (2, None, None),
    ]
