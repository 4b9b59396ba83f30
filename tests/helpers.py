"""Helpers for building small test inputs and comparing results."""

import math
import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schemas import INVOICE_LINES_SCHEMA, TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_invoice_line(
    customer_id,
    invoice_id,
    day,
    amount,
    *,
    country="NL",
    tenant="EU",
    account="A",
    loaded=None,
):
    """Build an invoice line with quantity 1. The load time defaults to the day after billing."""
    billing_date = date.fromisoformat(day) if isinstance(day, str) else day
    next_day = (billing_date or date(2024, 1, 1)) + timedelta(days=1)
    loaded_at = datetime.fromisoformat(str(loaded or next_day))
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (
        tenant,
        country,
        customer_id,
        account,
        invoice_id,
        billing_date,
        decimal_amount,
        Decimal(1),
        loaded_at,
    )


def make_invoice_lines_df(spark, *lines):
    return create_small_dataframe(spark, lines, INVOICE_LINES_SCHEMA)


def write_parquet(path, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def evaluate_expression(spark, expression, schema, inputs):
    """Evaluate the expression for each input, given as a single value or a tuple of values."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort by non-float columns first so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_key = [
            "" if value is None or isinstance(value, float) else repr(value)
            for value in row
        ]
        return exact_key, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                is_equal = math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
                )
            else:
                is_equal = left == right
            assert (
                is_equal
            ), f"{left!r} instead of {right!r} in\n{actual_row}\n{expected_row}"


def run_sql(data_dir, sql, tables=TABLE_SCHEMAS):
    """Run a DuckDB query over a data directory and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            path = os.path.join(data_dir, f"{name}.parquet")
            file_glob = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        spark_types = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql, tables=TABLE_SCHEMAS):
    expected_dtypes, expected_rows = run_sql(data_dir, sql, tables)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
