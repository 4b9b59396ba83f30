"""Schema validation, column renaming and selection, and run metadata."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ebbwatch.functions.dates import timestamp_literal
from ebbwatch.functions.numeric import nan_to_null, require_integer


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType)
    if isinstance(expected, DateType | TimestampNTZType):
        return isinstance(actual, DateType | TimestampType | TimestampNTZType)
    return actual == expected


def _cast_if_needed(value: Column, actual: DataType, expected: StructField) -> Column:
    if isinstance(actual, DoubleType | FloatType):
        value = nan_to_null(value)
    if isinstance(actual, FractionalType) and isinstance(
        expected.dataType, IntegralType
    ):
        value = require_integer(value, expected.name)
    return value if actual == expected.dataType else value.cast(expected.dataType)


def require_columns(
    df: DataFrame, schema: str, input_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against a DDL schema and return only its columns, cast to its types.

    Names match case-insensitively, NaN becomes null, and missing ``optional`` columns are null.
    Integer columns may arrive as floats, which is how pandas exports them when they contain nulls.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    errors, columns = [], []
    for expected in StructType.fromDDL(schema):
        actual = fields_by_name.get(expected.name.lower())
        if actual is None and expected.name in optional:
            columns.append(F.lit(None).cast(expected.dataType).alias(expected.name))
        elif actual is None:
            errors.append(f"{expected.name} is missing")
        elif _is_compatible_type(actual.dataType, expected.dataType):
            columns.append(
                _cast_if_needed(df[actual.name], actual.dataType, expected).alias(
                    expected.name
                )
            )
        else:
            actual_type = actual.dataType.simpleString()
            expected_type = expected.dataType.simpleString()
            errors.append(f"{expected.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    return df.select(*columns)


def conform(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``renames``, then select ``columns`` in order, if given."""
    renamed = df.withColumnsRenamed(dict(renames or {}))
    return renamed if columns is None else renamed.select(*columns)


def add_run_metadata(
    df: DataFrame, run_time: datetime, constants: Mapping[str, Column]
) -> DataFrame:
    """Add ``execution_date`` and the run-level metadata columns in ``constants``."""
    return df.withColumns({**constants, "execution_date": timestamp_literal(run_time)})
