"""Read and write the CSV datasets passed between job steps. Data round-trips unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ebbwatch.functions.numeric import require_integer
from ebbwatch.sources.folders import glob_paths

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and "" as null unless nullValue is set to something else.
_SENTINEL_TEXT = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header, inferring the types only if no ``schema`` is given.

    A header that does not match the schema, or a malformed record, fails the job. Set ``multiline``
    if values may contain line breaks; each file is then read by a single task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if any(isinstance(field.dataType, StringType) for field in spark_schema):
        reader = reader.option("nullValue", _SENTINEL_TEXT)
    return reader.csv(path, schema=spark_schema, enforceSchema=False)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    default_type: str = "string",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV with columns in any order, without a schema inference pass.

    After applying ``renames``, column types are looked up case-insensitively in ``schema_ddl``,
    falling back to ``default_type``. Integers may be formatted as decimals, such as ``6.0``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    types_by_name = {
        field.name.lower(): field.dataType.simpleString() for field in spark_schema
    }
    fields, columns = [], []
    for source_name in spark.read.options(**_CSV_OPTIONS).csv(path).columns:
        target_name = (renames or {}).get(source_name, source_name)
        data_type = types_by_name.get(target_name.lower(), default_type)
        column = F.col(f"`{source_name}`")
        if data_type in ("int", "bigint"):
            data_type, column = "decimal(38,9)", require_integer(
                column, target_name
            ).cast(data_type)
        fields.append(f"`{source_name}` {data_type}")
        columns.append(column.alias(target_name))
    return read_csv(spark, path, ", ".join(fields)).select(*columns)


def read_matching_csv(
    spark: SparkSession,
    folder: str,
    substring: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read every CSV file or dataset in ``folder`` whose name contains ``substring``."""
    paths = [
        path
        for path in glob_paths(spark, folder, "[^._]*")
        if substring in path.rsplit("/", 1)[-1]
    ]
    if not paths:
        raise FileNotFoundError(f"nothing in {folder} has {substring!r} in its name")
    return read_csv(spark, paths, schema, multiline)
