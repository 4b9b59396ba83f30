"""Parse tenant CSV exports, supplied as one row per landed file, into typed records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.csv_text import split_fields, strict_cast
from ebbwatch.operators.columns import require_columns
from ebbwatch.runtime import materialize, ensure_min_partitions
from ebbwatch.schemas import BILLING_FILES_SCHEMA, SALES_FIELDS

NAME_TOKEN = "billing"
BAD_SHAPE, BAD_VALUE = "bad_shape", "bad_value"
ACCEPTED, QUARANTINE = "accepted", "quarantine"

LINES_PER_CHUNK = 5000
SALTS = 1024

_LINEAGE_FIELDS = "file_id bigint, line_no int, tenant string"
ACCEPTED_SCHEMA = f"{_LINEAGE_FIELDS}, {SALES_FIELDS}"
REJECTED_SCHEMA = f"{_LINEAGE_FIELDS}, raw_text string, reason string, detail string"
RECORD_SCHEMA = (
    f"{ACCEPTED_SCHEMA}, raw_text string, reason string, detail string, outcome string"
)


def validate_files(files: DataFrame) -> DataFrame:
    """Conform the landed files to the expected schema, raising ``SchemaError`` on a mismatch."""
    return require_columns(
        files, BILLING_FILES_SCHEMA, "billing files", optional={"landed_at"}
    )


def is_export() -> Column:
    """Return whether a file is a billing export rather than a draft or manifest."""
    return F.col("file_name").contains(NAME_TOKEN)


def fingerprint() -> Column:
    """Return a SHA-256 digest of a file's tenant, name and content for duplicate detection."""
    hashes = [F.sha2(name, 256) for name in ("tenant", "file_name", "content")]
    return F.unhex(F.sha2(F.concat(*hashes), 256))


def _with_layout(files: DataFrame, col_names: list[str]) -> DataFrame:
    """Split each file into ``lines`` and add its header line number, width and column positions."""
    lines, header = F.col("lines"), F.col("header")
    header_no = F.array_position(
        F.transform(lines, lambda line: line != ""), True
    ).cast("int")
    positions = F.array(
        *(F.array_position(header, name).cast("int") - 1 for name in col_names)
    )
    return (
        files.select("file_id", "tenant", F.split("content", r"\r?\n").alias("lines"))
        .withColumn("header_no", header_no)
        .withColumn(
            "header", split_fields(F.lower(F.get(lines, F.col("header_no") - 1)))
        )
        .withColumns({"width": F.array_size(header), "positions": positions})
        .drop("header")
    )


def _record_lines(files: DataFrame, col_names: list[str]) -> DataFrame:
    """Return one row per non-empty line after each file's header.

    The first chunk of lines, which is usually the whole file, is parsed in its input partition.
    Only the remaining chunks are shuffled, to parallelize the parsing of very large files.
    """

    def slice_chunks(df: DataFrame, start: Column) -> DataFrame:
        with_start = _with_layout(df, col_names).withColumn("start", start)
        return with_start.withColumn(
            "lines", F.slice("lines", "start", LINES_PER_CHUNK)
        )

    num_newlines = F.octet_length("content") - F.octet_length(
        F.replace("content", F.lit("\n"))
    )
    starts = F.sequence(
        F.lit(LINES_PER_CHUNK + 1), F.array_size("lines"), F.lit(LINES_PER_CHUNK)
    )
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    tail = slice_chunks(
        files.where(num_newlines >= LINES_PER_CHUNK), F.explode_outer(starts)
    )
    chunks = slice_chunks(ensure_min_partitions(files), F.lit(1)).union(
        tail.repartition(num_partitions)
    )
    return (
        chunks.select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .withColumn("line_no", F.col("start") + F.col("offset"))
        .where((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse exports into one row per record, with an ``outcome`` and, if rejected, a ``reason``.

    Columns are matched to header names case-insensitively. Missing and empty fields become null.
    """
    schema = StructType.fromDDL(SALES_FIELDS)
    fields, width = F.col("fields"), F.col("width")
    raw_cols = {
        f"{name}_text": F.nullif(F.get(fields, F.col("positions")[index]), F.lit(""))
        for index, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: strict_cast(
            F.col(f"{field.name}_text"), field.dataType.simpleString()
        )
        for field in schema
    }
    shape_error = (
        F.when(width.isNull(), "broken quoting in the header")
        .when(fields.isNull(), "broken quoting")
        .when(F.array_size(fields) != width, "field count differs from the header")
    )
    value_error = F.coalesce(
        *(
            F.when(
                F.col(f"{name}_text").isNotNull() & F.col(name).isNull(),
                f"malformed {name}",
            )
            for name in schema.names
        )
    )
    reason = F.when(shape_error.isNotNull(), BAD_SHAPE).when(
        value_error.isNotNull(), BAD_VALUE
    )
    return (
        _record_lines(files.where(is_export()), schema.names)
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumns({"reason": reason, "detail": F.coalesce(shape_error, value_error)})
        .withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select(
            "file_id",
            "line_no",
            "tenant",
            *schema.names,
            "raw_text",
            "reason",
            "detail",
        )
        .withColumn(
            "outcome", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE)
        )
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the accepted records, conformed to ``ACCEPTED_SCHEMA``."""
    return records.where(F.col("outcome") == ACCEPTED).to(
        StructType.fromDDL(ACCEPTED_SCHEMA)
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the quarantined records with their file, line number, raw text and reason."""
    return records.where(F.col("outcome") == QUARANTINE).to(
        StructType.fromDDL(REJECTED_SCHEMA)
    )


def _with_original_file_id(files: DataFrame) -> DataFrame:
    """Drop ``content`` and add ``original``, the lowest file ID with the same fingerprint.

    The join key is salted to avoid skew, as the same file may have been resent many times.
    """
    join_keys = {
        "digest": fingerprint(),
        "salt": F.pmod(F.hash("file_id"), F.lit(SALTS)),
    }
    salted = materialize(files.withColumns(join_keys).drop("content"))
    min_id = F.min(F.min("file_id")).over(Window.partitionBy("digest"))
    return salted.join(
        salted.groupBy(*join_keys).agg(min_id.alias("original")), list(join_keys)
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each landed file's status, record counts and, for duplicates, the original file ID."""
    reason = F.col("reason")
    counts = {
        "records": F.count("*"),
        "accepted": F.count_if(reason.isNull()),
        BAD_SHAPE: F.count_if(reason == BAD_SHAPE),
        BAD_VALUE: F.count_if(reason == BAD_VALUE),
    }
    counts_by_file = (
        parse_records(files)
        .groupBy("file_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = (
        F.when(~is_export(), "skipped")
        .when(F.col("records") > 0, "read")
        .otherwise("empty")
    )
    return (
        _with_original_file_id(files)
        .join(counts_by_file, "file_id", "left")
        .fillna(0, list(counts))
        .select(
            "file_id",
            "tenant",
            status.alias("status"),
            *counts,
            F.nullif("original", "file_id").alias("resent_of"),
        )
    )


def rejection_summary(records: DataFrame) -> DataFrame:
    """Count rejected records and their distinct source files per tenant and error type."""
    summary = records.groupBy("tenant", "reason", "detail").agg(
        F.count("reason").alias("records"), F.count_distinct("file_id").alias("files")
    )
    return summary.where(F.col("records") > 0)
