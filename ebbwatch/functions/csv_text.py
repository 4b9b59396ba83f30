"""Strict parsing of CSV lines stored in a column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Billing
exports have varying schemas, and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"\A[0-9]++\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "decimal(18,2)": r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast ``text`` to ``type_name``, or return null unless it matches that type's exact format."""
    if type_name == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))
