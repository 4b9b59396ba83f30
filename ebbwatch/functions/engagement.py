"""Engagement ratios, ratio buckets and segment names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import nan_to_null

# Mapping from segment model labels to segment names.
UNLABELLED = 9999
NOT_ENGAGED = "NOT_ENGAGED"
SEGMENT_NAMES = {
    0: "DIGITAL",
    1: "NON_DIGITAL",
    2: "PRO_KNOWLEDGE",
    3: "SELECTIVELY_ENGAGED",
    UNLABELLED: NOT_ENGAGED,
}
UNKNOWN = "UNKNOWN"

# The number of learning modules that counts as full engagement.
FULL_COURSE = 20


def engagement_ratio(offered: Column, accepted: Column) -> Column:
    """Return ``accepted / offered``, or 0 if there were no offers. The ratio is not capped at 1."""
    return F.when(offered == 0, 0.0).otherwise(F.try_divide(accepted, offered))


def capped_ratio(count: Column, cap: int = FULL_COURSE) -> Column:
    """Return ``count / cap``, capped at 1. Nulls are preserved."""
    return F.when(count > cap, 1.0).otherwise(count / cap)


def bucket_graded(ratio: Column) -> Column:
    """Bucket ``ratio`` into one of six engagement levels; return null outside [0, 1]."""
    bucket = (
        F.when(ratio == 0, "No")
        .when(ratio <= 0.25, "Low")
        .when(ratio <= 0.5, "Medium")
        .when(ratio <= 0.75, "AboveAverage")
        .when(ratio < 1, "High")
        .otherwise("100_prcnt")
    )
    return F.when(ratio.between(0, 1), bucket)


def bucket_binary(ratio: Column) -> Column:
    """Bucket ``ratio`` into zero or non-zero engagement; return null outside [0, 1]."""
    return F.when(ratio == 0, "0.0").when(ratio.between(0, 1), ">0.0 - 1.0")


def decode_segment(label: Column, names: Mapping[int, str] = SEGMENT_NAMES) -> Column:
    """Map a label to its segment name. Null or NaN means not engaged; unmapped is ``UNKNOWN``."""
    code = F.coalesce(nan_to_null(label), F.lit(UNLABELLED)).try_cast("long")
    return F.coalesce(
        *(F.when(code == key, name) for key, name in names.items()), F.lit(UNKNOWN)
    )
