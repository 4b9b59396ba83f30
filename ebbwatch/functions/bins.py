"""Equal-width histogram binning using Sturges' rule.

Bins are described by a ``BINS_TYPE`` struct. Each bin includes its lower edge; the last bin also
includes its upper edge.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS_TYPE = "struct<low: double, high: double, width: double, count: int>"


def sturges_rule(min_value: Column, max_value: Column, n: Column) -> Column:
    """Return ceil(log2(n) + 1) bins for ``n`` values, or one bin of width 1 if all are equal."""
    is_constant = min_value == max_value
    margin = F.when(is_constant, 0.5).otherwise(0.0)
    # The bit length of n - 1 equals ceil(log2(n)) and avoids rounding errors at powers of two.
    num_bins = F.when(is_constant, 1).otherwise(F.length(F.bin(n - 1)) + 1)
    low, high = min_value - margin, max_value + margin
    return F.struct(
        low.alias("low"),
        high.alias("high"),
        ((high - low) / num_bins).alias("width"),
        num_bins.alias("count"),
    )


def bin_edge(bins: Column, index: Column) -> Column:
    """Return the lower edge of bin ``index``, or the upper bound if ``index`` is the bin count."""
    lower_edge = bins["low"] + index * bins["width"]
    return F.when(index == bins["count"], bins["high"]).otherwise(lower_edge)


def bin_index(bins: Column, value: Column) -> Column:
    """Return the zero-based bin index of a non-null value, clamped to the first or last bin."""

    def clamp(index: Column) -> Column:
        return F.least(F.greatest(index, F.lit(0)), bins["count"] - 1).cast("int")

    # Floating-point division can pick the wrong bin, so compare against the nearest edge directly.
    edge_index = F.rint(F.try_divide(value - bins["low"], bins["width"]))
    return clamp(edge_index - (value < bin_edge(bins, edge_index)).cast("int"))
