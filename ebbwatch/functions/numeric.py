"""Rounding, safe division and NaN handling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, mapping NaN and infinities to null and -0.0 to 0.0."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number + 0.0)


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are finite. The result is never null."""
    return F.expr(
        " AND ".join(f"(abs(`{name}`) < double('inf')) IS TRUE" for name in columns)
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def require_integer(value: Column, name: str) -> Column:
    """Return ``value`` unchanged, failing the job on fractions a cast would silently truncate."""
    return F.when(
        value % 1 != 0, F.raise_error(f"{name} is not a whole number")
    ).otherwise(value)


def round_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to the nearest integer and scale back.

    Spark's ``round`` rounds half up, and ``bround`` uses a double's decimal string representation.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two counts exactly and round half to even to an integer.

    Integer arithmetic keeps tie-breaking deterministic regardless of summation order.
    The result is null if the denominator is 0.
    """
    divisor = F.when(denominator != 0, denominator)
    quotient = F.call_function("div", numerator, divisor)
    should_round_up = (numerator % divisor) * 2 + quotient % 2 > divisor
    return quotient + should_round_up.cast("long")


def percentage(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count`` to 2 decimals; null if the total is 0."""
    return divide_half_even(count * 10_000, total_count) / 100.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if it is undefined, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum counts across rows, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts or units across rows as an exact decimal, treating nulls as 0."""
    return total(value).cast("decimal(38,2)")
