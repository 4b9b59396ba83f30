"""Two-sided p-values of the two-sample Kolmogorov-Smirnov statistic, for sample sizes n and m."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EXACT_SIZE = 10_000

# Below this scaled statistic the p-value is 1 to 12 decimal places; above it, 30 terms are enough.
_MIN_SCALED_STATISTIC = 0.2
_SERIES_TERMS = 30


def asymptotic_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic p-value from the Kolmogorov distribution."""
    scaled = statistic * F.sqrt(F.try_divide(n.cast("double") * m, n + m))
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1)),
        F.lit(0.0),
        lambda acc, j: F.exp(F.pow(j * scaled, 2) * -2) - acc,
    )
    return F.when(scaled < _MIN_SCALED_STATISTIC, 1.0).otherwise(series * 2)


def exact_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Return the exact p-value, assuming no ties (Hodges, 1958).

    Each ordering of the n + m values is a lattice path. The algorithm tracks the probability of
    reaching each point while the distance between the empirical CDFs stays below the statistic.
    It takes n + m vectorised steps, so it is intended for tables with one row per test.
    """

    def crossing_probability(distance: float, n1: int, n2: int) -> float:
        limit = round(distance * n1 * n2)
        num_steps = n1 + n2
        remaining = np.arange(n1, -1, -1.0)
        mass = np.zeros(n1 + 2)
        mass[0], low, high = 1.0, 0, 1
        for step in range(1, num_steps + 1):
            transition_mass = (
                mass[low:high] * remaining[low:high] / (num_steps - step + 1)
            )
            mass[low:high] -= transition_mass
            mass[low + 1 : high + 1] += transition_mass
            low = max((step * n1 - limit) // num_steps + 1, 0)
            high = min(-((-step * n1 - limit) // num_steps), n1 + 1)
            if low >= high:
                return 1.0
            mass[high] = 0.0
        return max(1.0 - mass[n1], 0.0)

    @F.pandas_udf("double")
    def exact_ks(
        distances: pd.Series, n1_values: pd.Series, n2_values: pd.Series
    ) -> pd.Series:
        p_values = [
            (
                None
                if pd.isna(distance)
                else crossing_probability(distance, int(n1), int(n2))
            )
            for distance, n1, n2 in zip(distances, n1_values, n2_values, strict=True)
        ]
        return pd.Series(p_values, dtype="float64")

    return exact_ks(statistic, n, m)


def are_small_samples(n: Column, m: Column) -> Column:
    """Return whether both samples are small enough for ``auto`` to use the exact method."""
    return F.greatest(n, m) <= MAX_EXACT_SIZE


def ks_p_value(statistic: Column, n: Column, m: Column, method: str = "auto") -> Column:
    """Return the p-value using ``exact``, ``asymp`` or ``auto`` (exact if n and m are small)."""
    if method == "exact":
        return exact_p_value(statistic, n, m)
    if method == "asymp":
        return asymptotic_p_value(statistic, n, m)
    if method != "auto":
        raise ValueError(f"unknown method {method!r}; use 'auto', 'exact' or 'asymp'")
    small_sample_stat = F.when(are_small_samples(n, m), statistic)
    return F.coalesce(
        exact_p_value(small_sample_stat, n, m), asymptotic_p_value(statistic, n, m)
    )
