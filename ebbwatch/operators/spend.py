"""Gamma-Gamma model of customer spend per purchase (Fader, Hardie and Lee, 2005).

A repeat buyer with x repeat purchases of mean value m has the log-likelihood::

    -ln B(p x, q) - p x ln(1 + v / (x m)) - q ln(1 + x m / v)

The Beta term needs only the customer count per frequency, a list bounded by the length of the
observation period. For a fixed v, the remaining terms reduce to two sums and the log-likelihood is
concave in p and q. Fitting is therefore a grid search over v alone: one aggregation computes the
sums at every grid point, p and q are optimized for each, and the next aggregation refines the grid
around the best point. The fit takes four passes and does not depend on an initial guess.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.bgnbd import MAX_FREQUENCY_COUNTS, ConvergenceError
from ebbwatch.runtime import collect_bounded, materialize

# With no spend variance between customers, or none within them, the optimal v is infinite or zero.
# A v at this natural-log distance from the mean spend approximates that limit.
SEARCH_RADIUS = 18.0
GRID_POINTS_PER_SIDE = 20
GRID_REFINEMENTS = 3
# A relative spread in mean spend below this counts as zero variance; p and q are then infinite.
ZERO_VARIANCE_THRESHOLD = 1e-5
ZERO_VARIANCE_SHAPE = 1e12

MAX_NEWTON_STEPS = 200
GAIN_TOLERANCE = 1e-9

# Stirling's series for ln Gamma(z): the powers of z and their coefficients.
_STIRLING_COEFFICIENTS = {
    -1: 1 / 12,
    -3: -1 / 360,
    -5: 1 / 1260,
    -7: -1 / 1680,
    -9: 1 / 1188,
}
_STIRLING_THRESHOLD = 12


class SpendParams(NamedTuple):
    """Model parameters: purchase values follow Gamma(p, rate) and customer rates Gamma(q, v)."""

    p: float
    q: float
    v: float


class SpendFit(NamedTuple):
    """A fitted model and its mean log-likelihood per customer on the training data."""

    customers: int
    params: SpendParams
    log_likelihood: float

    def summary(self) -> dict[str, float]:
        """Return the customer count, parameters and log-likelihood as a flat dictionary."""
        metrics = {"log_likelihood": self.log_likelihood}
        return {"customers": self.customers, **self.params._asdict(), **metrics}


SPEND_FIT_SCHEMA = (
    "customers bigint, p double, q double, v double, log_likelihood double"
)


def expected_spend(params: SpendParams) -> Column:
    """Return expected spend per purchase: the customer's mean shrunk towards the population mean.

    The result is null where the model has no finite expectation.
    """
    p, q, v = params
    x = F.col("frequency")
    return F.when(
        p * x + q > 1, p * (v + x * F.col("monetary_value")) / (p * x + q - 1)
    )


def spend_fit(rfm: DataFrame) -> SpendFit | None:
    """Fit by maximum likelihood to repeat buyers with positive spend; None if there are none."""
    x, m = F.col("frequency"), F.col("monetary_value")
    buyers = materialize(rfm.where((x > 0) & (m > 0) & (m < math.inf)).select(x, m))
    frequency_stats = buyers.groupBy(x).agg(
        F.count("*"), F.avg(F.log(m)), F.var_pop(F.log(m))
    )
    rows = sorted(
        collect_bounded(
            frequency_stats, MAX_FREQUENCY_COUNTS, "customers per frequency"
        )
    )
    if not rows:
        return None
    frequencies, counts, log_means, variances = np.array(rows, float).T
    customer_count = int(counts.sum())
    proportions = counts / counts.sum()
    mean_log_spend = float(proportions @ log_means)
    if (
        proportions @ (variances + (log_means - mean_log_spend) ** 2)
        < ZERO_VARIANCE_THRESHOLD**2
    ):
        degenerate_params = SpendParams(
            ZERO_VARIANCE_SHAPE, ZERO_VARIANCE_SHAPE, math.exp(mean_log_spend)
        )
        return SpendFit(customer_count, degenerate_params, math.inf)

    def fit_shapes(log_scales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _optimize_shape_params(
            frequencies,
            proportions,
            _compute_mean_likelihood_terms(buyers, np.exp(log_scales)),
        )

    low = mean_log_spend - SEARCH_RADIUS
    high = mean_log_spend + SEARCH_RADIUS
    for _ in range(GRID_REFINEMENTS):
        grid = np.linspace(low, high, 2 * GRID_POINTS_PER_SIDE + 1)
        _, log_likelihoods = fit_shapes(grid)
        bracket = np.clip(
            log_likelihoods.argmax() + np.array([-1, 0, 1]), 0, len(grid) - 1
        )
        low, best, high = grid[bracket]
    left, middle, right = log_likelihoods[bracket]
    if low < best < high:
        best += (high - low) / 4 * (right - left) / ((middle - left) + (middle - right))
    [(p, q)], [log_likelihood] = (
        result.tolist() for result in fit_shapes(np.array([best]))
    )
    return SpendFit(customer_count, SpendParams(p, q, math.exp(best)), log_likelihood)


def _compute_mean_likelihood_terms(buyers: DataFrame, scales: np.ndarray) -> np.ndarray:
    """Compute the means of the terms multiplied by p and q for each v, in a single pass."""
    x, v = F.col("frequency"), F.col("v")
    spend = x * F.col("monetary_value")
    exploded = buyers.select("*", F.posexplode(F.lit(scales)).alias("trial", "v"))
    means = exploded.groupBy("trial").agg(
        F.avg(x * F.log1p(v / spend)), F.avg(F.log1p(spend / v))
    )
    return np.array(sorted(collect_bounded(means, len(scales), "trial scales")))[:, 1:]


def _optimize_shape_params(
    frequencies: np.ndarray, proportions: np.ndarray, mean_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the optimal (p, q) and log-likelihood per row of ``mean_terms`` by Newton's method."""
    weights = [proportions * frequencies**power for power in range(3)]
    shapes = np.minimum(1 / mean_terms, 1) / 2
    gain = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        a, b = np.broadcast_arrays(shapes[:, :1] * frequencies, shapes[:, 1:])
        if np.max(gain) < GAIN_TOLERANCE:
            return shapes, -_log_beta(a, b) @ proportions - (shapes * mean_terms).sum(
                axis=1
            )
        gradient = (
            np.column_stack(
                [
                    _log_gamma_difference(a, b, 1) @ weights[1],
                    _log_gamma_difference(b, a, 1) @ weights[0],
                ]
            )
            - mean_terms
        )
        mixed_partial = -_log_gamma_difference(a + b, np.inf, 2) @ weights[1]
        hessian = [
            [_log_gamma_difference(a, b, 2) @ weights[2], mixed_partial],
            [mixed_partial, _log_gamma_difference(b, a, 2) @ weights[0]],
        ]
        step = -np.linalg.solve(np.moveaxis(hessian, -1, 0), gradient[..., None])[
            ..., 0
        ]
        gain = (step * gradient).sum(axis=1)
        # Damp the step so that no shape parameter decreases by more than half.
        shapes = shapes + step / np.maximum(-2 * step / shapes, 1).max(
            axis=1, keepdims=True
        )
    raise ConvergenceError(
        f"the spend model did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    smaller = np.minimum(a, b)
    return np.vectorize(math.lgamma)(smaller) - _log_gamma_difference(
        np.maximum(a, b), smaller, 0
    )


def _log_gamma_difference(
    start: np.ndarray, step: np.ndarray | float, order: int
) -> np.ndarray:
    """Compute ``f(start + step) - f(start)`` for ln Gamma or its first or second derivative.

    Near the model's limiting cases, ``start`` is much larger than ``step`` and direct subtraction
    would cause catastrophic cancellation.
    """
    recurrence_args = start + np.arange(_STIRLING_THRESHOLD).reshape(-1, 1, 1)
    z = start + _STIRLING_THRESHOLD
    log_ratio = np.log1p(step / z)

    def power_difference(base: np.ndarray, power: int) -> np.ndarray:
        return base**power * np.expm1(power * np.log1p(step / base))

    if order == 0:
        leading_terms = (
            (z - 0.5) * log_ratio
            + step * (np.log(z + step) - 1)
            - np.log1p(step / recurrence_args).sum(0)
        )
    elif order == 1:
        leading_terms = (
            log_ratio
            - power_difference(z, -1) / 2
            - power_difference(recurrence_args, -1).sum(0)
        )
    else:
        leading_terms = (
            power_difference(z, -1)
            + power_difference(z, -2) / 2
            + power_difference(recurrence_args, -2).sum(0)
        )
    return leading_terms + sum(
        coefficient
        * math.prod(range(power, power - order, -1))
        * power_difference(z, power - order)
        for power, coefficient in _STIRLING_COEFFICIENTS.items()
    )
