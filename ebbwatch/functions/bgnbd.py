"""Predictions of the BG/NBD repeat-purchase model (Fader, Hardie and Lee, 2005).

The expressions read a customer's ``frequency`` (x), ``recency`` (t) and ``tenure`` (T), in weeks.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import nan_to_null


class BgNbdParams(NamedTuple):
    """BG/NBD parameters: purchase rate ~ Gamma(r, alpha), dropout probability ~ Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


def _churn_odds(params: BgNbdParams) -> Column:
    """Return the odds that the customer has churned. Overflow to infinity is harmless."""
    r, alpha, a, b = params
    x = F.col("frequency")
    inactivity_ratio = (F.col("tenure") + alpha) / (F.col("recency") + alpha)
    return F.when(x == 0, 0.0).otherwise(
        a / (x - 1 + b) * F.pow(inactivity_ratio, x + r)
    )


def churn_probability(params: BgNbdParams) -> Column:
    """Return the probability that the customer has churned, i.e. 1 - P(alive)."""
    return 1.0 - 1.0 / (1.0 + _churn_odds(params))


def expected_purchases(params: BgNbdParams, weeks: Column | float) -> Column:
    """Return the expected number of weeks with a purchase over a horizon of ``weeks``.

    With c = a+b+x-1 and z = weeks/(alpha+T+weeks), Euler's transformation turns the published
    form into ``c/(a-1) * [1 - (1-z)^(a-1) * 2F1(a+b-1-r, a-1; c; z)]``, whose terms do not grow
    with x. The factor a-1 is cancelled analytically, so callers need not special-case a = 1.
    """
    r, alpha, a, b = params
    c = F.col("frequency") + (a + b - 1)
    z = F.lit(weeks) / (F.col("tenure") + alpha + weeks)
    log1m_z = F.log1p(-z)

    # The ratio of successive terms tends to z, so longer horizons need more terms to converge.
    num_terms = F.coalesce(F.ceil((40 + 3 * (a + r)) / -F.log(z)), F.lit(1))
    series = F.aggregate(
        F.sequence(num_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, j: 1.0
        + acc * z * (j + (a + b - 1 - r)) * (j + (a - 1)) / ((c + j) * (j + 1)),
    )
    leading_term = -log1m_z if a == 1 else -F.expm1(log1m_z * (a - 1)) / (a - 1)
    expected_if_alive = (
        c * leading_term - F.exp(log1m_z * (a - 1)) * (a + b - 1 - r) * z * series
    )
    return expected_if_alive / (1.0 + _churn_odds(params))


def purchase_flag(expected: Column, threshold: float = 1.0) -> Column:
    """Return 1 if expected purchases exceed ``threshold``, else 0 (including for null and NaN)."""
    return F.when(nan_to_null(expected) > threshold, 1).otherwise(0)
