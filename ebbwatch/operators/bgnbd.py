"""Fit the BG/NBD model by penalised maximum likelihood and score customers with it.

Time is scaled by the maximum tenure M, and s = alpha/M. With D = ln((s+T)/(s+t)), a customer's
log-likelihood is::

    sum over k < x of ln((r+k)(b+k)/(a+b+k))                              frequency term
    + r ln(s) - (r+x) ln(s+T) + ln(1 + a/(b+x-1) * exp((r+x) D))          timing term

The frequency term needs only a histogram of customers by frequency, whose size is bounded by the
length of the observation period. The timing term and its derivatives are summed in Spark, with one
aggregation per Newton step. That aggregation covers all groups, starting points and step lengths,
so a fit takes five to ten passes over the distinct (x, t, T) histories.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.bgnbd import (
    BgNbdParams,
    churn_probability,
    expected_purchases,
    purchase_flag,
)
from ebbwatch.operators.rfm import MODEL_INPUTS
from ebbwatch.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    create_small_dataframe,
)

PENALIZER = 0.01
HORIZON_WEEKS = 12
PREDICTIONS = ("churn_probability", "expected_purchases", "predicted_purchase")
SCORE_COLUMNS = ("customer_id", *MODEL_INPUTS, *PREDICTIONS)

MAX_PASSES = 100
MAX_FREQUENCY_COUNTS = 1_000_000
LOSS_TOLERANCE = 1e-10
STEP_LENGTHS = (0.25, 1.0, 2.0, 4.0)

# Initial (a, b) for the optimizer.
TYPICAL_DROPOUT = (0.5, 2.0)
# For a small group with no apparent churn, the loss can be even lower in the limit a/b = b = 0.
# A second optimizer fixes (a, b) at these values, which approximate that limit.
NO_DROPOUT = (1e-20, 1e-6)

# Computed per history and trial point: the churn log-odds u and the churn probability p.
_SHARED_TERMS = (
    {
        "to_last": "s + recency / scale",
        "to_end": "s + tenure / scale",
        "rx": "r + frequency",
    },
    {
        "silence": "ln(to_end / to_last)",
        "silence_s": "1 / to_end - 1 / to_last",
        "bx": "b + greatest(frequency - 1, 0)",
    },
    {"u": "if(frequency > 0, ln(a / bx) + rx * silence, double('-inf'))"},
    {"p": "1 / (1 + exp(-u))"},
)
_TIMING_LOSS_SQL = "r * ln(s) - rx * ln(to_end) + greatest(u, 0) + log1p(exp(-abs(u)))"
# Derivatives of u and the non-u terms w.r.t. ln(r), ln(s), ln(a) and ln(b). Omitted entries are 0.
_ODDS_DERIVATIVES = {
    "r": "r * silence",
    "s": "s * rx * silence_s",
    "a": "1",
    "b": "-b / bx",
    "rr": "r * silence",
    "rs": "r * s * silence_s",
    "ss": "s * rx * silence_s * (1 - s / to_end - s / to_last)",
    "bb": "b / bx * (b / bx - 1)",
}
_PLAIN_DERIVATIVES = {
    "r": "r * ln(s / to_end)",
    "s": "r - rx * s / to_end",
    "rr": "r * ln(s / to_end)",
    "rs": "r * (1 - s / to_end)",
    "ss": "rx * s / to_end * (s / to_end - 1)",
}


class ConvergenceError(RuntimeError):
    """Raised when the fit fails to converge to a minimum."""


class BgNbdFit(NamedTuple):
    """A fitted model, with ``alpha`` in weeks and the loss on the scaled time axis."""

    customers: int
    max_tenure: float
    params: BgNbdParams
    loss: float

    def summary(self) -> dict[str, float]:
        """Return the population statistics, parameters and loss as a flat dict."""
        stats = {"customers": self.customers, "max_tenure": self.max_tenure}
        return {**stats, **self.params._asdict(), "loss": self.loss}


FIT_SCHEMA = "customers bigint, max_tenure double, r double, alpha double, a double, b double, loss double"


class _LossEvaluation(NamedTuple):
    """The loss, gradient and Hessian at one value of ln(r, s, a, b)."""

    position: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


class _PopulationStats:
    """Summary statistics of one customer group, used for the frequency term of the loss."""

    def __init__(self, frequency_rows: Sequence[Row], penalizer: float):
        counts = np.bincount(
            [row.frequency for row in frequency_rows],
            [row.customers for row in frequency_rows],
        )
        self.customers = sum(row.customers for row in frequency_rows)
        self.max_tenure = max(row.max_tenure for row in frequency_rows)
        self.share_above = 1 - np.cumsum(counts)[:-1] / self.customers
        self.penalizer = penalizer
        mean_recency = sum(row.buying_weeks for row in frequency_rows) / self.customers
        if not (mean_recency > 0 and self.share_above.size):
            raise ValueError("the model cannot be fitted without a repeat purchase")
        self.mean_gap = mean_recency / self.share_above.sum() / self.max_tenure

    def point(
        self, position: np.ndarray, timing_sums: Sequence[float]
    ) -> _LossEvaluation:
        """Evaluate the loss from Spark's timing sums, the frequency term and the L2 penalty."""
        params = np.exp(position)
        means = np.array(timing_sums) / self.customers
        log_lik = means[0]
        gradient = means[1:5]
        hessian = np.zeros((4, 4))
        hessian[np.triu_indices(4)] = means[5:]
        hessian += np.triu(hessian, 1).T
        k = np.arange(self.share_above.size)
        # The factors r+k and b+k are in the likelihood's numerator; a+b+k is in its denominator.
        for sign, mask in ((1, [1, 0, 0, 0]), (1, [0, 0, 0, 1]), (-1, [0, 0, 1, 1])):
            masked = params * mask
            factors = masked.sum() + k
            weights = sign * self.share_above
            term_grad = masked * (weights @ (1 / factors))
            log_lik += weights @ np.log(factors)
            gradient += term_grad
            hessian += np.diag(term_grad) - np.outer(masked, masked) * (
                weights @ factors**-2
            )
        penalty = self.penalizer * params**2
        return _LossEvaluation(
            position,
            penalty.sum() - log_lik,
            2 * penalty - gradient,
            np.diag(4 * penalty) - hessian,
        )


@dataclass
class _NewtonOptimizer:
    """Damped Newton optimizer for one starting point; updates the first ``free`` parameters."""

    group: Hashable
    trials: list[np.ndarray]
    free: int = 4
    damping: float = 1.0
    best: _LossEvaluation | None = None

    def advance(self, evaluations: Sequence[_LossEvaluation]) -> None:
        """Update the best point and set the next trial points, or clear them on convergence."""
        best_loss = self.best.loss if self.best else np.inf
        improved = [point for point in evaluations if point.loss < best_loss]
        if improved:
            self.best, self.damping = min(improved, key=lambda point: point.loss), 1.0
        elif self.best:
            self.damping /= 32
        else:
            raise ConvergenceError("the likelihood of these customers is not finite")
        step = self._newton_step()
        expected_decrease = -self.best.gradient @ step
        position = self.best.position
        if expected_decrease > LOSS_TOLERANCE:
            self.trials = [
                position + step * length * self.damping for length in STEP_LENGTHS
            ]
        else:
            self.trials = []
            if np.abs(step).max() < 1e-3:
                self.best = self.best._replace(position=position + step)

    def _newton_step(self) -> np.ndarray:
        """Return a descent step in log space, clipped to [-1, 1] along each Hessian eigenvector."""
        free = slice(self.free)
        eigvals, eigvecs = np.linalg.eigh(self.best.hessian[free, free])
        lengths = (
            eigvecs.T @ self.best.gradient[free] / np.maximum(np.abs(eigvals), 1e-12)
        )
        return np.pad(-eigvecs @ np.clip(lengths, -1, 1), (0, 4 - self.free))


def _timing_aggregate() -> str:
    """Build a SQL array of sums: the timing term, its gradient and its Hessian's upper triangle."""

    def derivative_sql(wrt: str) -> str:
        return (
            f"{_PLAIN_DERIVATIVES.get(wrt, 0)} + p * ({_ODDS_DERIVATIVES.get(wrt, 0)})"
        )

    hessian_terms = [
        f"{derivative_sql(i + j)} + p * (1 - p) * ({_ODDS_DERIVATIVES[i]}) * ({_ODDS_DERIVATIVES[j]})"
        for i, j in combinations_with_replacement("rsab", 2)
    ]
    terms = [_TIMING_LOSS_SQL, *map(derivative_sql, "rsab"), *hessian_terms]
    return f"array({', '.join(f'sum(customers * ({term}))' for term in terms)})"


def _evaluate_loss(
    histories: DataFrame,
    populations: dict[Hashable, _PopulationStats],
    trials: Sequence[tuple[Hashable, np.ndarray]],
) -> list[_LossEvaluation]:
    """Evaluate the loss for each (group, position) in a single pass over the histories."""
    group_type = histories.schema["model"].dataType.simpleString()
    trials_df = create_small_dataframe(
        histories.sparkSession,
        [
            (group, trial_id, populations[group].max_tenure, *np.exp(position))
            for trial_id, (group, position) in enumerate(trials)
        ],
        f"model {group_type}, trial int, scale double, r double, s double, a double, b double",
    )
    terms = histories.join(broadcast_if_small(trials_df, len(trials)), "model")
    for exprs in _SHARED_TERMS:
        terms = terms.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
    timing_sums = dict(
        terms.groupBy("trial").agg(F.expr(_timing_aggregate())).collect()
    )
    return [
        populations[group].point(position, timing_sums[trial_id])
        for trial_id, (group, position) in enumerate(trials)
    ]


def _collect_population_stats(
    histories: DataFrame, penalizer: float
) -> dict[Hashable, _PopulationStats]:
    counts = histories.groupBy("model", "frequency").agg(
        F.sum("customers").alias("customers"),
        F.max("tenure").alias("max_tenure"),
        F.sum(F.col("customers") * F.col("recency")).alias("buying_weeks"),
    )
    rows_by_group = defaultdict(list)
    for row in collect_bounded(
        counts, MAX_FREQUENCY_COUNTS, "customers per group and frequency"
    ):
        rows_by_group[row.model].append(row)
    return {
        group: _PopulationStats(rows, penalizer)
        for group, rows in rows_by_group.items()
    }


def _init_optimizers(
    group: Hashable, population: _PopulationStats
) -> list[_NewtonOptimizer]:
    def initial_position(dropout: tuple[float, float]) -> np.ndarray:
        return np.log([2.0, 2.0 * population.mean_gap, *dropout])

    return [
        _NewtonOptimizer(group, [initial_position(TYPICAL_DROPOUT)]),
        _NewtonOptimizer(group, [initial_position(NO_DROPOUT)], free=2),
    ]


def bgnbd_fit_by(
    rfm: DataFrame,
    group_col: str,
    penalizer: float = PENALIZER,
    max_passes: int = MAX_PASSES,
) -> dict[Hashable, BgNbdFit]:
    """Fit one model per non-null value of ``group_col``, such as a country or a cutoff date."""
    inputs = rfm.select(
        F.col(group_col).alias("model"),
        F.col("frequency").cast("long"),
        "recency",
        "tenure",
    )
    histories = materialize(
        inputs.dropna()
        .groupBy("model", *MODEL_INPUTS)
        .agg(F.count("*").alias("customers"))
    )
    populations = _collect_population_stats(histories, penalizer)
    optimizers = [
        opt for item in populations.items() for opt in _init_optimizers(*item)
    ]

    passes = 0
    while active := [opt for opt in optimizers if opt.trials]:
        if passes == max_passes:
            raise ConvergenceError(f"the fit did not converge in {max_passes} passes")
        passes += 1
        trials = [(opt.group, position) for opt in active for position in opt.trials]
        evaluations = iter(_evaluate_loss(histories, populations, trials))
        for opt in active:
            opt.advance([next(evaluations) for _ in opt.trials])

    fits = {}
    for opt in sorted(optimizers, key=lambda opt: opt.best.loss):
        population = populations[opt.group]
        r, s, a, b = np.exp(opt.best.position).tolist()
        params = BgNbdParams(r, s * population.max_tenure, a, b)
        loss = float(opt.best.loss)
        fits.setdefault(
            opt.group,
            BgNbdFit(population.customers, population.max_tenure, params, loss),
        )
    return fits


def bgnbd_fit(
    rfm: DataFrame, penalizer: float = PENALIZER, max_passes: int = MAX_PASSES
) -> BgNbdFit | None:
    """Fit a single model to all customers, or return None if there are no customers."""
    pooled = rfm.withColumn("everyone", F.lit(0))
    return bgnbd_fit_by(pooled, "everyone", penalizer, max_passes).get(0)


def score_customers(
    rfm: DataFrame, params: BgNbdParams, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Add the churn probability, the purchases expected within ``weeks`` and the purchase flag."""
    scored = rfm.withColumns(
        {
            "churn_probability": churn_probability(params),
            "expected_purchases": expected_purchases(params, weeks),
        }
    )
    return scored.withColumn(
        "predicted_purchase", purchase_flag(F.col("expected_purchases"))
    )


def fit_and_score(
    rfm: DataFrame, weeks: int = HORIZON_WEEKS
) -> tuple[DataFrame, BgNbdFit | None]:
    """Fit a model and score the same customers. Empty input returns an empty DataFrame and None."""
    fit = bgnbd_fit(rfm)
    if fit is None:
        return (
            score_customers(rfm.limit(0), BgNbdParams(1.0, 1.0, 1.0, 1.0), weeks),
            None,
        )
    return score_customers(rfm, fit.params, weeks), fit
