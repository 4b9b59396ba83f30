"""Weak supervision from noisy votes (Dawid and Skene, 1979; Ratner et al., 2016).

The label model and the classifier need no ground truth, only the count of each combination of votes
and features. Spark aggregates these over the whole corpus, and the number of combinations does not
grow with corpus size.
"""

import numpy as np

PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 50
RELIABILITY_RANGE = (0.55, 0.99)
PRIOR_PRECISION = 5.0

_MAX_STEPS = 500
_TOLERANCE = 1e-9


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds; the inverse of :func:`logistic`."""
    return np.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one column per labeler with values 1, -1 or 0 (abstain). Labelers are assumed to
    make independent errors and be better than chance. One that always abstains keeps the prior.
    """
    # Examples with a single vote carry no information about accuracy and only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = logistic(votes @ log_odds(reliabilities))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = (correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities, previous = updated.clip(*RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to the soft labels and return vote weights, then feature weights.

    Each example is included once with its votes and once with them masked. Otherwise the classifier
    would just reproduce the label model and learn nothing for cases where all labelers abstain.
    Features apply only where votes are absent or conflicting, so no number of benign examples with
    similar features can override an unopposed vote.
    """
    vote_weights = log_odds(reliabilities)
    undecided = (votes > 0).any(axis=1, keepdims=True) == (votes < 0).any(
        axis=1, keepdims=True
    )
    return _fit_logistic(
        np.block([[votes, features * undecided], [np.zeros_like(votes), features]]),
        np.tile(logistic(votes @ vote_weights), 2),
        np.tile(counts / 2, 2),
        prior=np.pad(vote_weights, (0, features.shape[1])),
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft targets, with L2 regularization towards ``prior``.

    Updates use Böhning's bound on the Hessian, so each step decreases the loss.
    """
    hessian_bound = features.T @ (
        features * counts[:, None]
    ) / 4 + PRIOR_PRECISION * np.eye(len(prior))
    inverse = np.linalg.inv(hessian_bound)
    weights = prior.copy()
    for _ in range(_MAX_STEPS):
        residuals = counts * (logistic(features @ weights) - targets)
        step = inverse @ (features.T @ residuals + PRIOR_PRECISION * (weights - prior))
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
