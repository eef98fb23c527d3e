"""Weak supervision: training without ground truth, from noisy labelers that may abstain.

Both the label model and the logistic regression are fitted on *patterns*: distinct combinations of
votes and features, with their counts. Spark aggregates these over the full dataset, and the number
of patterns does not grow with its size.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.network import sigmoid

# The prior on labeler accuracy is equivalent to 17 correct votes out of 20.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def log_odds(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Uses the model of Dawid and Skene (1979) with one accuracy per labeler. Errors are assumed
    conditionally independent given the true label, so agreement with others indicates reliability.

    Args:
        votes: one row per pattern, with +1 (positive), -1 (negative) or 0 (abstain) per labeler.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, accuracies)
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        estimate = (correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    return sigmoid(votes @ log_odds(accuracies))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft targets, with a unit Gaussian prior around ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() >= _TOLERANCE:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
