"""Weak supervision from labeling functions that vote +1, -1 or 0 (abstain), without ground truth labels.

Both models are fitted to counts of distinct vote or feature patterns. These counts summarise the whole
corpus, and their number is bounded by the labeling functions and features, not by the data volume.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of a labeling function, and the weight of that prior as a number of votes.
PRIOR_ACCURACY = 0.8
PRIOR_PSEUDO_COUNT = 20
# Labeling functions are assumed to be better than random, which also determines the positive class.
ACCURACY_RANGE = (0.55, 0.99)
MAX_ITERATIONS = 500
TOLERANCE = 1e-9


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, class_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and the probability that each row of `votes` is positive.

    Uses expectation-maximisation (Dawid and Skene, 1979), alternating between weighting the votes by
    accuracy and re-estimating the accuracies from the resulting soft labels. `class_prior` is the
    probability that a row without votes is positive.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_ITERATIONS):
        soft_labels = _sigmoid(_logit(class_prior) + votes @ _logit(accuracies))
        correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (correct + PRIOR_ACCURACY * PRIOR_PSEUDO_COUNT) / (
            counts @ (votes != 0) + PRIOR_PSEUDO_COUNT
        )
        accuracies, previous_accuracies = np.clip(estimate, *ACCURACY_RANGE), accuracies
        if np.abs(accuracies - previous_accuracies).max() < TOLERANCE:
            break
    return accuracies, soft_labels


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.05,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to `soft_labels` with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(score / 2))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
