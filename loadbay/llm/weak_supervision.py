"""Weak supervision from labeler votes: a label model fitted by expectation-maximization, and a final classifier."""

from __future__ import annotations

import numpy as np

# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
PRIOR_VOTES = 10

# Cap the estimated accuracy so that no labeler is treated as always correct.
_MAX_ACCURACY = 0.99


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from labeler agreement (Dawid and Skene, 1979).

    `votes` has one row per pattern of 1 (positive), -1 (negative) and 0 (abstain), and `counts` holds each pattern's
    frequency. Estimates start from the accuracies in `priors`, and each error rate is capped at twice its prior. A labeler
    meant to override the others disagrees with them by design, and would otherwise be estimated as unreliable.
    """
    accuracies = priors
    for _ in range(max_iterations):
        posterior = sigmoid(votes @ logit(accuracies))[:, None]
        correct_counts = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        updated = (correct_counts + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = updated.clip(2 * priors - 1, _MAX_ACCURACY)
        if np.allclose(previous, accuracies, atol=1e-7, rtol=0):
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float = 2.0,
    num_iterations: int = 150,
) -> np.ndarray:
    """Fit logistic regression weights to soft `targets`, with an L2 `penalty` centered on `initial_weights`.

    Each row of `features` holds the indices of the weights that sum to an example's log odds. Updates use a diagonal
    bound on the curvature, so every step lowers the loss and there is no learning rate to tune.
    """
    weights = initial_weights.copy()
    features_per_example = features.shape[1]
    active, positions = np.unique(features, return_inverse=True)
    curvature = (
        np.bincount(positions.ravel(), minlength=len(active)) * features_per_example / 4
        + penalty
    )
    for _ in range(num_iterations):
        errors = np.repeat(
            sigmoid(weights[features].sum(axis=1)) - targets, features_per_example
        )
        gradient = np.bincount(positions.ravel(), errors, len(active)) + penalty * (
            weights[active] - initial_weights[active]
        )
        weights[active] -= gradient / curvature
    return weights
