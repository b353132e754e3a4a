"""Naive NumPy reference implementations for testing the model jobs."""

import numpy as np


def design_matrix(rows: list[dict], features) -> np.ndarray:
    return np.array([[1.0, *(float(row[name]) for name in features)] for row in rows])


def probabilities(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -design @ weights))


def penalised_loss(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the summed log loss plus an L2 penalty that excludes the intercept, ``weights[0]``."""
    log_odds = design @ weights
    return (
        np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        + np.sum(weights[1:] ** 2) / 2
    )


def fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimise ``penalised_loss``, using Newton's method."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = probabilities(design, weights)
        gradient = design.T @ (probs - labels) + penalty @ weights
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair. Ties count as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.mean(np.sign(scores[labels][:, None] - scores[~labels])) + 1) / 2
