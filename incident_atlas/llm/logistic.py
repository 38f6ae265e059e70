"""Logistic regression on a small matrix, such as a table of counts or a bounded sample."""

import numpy as np

_TOLERANCE = 1e-9


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logit(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
    pull: float = 1.0,
) -> np.ndarray:
    """Fit weights to ``targets`` in [0, 1], with L2 regularization of strength ``pull`` toward ``initial_weights``.

    Uses Newton's method with backtracking, halving each step until it no longer increases the loss.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return counts @ (
            np.logaddexp(0, margins) - targets * margins
        ) + pull / 2 * np.sum((weights - initial_weights) ** 2)

    weights, current_loss = initial_weights, loss(initial_weights)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (
            weights - initial_weights
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + pull * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while (new_loss := loss(weights - step)) > current_loss:
            step /= 2
        if current_loss - new_loss <= _TOLERANCE * (1 + current_loss):
            return weights - step
        weights, current_loss = weights - step, new_loss
