"""Positive-unlabelled (PU) learning for a linear classifier."""

import numpy as np

from incident_atlas.llm.logistic import fit_logistic, sigmoid

TRAINING_STEPS = 400
# Failure probability of the confidence bound used to estimate the class prior.
_CONFIDENCE_DELTA = 0.01
_LEARNING_RATE = 0.1
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


def fit_ranking(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive-vs-unlabelled classifier whose weights rank examples by how likely they are to be positive."""
    sizes = [len(positives), len(unlabelled)]
    sample_weights = np.repeat([min(sizes) / size for size in sizes], sizes)
    features = np.vstack([positives, unlabelled])
    return fit_logistic(
        features,
        np.repeat([1.0, 0.0], sizes),
        sample_weights,
        np.zeros(features.shape[1]),
        pull=10.0,
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data from two score histograms, highest-scoring bin first.

    Nearly all top-scoring examples are positive, so the ratio of unlabelled to positive tail mass approximates the
    prior. The threshold is chosen to minimise the upper confidence bound on that ratio (Garg et al., 2021).
    """
    tail_p = np.cumsum(positive_hist) / positive_hist.sum()
    tail_u = np.cumsum(unlabelled_hist) / unlabelled_hist.sum()
    tail_p, tail_u = tail_p[tail_p > 0], tail_u[tail_p > 0]
    uncertainty = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / 2) * (
        positive_hist.sum() ** -0.5 + unlabelled_hist.sum() ** -0.5
    )
    best_bin = np.argmin((tail_u + uncertainty) / tail_p)
    return float(np.clip(tail_u[best_bin] / tail_p[best_bin], 0.01, 1.0))


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> float:
    """Return the non-negative PU risk under sigmoid loss.

    The negative-class risk is the loss on unlabelled examples minus the positives' contribution, clipped at zero.
    """
    mean_score_p = sigmoid(positives @ weights).mean()
    mean_score_u = sigmoid(unlabelled @ weights).mean()
    return prior * (1 - mean_score_p) + max(0.0, mean_score_u - prior * mean_score_p)


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise ``non_negative_risk`` with Adam (Kiryo et al., 2017). The first feature must be constant 1.

    A negative-class risk below zero indicates overfitting, so in that case the step pushes it back towards zero.
    Returns the weights with the lowest objective across all ``TRAINING_STEPS``.
    """
    weight_decay = np.full(positives.shape[1], 0.05 / len(positives))
    weight_decay[0] = 0

    def objective(weights: np.ndarray) -> float:
        return (
            non_negative_risk(weights, positives, unlabelled, prior)
            + weight_decay @ weights**2 / 2
        )

    def score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probs = sigmoid(features @ weights)
        return probs.mean(), (probs * (1 - probs)) @ features / len(features)

    weights = first_moment = second_moment = np.zeros(positives.shape[1])
    weight_history = []
    for step in range(1, TRAINING_STEPS + 1):
        (mean_score_p, grad_p), (mean_score_u, grad_u) = score_and_grad(
            positives, weights
        ), score_and_grad(unlabelled, weights)
        negative_risk_grad = grad_u - prior * grad_p
        is_overfitting = mean_score_u < prior * mean_score_p
        grad = weight_decay * weights + (
            -negative_risk_grad
            if is_overfitting
            else negative_risk_grad - prior * grad_p
        )
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
        second_moment = (
            _SCALE_MOMENTUM * second_moment + (1 - _SCALE_MOMENTUM) * grad**2
        )
        grad_rms = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8
        weights = (
            weights - _LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / grad_rms
        )
        weight_history.append(weights)
    return min(weight_history, key=objective)
