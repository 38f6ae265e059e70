"""Soft clustering with a Gaussian mixture model, fitted by expectation-maximisation (EM).

Most EM steps run on a summary of the points, where they are very cheap. Spark then refines the model on
the full dataset, with one aggregation per step, until the likelihood converges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from incident_atlas.clustering.assignment import vector_sql
from incident_atlas.clustering.batches import (
    as_matrix,
    squared_distances,
    sum_over_batches,
)
from incident_atlas.clustering.lloyd import DEFAULT_K, Points
from incident_atlas.clustering.summary import Summary, summarize
from incident_atlas.functions.draws import DEFAULT_SEED

MIN_VARIANCE = 1e-4
# A cell holding at least this fraction of all points is a candidate for its own component.
_SPIKE_SHARE = 0.01


@dataclass(frozen=True, eq=False)
class Mixture:
    """The weight, mean and covariance matrix of each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def moments(self, points: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute additive sufficient statistics from weighted points, one row per component (E-step).

        Each row holds the component's total responsibility, its hard-assignment count, its contribution to the
        log-likelihood, and the first and second moments about its current mean.
        """
        offsets = points.T - self.means[:, :, None]
        cholesky_factors = np.linalg.cholesky(self.covariances)
        log_coeffs = (
            np.log(self.weights)
            - np.linalg.slogdet(2 * np.pi * self.covariances).logabsdet / 2
        )
        log_probs = (
            log_coeffs[:, None]
            - np.square(np.linalg.inv(cholesky_factors) @ offsets).sum(axis=1) / 2
        )
        scaled_probs = np.exp(log_probs - log_probs.max(axis=0))
        responsibilities = scaled_probs * (counts / scaled_probs.sum(axis=0))
        weighted_offsets = offsets * responsibilities[:, None, :]
        return np.column_stack(
            [
                responsibilities.sum(axis=1),
                np.bincount(log_probs.argmax(axis=0), counts, len(log_probs)),
                responsibilities
                @ (log_probs.max(axis=0) + np.log(scaled_probs.sum(axis=0))),
                weighted_offsets.sum(axis=2),
                (weighted_offsets @ offsets.mT).reshape(len(log_probs), -1),
            ]
        )

    def improved(self, moments: np.ndarray, ridge: float) -> "Mixture":
        """Re-estimate the mixture from ``moments`` (M-step), adding ``ridge`` to every variance."""
        n_features = self.means.shape[1]
        soft_counts = moments[:, 0] + 1e-9
        shifts = moments[:, 3 : 3 + n_features] / soft_counts[:, None]
        second_moments = (
            moments[:, 3 + n_features :].reshape(self.covariances.shape)
            / soft_counts[:, None, None]
        )
        # The small margin keeps eigenvalues above the ridge despite floating-point error.
        reg_covar = ridge * (1 + 1e-9) + 1e-12 * np.linalg.trace(second_moments)
        covariances = (
            second_moments
            - shifts[:, :, None] * shifts[:, None, :]
            + reg_covar[:, None, None] * np.eye(n_features)
        )
        return Mixture(
            soft_counts / soft_counts.sum(), self.means + shifts, covariances
        )


@dataclass(frozen=True, eq=False)
class MixtureFit:
    """A fitted mixture, the hard-assignment count of each component, and the mean log-likelihood per point.

    ``converged`` is true if the last step improved the log-likelihood by less than the convergence threshold.
    """

    mixture: Mixture
    sizes: np.ndarray
    log_likelihood: float
    converged: bool


def fit_mixture(
    points: Points,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> MixtureFit:
    """Fit ``k`` components, stopping when a step improves the mean log-likelihood by less than ``tolerance``.

    Raises ``ValueError`` if EM does not converge within ``max_steps`` on the full dataset.
    """
    summary = summarize(points, k)
    if not len(summary):
        raise ValueError("there are no points to fit a mixture to")
    n_features = len(points.features)
    vectors_df = points.frame.selectExpr(
        f"{vector_sql(points.features)} AS point", f"{points.weight_sql} AS n"
    )

    def compute_moments(mixture: Mixture) -> np.ndarray:
        return sum_over_batches(
            vectors_df,
            lambda batch: mixture.moments(
                as_matrix(batch["point"], n_features), batch["n"].to_numpy()
            ),
            (k, 3 + n_features + n_features**2),
        )

    start = _fit_summary(summary, k, seed, tolerance / 10, max_steps)
    fit = _run_em(start, compute_moments, MIN_VARIANCE, tolerance, max_steps)
    if not fit.converged:
        raise ValueError(f"the mixture has not settled after {max_steps} steps")
    return fit


def _run_em(
    mixture: Mixture,
    compute_moments: Callable[[Mixture], np.ndarray],
    ridge: float,
    tolerance: float,
    max_steps: int,
) -> MixtureFit:
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        moments = compute_moments(mixture)
        log_likelihood = moments[:, 2].sum() / moments[:, 1].sum()
        fit = MixtureFit(
            mixture,
            moments[:, 1].astype(np.int64),
            log_likelihood,
            log_likelihood - prev_log_likelihood < tolerance,
        )
        if fit.converged:
            break
        mixture = mixture.improved(moments, ridge)
        prev_log_likelihood = fit.log_likelihood
    return fit


def _fit_summary(
    summary: Summary, k: int, seed: int, tolerance: float, max_steps: int
) -> Mixture:
    """Keep the better of two starts, then try its lightest component on each spike, such as one busy address."""
    total_weight = summary.weights.sum()
    n_features = summary.means.shape[1]
    # At this stage, no component may have less variance than points distributed uniformly within their cells.
    ridge = MIN_VARIANCE + summary.hidden.sum() / (3 * n_features * total_weight)

    def fit_best(starts: list[Mixture]) -> Mixture:
        compute_moments = partial(
            Mixture.moments, points=summary.means, counts=summary.weights
        )
        fits = (
            _run_em(start, compute_moments, ridge, tolerance, max_steps)
            for start in starts
        )
        return max(fits, key=lambda fit: fit.log_likelihood).mixture

    best = fit_best(
        [
            _init_from_kmeans(summary, k, seed, ridge),
            _init_with_background(summary, k, seed, ridge),
        ]
    )
    for cell in np.argsort(-summary.weights, kind="stable")[: k // 2]:
        if summary.weights[cell] >= _SPIKE_SHARE * total_weight:
            best = fit_best(
                [best, _relocate_lightest_component(best, summary.means[cell], ridge)]
            )
    return best


def _init_from_kmeans(summary: Summary, k: int, seed: int, ridge: float) -> Mixture:
    centroids = summary.best_centres(min(k, len(summary)), seed, attempts=4)
    return _init_from_centroids(
        np.resize(centroids, (k, centroids.shape[1])), summary, ridge
    )


def _init_with_background(summary: Summary, k: int, seed: int, ridge: float) -> Mixture:
    """Sample means by weight, with one broad component for outliers, which k-means would give a centroid each."""
    probabilities = summary.weights / summary.weights.sum()
    mixture = _init_from_centroids(
        np.random.default_rng(seed).choice(summary.means, k, p=probabilities),
        summary,
        ridge,
    )
    return _relocate_lightest_component(
        mixture, summary.mean, ridge + summary.scatter.max() / summary.weights.sum()
    )


def _init_from_centroids(
    centroids: np.ndarray, summary: Summary, ridge: float
) -> Mixture:
    """Create equal-weight spherical components, scaled by the median distance from a cell to its nearest centroid."""
    k, n_features = centroids.shape
    variance = (
        ridge
        + np.median(squared_distances(summary.means, centroids).min(axis=1))
        / n_features
    )
    return Mixture(
        np.full(k, 1 / k), centroids, np.tile(variance * np.eye(n_features), (k, 1, 1))
    )


def _relocate_lightest_component(
    mixture: Mixture, point: np.ndarray, variance: float
) -> Mixture:
    means = mixture.means.copy()
    covariances = mixture.covariances.copy()
    min_weight_idx = mixture.weights.argmin()
    means[min_weight_idx], covariances[min_weight_idx] = point, variance * np.eye(
        len(point)
    )
    return Mixture(mixture.weights, means, covariances)
