"""Train a span classifier from noisy labeler votes using data programming (Ratner et al., 2016).

Expectation-maximisation estimates each labeler's accuracy when it does not abstain (Dawid and Skene, 1979). This gives
every candidate a soft label, which is 0 if no labeler votes positive. A logistic regression is then trained on the soft
labels, with the candidate's kind and context features as additional inputs.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from incident_atlas.llm.logistic import fit_logistic, logit, sigmoid
from incident_atlas.llm.pii.candidates import KINDS
from incident_atlas.llm.pii.labelers import LABELERS, CONTEXT_FEATURES

# The untrained model's PII probability when all labelers abstain or their votes tie.
DEFAULT_PRIOR = 0.3
# Prior accuracy of each labeler and its pseudo-count. The prior also prevents label switching.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Clip reliabilities so that no labeler is treated as worse than chance or becomes impossible to outvote.
_RELIABILITY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with estimated ``reliabilities`` by labeler name and logistic regression ``weights``."""

    reliabilities: Mapping[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, counts: Mapping[tuple[int, ...], int]) -> Self:
        """Fit the classifier from candidate counts per feature pattern."""
        patterns = np.array(list(counts), int).reshape(
            -1, 1 + len(LABELERS) + len(CONTEXT_FEATURES)
        )
        sample_weights = np.array(list(counts.values()), float)
        votes = patterns[:, 1 : 1 + len(LABELERS)]
        reliabilities = estimate_reliabilities(votes, sample_weights)
        log_odds = votes @ logit(reliabilities)
        soft_labels = np.where((votes > 0).any(axis=1), sigmoid(log_odds), 0.0)
        # Initialise the regression from the weighted vote and regularise towards it.
        initial_weights = np.concatenate(
            [
                [logit(DEFAULT_PRIOR)],
                logit(reliabilities),
                np.zeros(len(CONTEXT_FEATURES) + len(KINDS)),
            ]
        )
        weights = fit_logistic(
            _build_feature_matrix(patterns),
            soft_labels,
            sample_weights,
            initial_weights,
        )
        return cls(
            {
                labeler.__name__: float(accuracy)
                for labeler, accuracy in zip(LABELERS, reliabilities)
            },
            weights,
        )

    def probability(self, pattern: tuple[int, ...]) -> float:
        return float(
            sigmoid(_build_feature_matrix(np.array([pattern])) @ self.weights)[0]
        )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies with expectation-maximisation. Row ``i`` represents ``counts[i]`` candidates.

    Class priors are equal here, so rows with fewer than two votes are uninformative and are excluded.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        p_pii = sigmoid(votes @ logit(reliabilities))
        n_correct = (
            (counts * p_pii) @ (votes > 0)
            + (counts * (1 - p_pii)) @ (votes < 0)
            + PRIOR_RELIABILITY * PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(
            n_correct / (counts @ (votes != 0) + PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities


def _build_feature_matrix(patterns: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            np.ones((len(patterns), 1)),
            patterns[:, 1:],
            patterns[:, :1] == np.arange(len(KINDS)),
        ]
    )
