"""Model selection across k-means runs with different initializations or numbers of clusters."""

from collections.abc import Mapping

import numpy as np

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Fit, Points, StopRule, fit_lloyd_multi_start
from incident_atlas.clustering.variants import Scale

# Relative tolerance for treating two costs as equal.
_COST_TOLERANCE = 1e-9


def fit_each(
    points: Points,
    initializations: Mapping[str, Centroids],
    stop: StopRule = StopRule(),
) -> dict[str, Fit]:
    """Fit k-means from each named initialization, sharing scans across runs."""
    return dict(
        zip(
            initializations,
            fit_lloyd_multi_start(points, list(initializations.values()), stop),
        )
    )


def select_best_fit(fits: Mapping[str, Fit]) -> Fit:
    """Return the lowest-cost fit, breaking ties by ascending name."""
    return fits[min(sorted(fits), key=lambda name: fits[name].cost)]


def compare_initializations(fits: Mapping[str, Fit]) -> list[dict]:
    """Return one record per run, with ``is_best`` set for all runs that reached the lowest cost."""
    min_cost = select_best_fit(fits).cost
    return [
        _summarize_fit(name, fit)
        | {"is_best": fit.cost <= min_cost * (1 + _COST_TOLERANCE)}
        for name, fit in fits.items()
    ]


def compare_k_values(fits: Mapping[str, Fit], scale: Scale) -> list[dict]:
    """Return one record per run, with its share of explained variance and its Calinski-Harabasz variance ratio."""
    total_ss = scale.count * float(scale.variances.sum())
    rows = [_summarize_fit(name, fit) for name, fit in fits.items()]
    for row in rows:
        cost, k_used = row["cost"], row["k_used"]
        has_ratio = cost > 0 and 1 < k_used < scale.count
        row["explained_share"] = max(1 - cost / total_ss, 0.0) if total_ss else None
        row["variance_ratio"] = (
            ((total_ss - cost) / (k_used - 1)) / (cost / (scale.count - k_used))
            if has_ratio
            else None
        )
    return rows


def _summarize_fit(name: str, fit: Fit) -> dict:
    k = len(fit.centroids)
    k_used = int(np.count_nonzero(fit.last.sizes))
    return {
        "set_name": name,
        "k": k,
        "k_used": k_used,
        "n_empty": k - k_used,
        "passes": len(fit.passes),
        "converged": fit.converged,
        "cost": fit.cost,
    }
