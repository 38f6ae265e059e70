"""Fit models from a summary of the points, using far fewer scans than iterating on the full dataset."""

import numpy as np

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import (
    DEFAULT_K,
    IterationResult,
    Points,
    StopRule,
    fit_lloyd,
    one_pass,
)
from incident_atlas.clustering.summary import summarize
from incident_atlas.clustering.variants import reseed_empty_clusters
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import quoted


def build_coreset(
    points: Points, size: int = 1000, k: int = DEFAULT_K
) -> list[tuple[np.ndarray, float]]:
    """Return at most ``size`` weighted points that approximate the full dataset's cost for up to ``k`` centroids.

    Each entry is the mean and count of a compact region, so the total weight is preserved exactly. A downsampled summary
    is only used to locate the regions; a full scan then counts and averages the points nearest to each.
    """
    summary = summarize(points, k)
    regions = summary.divided(size) if len(summary) else []
    if not summary.thinned:
        return [(region.mean, region.weights.sum()) for region in regions]
    result = one_pass(points, Centroids.numbered([region.mean for region in regions]))
    return [(mean, float(n)) for mean, n in zip(result.after.points, result.sizes) if n]


def approximate_kmeans(
    points: Points, start: Centroids, stop: StopRule = StopRule()
) -> IterationResult:
    """Run k-means on the summary and score it on all points. Read the result with ``IterationResult.scores``.

    A downsampled summary only refines the initial centroids; k-means then runs on all points until ``stop`` is met.
    """
    summary = summarize(points, len(start))
    refined_centroids = start.moved_to(summary.settle(start.points, stop))
    return one_pass(
        points,
        (
            fit_lloyd(points, refined_centroids, stop).centroids
            if summary.thinned
            else refined_centroids
        ),
    )


def auto_init_kmeans(
    points: Points,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    least_gain: float = 1e-3,
    max_passes: int = 100,
) -> IterationResult:
    """Fit ``k`` clusters with automatic initialization. Read the result with ``IterationResult.scores``.

    Several initializations are evaluated on the summary. The best is refined on all points until no cluster is empty
    and another update would reduce the cost by at most the fraction ``least_gain``. Raises ``ValueError`` if that takes
    more than ``max_passes`` iterations.
    """
    centroids = Centroids.numbered(
        sorted(summarize(points, k).best_centres(k, seed).tolist())
    )
    position_key = f"struct({', '.join(map(quoted, points.features))})"
    for _ in range(max_passes):
        result = one_pass(points, centroids)
        if (
            result.sizes.all()
            and result.costs.sum() >= (1 - least_gain) * result.scatter.sum()
        ):
            return result
        centroids = reseed_empty_clusters(points, result, position_key).after
    raise ValueError(f"the clusters have not settled after {max_passes} passes")
