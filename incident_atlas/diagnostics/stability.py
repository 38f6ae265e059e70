"""Assess cluster stability with the cluster-wise bootstrap of Hennig (2007)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import with_nearest_centroid
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import (
    DEFAULT_K,
    Fit,
    Points,
    StopRule,
    sample_incidents,
    fit_lloyd_multi_start,
)
from incident_atlas.functions.draws import DEFAULT_SEED, poisson_count, uniform_sql
from incident_atlas.operators.features import (
    ATTRIBUTES,
    CENTROID_COLUMNS,
    FEATURES,
    filter_complete,
    featurize,
)
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.operators.sampling import require_sample_size

# Conventional Jaccard thresholds: a cluster is recovered at or above the first, dissolved at or below the second.
RECOVERED_THRESHOLD = 0.75
DISSOLVED_THRESHOLD = 0.5

_SCHEMA = """cluster_id BIGINT, n BIGINT, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE, n_resamples INT,
             mean_jaccard DOUBLE, min_jaccard DOUBLE, n_recovered INT, n_dissolved INT, is_stable BOOLEAN"""


def cluster_stability(
    incidents_df: DataFrame,
    k: int = DEFAULT_K,
    resamples: int = 20,
    seed: int = DEFAULT_SEED,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Cluster the incidents and measure each cluster's stability on bootstrap resamples with new initializations.

    In each resample, a cluster is matched to the refitted cluster with the highest Jaccard similarity of members.
    ``n_resamples`` counts the resamples that contain any of its members. Resamples are represented as Poisson
    weights on each incident rather than copies of the data, so all fits share each scan.
    """
    incidents_df = filter_complete(incidents_df)
    initializations = _sample_initial_centroids(incidents_df, k, resamples, seed)
    with _build_bootstrap_points(incidents_df, resamples, seed).pinned() as points:
        base_fit, *refits = fit_lloyd_multi_start(points, initializations, stop)
        overlap = _compute_cluster_overlap(points, base_fit, refits)

    base_sizes = overlap.sum(axis=2, keepdims=True)
    refit_sizes = overlap.sum(axis=1, keepdims=True)
    max_jaccard = (overlap / np.maximum(base_sizes + refit_sizes - overlap, 1)).max(
        axis=2
    )
    has_members = base_sizes[:, :, 0] > 0
    rows = [
        row | _summarize_jaccard(max_jaccard[has_members[:, idx], idx])
        for idx, row in enumerate(base_fit.rows(CENTROID_COLUMNS))
    ]
    return create_small_dataframe(incidents_df.sparkSession, rows, _SCHEMA)


def _sample_initial_centroids(
    incidents_df: DataFrame, k: int, resamples: int, seed: int
) -> list[Centroids]:
    """Return the standard initialization for the base fit, then one per resample drawn from a shared larger sample."""
    sample = require_sample_size(
        sample_incidents(incidents_df, k * (resamples + 1), seed), k
    )
    pool = np.array([[row[name] for name in FEATURES] for row in sample])
    rng = np.random.default_rng(seed)
    resample_centroids = (rng.choice(pool, k, replace=False) for _ in range(resamples))
    return [Centroids.numbered(points) for points in (pool[:k], *resample_centroids)]


def _build_bootstrap_points(
    incidents_df: DataFrame, resamples: int, seed: int
) -> Points:
    """Group incidents by their attributes, with a weights array: the actual count, then the count in each resample."""
    uniform_cols = [f"u{run}" for run in range(resamples)]
    uniform_exprs = (
        f"{uniform_sql(seed, 'incident_id', str(run))} AS {name}"
        for run, name in enumerate(uniform_cols)
    )
    weights = F.array(
        F.count("*"), *(F.sum(poisson_count(name)) for name in uniform_cols)
    )
    weighted_df = (
        incidents_df.selectExpr(*ATTRIBUTES, *uniform_exprs)
        .groupBy(*ATTRIBUTES)
        .agg(weights.alias("weights"))
    )
    return Points(
        featurize(weighted_df).select(*FEATURES, "weights"), FEATURES, "weights"
    )


def _compute_cluster_overlap(
    points: Points, base_fit: Fit, refits: list[Fit]
) -> np.ndarray:
    """Return a weighted contingency table of base clusters against refitted clusters for each resample."""
    k = len(base_fit.centroids)
    models = {run: fit.last.before.points for run, fit in enumerate(refits, start=1)}
    assigned_df = with_nearest_centroid(
        base_fit.label(points.frame, FEATURES),
        FEATURES,
        models,
        ["cluster_id", "weights"],
    )
    overlap = np.zeros((len(refits), k, k))
    for run, id_, idx, n in (
        assigned_df.groupBy("_run", "cluster_id", "_slot")
        .agg(F.expr("sum(weights[_run])"))
        .collect()
    ):
        overlap[run - 1, id_ - 1, idx] = n
    return overlap


def _summarize_jaccard(jaccard: np.ndarray) -> dict:
    has_scores = len(jaccard) > 0
    return {
        "n_resamples": len(jaccard),
        "mean_jaccard": jaccard.mean() if has_scores else None,
        "min_jaccard": jaccard.min() if has_scores else None,
        "n_recovered": (jaccard >= RECOVERED_THRESHOLD).sum(),
        "n_dissolved": (jaccard <= DISSOLVED_THRESHOLD).sum(),
        "is_stable": has_scores and bool(jaccard.mean() >= RECOVERED_THRESHOLD),
    }
