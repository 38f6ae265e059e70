"""Cluster cohesion and separation metrics, and outlier detection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest, attach_centroid
from incident_atlas.clustering.batches import squared_distances
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Points, one_pass
from incident_atlas.functions.sql import exprs, literal, quoted
from incident_atlas.functions.vectors import squared_distance, squared_distance_sql
from incident_atlas.operators.frames import pinned, create_small_dataframe
from incident_atlas.operators.quantiles import find_values_at_rank


def cluster_spread(points: Points, centroids: Centroids) -> DataFrame:
    """Return each non-empty cluster's cost and radii about its mean, and the cluster it overlaps most.

    Overlap is the Davies-Bouldin ratio: the sum of the two mean radii divided by the distance between the means.
    """
    clusters = _compute_radii(points, centroids)
    means = np.array([c["mean"] for c in clusters])
    radii = np.array([c["mean_radius"] for c in clusters])
    for cluster in clusters:
        distances = np.sqrt(squared_distances(means, cluster["mean"][None])[:, 0])
        if len(other_indices := np.flatnonzero(distances)):
            overlaps = (cluster["mean_radius"] + radii[other_indices]) / distances[
                other_indices
            ]
            most_similar = clusters[other_indices[overlaps.argmax()]]
            cluster |= {
                "rival_id": most_similar["cluster_id"],
                "worst_overlap": overlaps.max(),
            }
    schema = """cluster_id BIGINT, n BIGINT, cost DOUBLE, mean_radius DOUBLE, max_radius DOUBLE,
                rival_id BIGINT, worst_overlap DOUBLE"""
    return create_small_dataframe(points.frame.sparkSession, clusters, schema)


def silhouette(points: Points, centroids: Centroids) -> DataFrame:
    """Compute the exact mean silhouette score using squared distance, per non-empty cluster and overall.

    Pairwise distances are not needed: a point's mean squared distance to a cluster is its squared distance to
    the cluster's mean plus the cluster's variance.
    """
    clusters = _compute_radii(points, centroids)
    totals = (
        dict(_silhouette_totals(points, centroids, clusters).collect())
        if len(clusters) > 1
        else {}
    )
    overall = sum(totals.values()) / max(sum(cluster["n"] for cluster in clusters), 1)
    rows = (
        cluster
        | {
            "silhouette": totals.get(cluster["cluster_id"], 0) / cluster["n"],
            "overall_silhouette": overall,
        }
        for cluster in clusters
    )
    schema = "cluster_id BIGINT, n BIGINT, silhouette DOUBLE, overall_silhouette DOUBLE"
    return create_small_dataframe(points.frame.sparkSession, rows, schema)


def distance_cutoffs(
    points: Points, centroids: Centroids, percentile: int = 99
) -> dict[int, float]:
    """Return the exact ``percentile`` of squared distance to the centroid for each non-empty cluster."""
    assigned_df = assign_nearest(points.frame, points.features, centroids)
    with pinned(
        assigned_df.selectExpr("cluster_id", "distance", f"{points.weight_sql} AS n")
    ) as distances_df:
        return find_values_at_rank(
            distances_df,
            "cluster_id",
            "distance",
            lambda n: -(-percentile * n // 100),
            weight="n",
        )


def find_outliers(
    df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    cutoffs: dict[int, float],
) -> DataFrame:
    """Return the rows that exceed their cluster's cutoff, with ``cluster_id``, ``distance`` and ``cutoff`` added."""
    cutoff_rows = (
        {"cluster_id": id_, "cutoff": cutoffs[id_]}
        for id_ in centroids.ids
        if id_ in cutoffs
    )
    cutoffs_df = create_small_dataframe(
        df.sparkSession, cutoff_rows, "cluster_id BIGINT, cutoff DOUBLE"
    )
    assigned_df = assign_nearest(df, features, centroids)
    return assigned_df.join(F.broadcast(cutoffs_df), "cluster_id").filter(
        "distance > cutoff"
    )


def _compute_radii(points: Points, centroids: Centroids) -> list[dict]:
    """Return each non-empty cluster's size, mean, and cost and radii about that mean, sorted by cluster id."""
    means = one_pass(points, centroids).after
    weight = points.weight_sql
    mean_cols = [f"_mean{axis}" for axis in range(len(points.features))]
    stats_df = (
        attach_centroid(
            assign_nearest(points.frame, points.features, centroids), means, mean_cols
        )
        .withColumn(
            "distance",
            squared_distance([quoted(name) for name in points.features], mean_cols),
        )
        .groupBy("cluster_id")
        .agg(
            *exprs(
                f"sum({weight}) AS n",
                f"sum({weight} * distance) AS cost",
                f"sum({weight} * sqrt(distance)) / sum({weight}) AS mean_radius",
                "sqrt(max(distance)) AS max_radius",
            )
        )
    )
    means_by_id = dict(zip(means.ids, means.points))
    return [
        row.asDict() | {"mean": means_by_id[row.cluster_id]}
        for row in sorted(stats_df.collect())
    ]


def _silhouette_totals(
    points: Points, centroids: Centroids, clusters: list[dict]
) -> DataFrame:
    feature_cols = [quoted(name) for name in points.features]
    intra_cluster_cases, inter_cluster_exprs = [], []
    for cluster in clusters:
        n = cluster["n"]
        is_member = f"cluster_id = {cluster['cluster_id']}"
        dist_sql = f"{squared_distance_sql(feature_cols, list(map(literal, cluster['mean'])))} + {literal(cluster['cost'] / n)}"
        intra_cluster_cases.append(
            f"WHEN {is_member} THEN "
            + (f"({dist_sql}) * {literal(n / (n - 1))}" if n > 1 else "NULL")
        )
        inter_cluster_exprs.append(f"if({is_member}, NULL, {dist_sql})")
    return (
        assign_nearest(points.frame, points.features, centroids)
        .selectExpr(
            "cluster_id",
            f"{points.weight_sql} AS weight",
            f"double(CASE {' '.join(intra_cluster_cases)} END) AS within",
            f"least({', '.join(inter_cluster_exprs)}) AS apart",
        )
        .groupBy("cluster_id")
        .agg(
            F.expr(
                "sum(weight * coalesce(try_divide(apart - within, greatest(apart, within)), 0))"
            )
        )
    )
