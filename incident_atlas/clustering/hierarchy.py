"""Hierarchical clustering with bisecting k-means, for drilling down from two broad zones to many smaller ones."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import (
    DEFAULT_K,
    Points,
    StopRule,
    fit_lloyd,
    filter_finite_rows,
)
from incident_atlas.clustering.summary import Summary, summarize
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs, literal, quoted
from incident_atlas.functions.vectors import squared_distance_sql
from incident_atlas.operators.frames import create_small_dataframe


@dataclass(frozen=True, eq=False)
class ClusterTree:
    """A binary tree mapping each internal node's path (a string of 0s and 1s) to its two child centres."""

    splits: dict[str, np.ndarray]

    def path(self, features: Sequence[str]) -> Column:
        """Return a column with each row's leaf path, following the nearer child at every node."""
        feature_cols = [quoted(name) for name in features]

        def build_path_sql(node: str) -> str:
            if node not in self.splits:
                return f"'{node}'"
            left, right = (
                squared_distance_sql(feature_cols, list(map(literal, c)))
                for c in self.splits[node]
            )
            return f"if({left} <= {right}, {build_path_sql(node + '0')}, {build_path_sql(node + '1')})"

        return F.expr(build_path_sql(""))


def fit_cluster_tree(
    points: Points, n_leaves: int, seed: int = DEFAULT_SEED
) -> ClusterTree:
    """Greedily apply the binary split with the largest cost reduction until the tree has ``n_leaves`` leaves.

    A downsampled summary only initializes each split; its centres and cost reduction use all points in the node.
    """
    summary = summarize(points, n_leaves)
    summary.require_distinct(n_leaves)
    splits, candidates = {}, {}

    def add_candidate_split(node: str, cells: Summary) -> None:
        if summary.thinned:
            node_points = replace(
                points,
                frame=points.frame.filter(
                    ClusterTree(splits).path(points.features) == node
                ),
            )
            # The sample may have missed nearly all of a small node.
            cells = cells if len(cells) > 1 else summarize(node_points, 2)
            if len(cells) > 1:
                candidates[node] = (*_bisect_points(node_points, cells, seed), cells)
        elif len(cells) > 1:
            candidates[node] = (*_bisect_cells(cells, seed), cells)

    add_candidate_split("", summary)
    while len(splits) + 1 < n_leaves:
        node = max(candidates, key=lambda path: candidates[path][0])
        _, splits[node], cells = candidates.pop(node)
        assignments = cells.nearest(splits[node])
        for child in (0, 1):
            add_candidate_split(f"{node}{child}", cells[assignments == child])
    return ClusterTree(splits)


def _bisect_cells(cells: Summary, seed: int) -> tuple[float, np.ndarray]:
    """Fit two centres to the summary cells and return the cost reduction and the centres."""
    centres = cells.best_centres(2, seed, attempts=4)
    return cells.scatter.sum() - cells.cost(centres), centres


def _bisect_points(
    points: Points, cells: Summary, seed: int
) -> tuple[float, np.ndarray]:
    """Refine the summary's split on all points with Lloyd's algorithm; return the cost reduction and centres."""
    _, init = _bisect_cells(cells, seed)
    step = fit_lloyd(
        points,
        Centroids.numbered(init),
        StopRule(1e-5 * cells.cost(init) / cells.weights.sum()),
    ).last
    sizes = step.sizes.astype(float)
    centres = step.after.points
    return (
        sizes.prod() / max(sizes.sum(), 1) * np.square(centres[0] - centres[1]).sum(),
        centres,
    )


def assign_hierarchical_clusters(
    df: DataFrame,
    features: Sequence[str],
    mean_cols: Sequence[str],
    n_leaves: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return rows with finite features, adding their leaf's ``tree_path`` and its exact mean as ``mean_cols``."""
    with Points.of(df, features).cached() as points:
        path_col = fit_cluster_tree(points, n_leaves, seed).path(features)
        mean_exprs = (
            f"avg({quoted(name)}) AS {quoted(alias)}"
            for name, alias in zip(features, mean_cols)
        )
        by_leaf_df = points.frame.groupBy(path_col.alias("tree_path")).agg(
            *exprs(*mean_exprs)
        )
        leaf_means = [row.asDict() for row in by_leaf_df.collect()]
    if len(leaf_means) < n_leaves:
        raise ValueError(f"only {len(leaf_means)} of {n_leaves} leaves hold any rows")
    means_df = create_small_dataframe(df.sparkSession, leaf_means, by_leaf_df.schema)
    return (
        filter_finite_rows(df, features)
        .withColumn("tree_path", path_col)
        .join(F.broadcast(means_df), "tree_path")
    )
