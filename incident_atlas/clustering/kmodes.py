"""k-modes (Huang, 1998): clustering of categorical attributes using Hamming distance."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from incident_atlas.clustering.centroids import MAX_COORDINATES
from incident_atlas.functions.sql import literal
from incident_atlas.operators.frames import pinned
from incident_atlas.operators.profiles import compute_modes, value_counts


@dataclass(frozen=True)
class ModeCluster:
    """A cluster's centre, its size in the last iteration, and the total distance from its members to the centre."""

    centre: tuple
    n: int = 0
    cost: int = 0


def kmodes(
    df: DataFrame,
    attributes: Sequence[str],
    initial_centres: Mapping[int, tuple],
    max_iterations: int = 100,
) -> tuple[dict[int, ModeCluster], int]:
    """Cluster rows on string or integer ``attributes`` and return the clusters and the iteration count.

    Rows with a null attribute are skipped. Each iteration assigns rows to the nearest centre (lowest id on ties),
    then sets each centre's attributes to the modes of its members (lowest value on ties). Stops when no centre
    changes or after ``max_iterations``.
    """
    if not 1 <= len(initial_centres) * len(attributes) <= MAX_COORDINATES:
        raise ValueError(
            f"k-modes needs a starting centre, and a model holds at most {MAX_COORDINATES} values"
        )
    ids = sorted(initial_centres)
    clusters, n_iterations = [
        ModeCluster(tuple(initial_centres[id_])) for id_ in ids
    ], 0
    with pinned(df.groupBy(*attributes).count().dropna()) as distinct_df:
        while n_iterations < max_iterations:
            centres = [cluster.centre for cluster in clusters]
            clusters, n_iterations = (
                _run_iteration(distinct_df, attributes, centres),
                n_iterations + 1,
            )
            if centres == [cluster.centre for cluster in clusters]:
                break
    return dict(zip(ids, clusters)), n_iterations


def _run_iteration(
    distinct_df: DataFrame, attributes: Sequence[str], centres: list[tuple]
) -> list[ModeCluster]:
    # Pass the centres as one constant array, so the query plan stays small for any number of centres and the
    # generated code is identical across iterations.
    model_json = literal(
        json.dumps([dict(zip(attributes, centre)) for centre in centres])
    )
    model_schema = literal(
        f"ARRAY<{distinct_df.select(*attributes).schema.simpleString()}>"
    )
    hamming_expr = " + ".join(f"int({name} != _centre.{name})" for name in attributes)
    distances_expr = f"transform(from_json({model_json}, {model_schema}), _centre -> {hamming_expr}) AS _distances"
    argmin_expr = "int(array_position(_distances, array_min(_distances))) - 1 AS _slot"
    counts_df = value_counts(
        distinct_df.selectExpr("*", distances_expr, argmin_expr),
        "_slot",
        attributes,
        weight="count",
    )

    clusters = [ModeCluster(centre) for centre in centres]
    for row in compute_modes(counts_df, "_slot", attributes).collect():
        cost = sum(row.n - row[f"n_{name}"] for name in attributes)
        clusters[row["_slot"]] = ModeCluster(
            tuple(row[name] for name in attributes), row.n, cost
        )
    return clusters
