"""Distributed connected components. Edges can be as numerous as documents, so they are never collected or broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.skew import salted_join
from incident_atlas.sources.scratch import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``node, component`` for edges ``a, b`` without self-loops. A component's ID is one of its node IDs.

    Each node is contracted into the minimum of itself and its neighbours, and the smaller graph is solved recursively.
    The first iteration orders nodes by ID, which immediately collapses a star centred on its smallest node. Later
    iterations order them by a reseeded hash, so even a long chain takes a logarithmic number of iterations.
    """
    return _contract(scratch.store(edges.distinct()), 0, scratch)


def _contract(edges: DataFrame, iteration: int, scratch: ScratchTables) -> DataFrame:
    priority = f"xxhash64({iteration}, neighbour)" if iteration else "neighbour"
    parents = scratch.store(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(*exprs(f"min_by(neighbour, {priority}) AS head", "count(*) DIV 2 AS size"))
    )
    for _ in ("a", "b"):
        edges = salted_join(
            edges.toDF("node", "other"), parents, "node", spread_by="other"
        ).select("other", "head")
    remaining_edges = scratch.store(edges.toDF("a", "b").filter("a != b").distinct())
    if remaining_edges.isEmpty():
        return parents.selectExpr("node", "head AS component")

    parent_components = _contract(remaining_edges, iteration + 1, scratch).toDF(
        "head", "component"
    )
    component_lookup = scratch.store(
        parents.groupBy("head")
        .agg(F.expr("count(*) AS size"))
        .join(parent_components, "head", "left")
    )
    joined = salted_join(
        parents.drop("size"), component_lookup, "head", spread_by="node"
    )
    return joined.selectExpr("node", "coalesce(component, head) AS component")
