"""Connected components of a graph of any size and diameter."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.operators.joins import lookup
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

# Estimated broadcast memory per node: its row, its slot in a hash table that grows by doubling, and a copy of both.
_ROOT_ROW_BYTES = 256


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)`` with no self-loops, return ``(node, component)`` for every node that has an edge.

    Each component is identified by one of its nodes. Uses randomized contraction (Boegeholz, Brand and Todor,
    2020): every node merges into the node with the smallest hash among itself and its neighbours. Each iteration
    removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations.

    Labels are then propagated back through the contractions in reverse order, so all work shrinks with the graph.
    """
    # Store each iteration as a table. A checkpoint would propagate its size estimate, whose digits triple each time.
    with ScratchTables(edges_df.sparkSession) as scratch:
        edges_df, contractions = scratch.store(edges_df.select("a", "b").distinct()), []
        while n_edges := edges_df.count():
            roots_df = scratch.store(
                edges_df.selectExpr(
                    "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
                )
                .groupBy("node")
                .agg(
                    F.expr(
                        f"min_by(neighbour, xxhash64({len(contractions)}, neighbour)) AS component"
                    )
                )
            )
            relabel = partial(
                _replace_with_roots,
                heads=roots_df,
                heads_bytes=2 * n_edges * _ROOT_ROW_BYTES,
            )
            contracted_df = (
                relabel(relabel(edges_df, "a", "b"), "b", "a")
                .filter("a != b")
                .distinct()
            )
            prev_edges_df, edges_df = edges_df, scratch.store(contracted_df)
            scratch.release(prev_edges_df)
            contractions.append((roots_df, 2 * n_edges * _ROOT_ROW_BYTES))

        components_df, components_bytes = edges_df, 0
        for roots_df, roots_bytes in reversed(contractions):
            resolved_df = scratch.store(
                _replace_with_roots(
                    roots_df, "component", "node", components_df, components_bytes
                )
            )
            scratch.release(roots_df, components_df)
            components_df, components_bytes = resolved_df, roots_bytes
        return materialize_to_parquet(components_df.toDF("node", "component"))


def map_to_components(
    rows: DataFrame, column: str, components_df: DataFrame, *, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their ``connected_components`` labels. Isolated nodes keep their own ID."""
    return _replace_with_roots(
        rows, column, spread_by, components_df, components_df.count() * _ROOT_ROW_BYTES
    )


def _replace_with_roots(
    rows: DataFrame, column: str, other: str, heads: DataFrame, heads_bytes: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. A giant component is a hot key, so salt it by ``other``."""
    joined_df = lookup(
        rows,
        heads.toDF(column, "head"),
        [column],
        table_bytes=heads_bytes,
        spread_by=other,
    )
    return joined_df.withColumn(column, F.coalesce("head", column)).select(rows.columns)
