"""Assign documents to shards with weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node scores ``ln(u) / weight``, where ``u`` is a hash of the row's key and the
child's name, and the highest score wins (CRUSH straw buckets; Weil et al., 2006). Each child is selected in proportion
to its weight, and its score is independent of its siblings. Changing a weight therefore only moves rows into or out of
that subtree, never between its siblings.

A row that lands on a spare (inactive) shard retries from the root with new hashes. Activating a spare therefore moves a
proportional share of rows to it from all other shards and leaves the rest in place. Placement is a single SQL
expression that needs no shuffle or lookup table.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.draws import DEFAULT_SEED, random_sort_key, uniform_sql
from incident_atlas.functions.sql import exprs, literal, quoted
from incident_atlas.llm.skew import partition_by_range, with_prefix_sum
from incident_atlas.llm.texts import TEXT_BYTES
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

# Per-record framing overhead in a shard file: a length and two checksums.
FRAME_BYTES = 16
# The retry limit is chosen so that the probability of a row never reaching an active shard is below this value.
_MAX_FAILURE_PROBABILITY = 1e-24
_SLOT_ORDER = ("draw", "doc_id", "size", "text_crc32")
_LEVEL_TYPE = "ARRAY<ARRAY<STRUCT<path: STRING, weight: DOUBLE, next: INT>>>"


@dataclass(frozen=True)
class Node:
    """A placement tree node: a region or rack with ``children``, or a leaf shard named by its number.

    Weights are relative to siblings, and a weight of 0 drains the node. A ``spare`` shard is inactive.
    """

    name: str | int
    weight: float = 1.0
    children: Sequence["Node"] = ()
    spare: bool = False


def build_uniform_tree(
    n_shards: int, regions: int = 4, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Node]:
    """Build an equal-weight tree with shards numbered round-robin across racks. The first ``n_shards`` are active.

    All active shards are equally likely, and adding a shard only moves rows to the new one.
    """
    n_racks = regions * racks_per_region
    capacity = n_racks * shards_per_rack
    if not 1 <= n_shards <= capacity:
        raise ValueError(f"this tree has room for 1 to {capacity} shards")

    def build_rack(rack_id: int) -> Node:
        shards = [
            Node(shard, spare=shard >= n_shards)
            for shard in range(rack_id, capacity, n_racks)
        ]
        return Node(f"rack-{rack_id}", children=shards)

    return [
        Node(f"region-{i}", children=list(map(build_rack, range(i, n_racks, regions))))
        for i in range(regions)
    ]


def assign_shard(
    tree: Sequence[Node], key: str = "doc_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's shard, based only on the ``key`` column. Equal keys, including nulls, map to the same shard."""
    score_sql = f"ln({uniform_sql(seed, quoted(key), '_attempt', '_child.path')}) / _child.weight"
    index_sql = "0"
    for level in _flatten_levels(tree):
        children_sql = (
            f"from_json({literal(json.dumps(level))}, '{_LEVEL_TYPE}')[{index_sql}]"
        )
        index_sql = f"array_max(transform({children_sql}, _child -> struct({score_sql} AS draw, _child.next AS next))).next"

    if (spare_probability := _spare_probability(tree)) == 1:
        raise ValueError("no shard is in service")
    max_attempts = (
        math.ceil(math.log(_MAX_FAILURE_PROBABILITY, spare_probability))
        if spare_probability
        else 1
    )
    return F.expr(
        f"aggregate(sequence(1, {max_attempts}), int(NULL), (_shard, _attempt) -> coalesce(_shard, {index_sql}))"
    )


def shard_documents(
    docs: DataFrame, tree: Sequence[Node], key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the shard index, returning ``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 length plus ``FRAME_BYTES``; null text is treated as empty. Slots are contiguous from 0
    within each shard, follow a seeded random order, and are computed by multiple tasks per shard. Duplicate rows each
    get their own slot. To co-locate a group, such as identical texts, pass its grouping column as ``key``. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    sort_columns = [*_SLOT_ORDER, "number"]
    with ScratchTables(docs.sparkSession) as scratch:
        assigned_df = _with_shard_placement(docs, tree, key, seed).drop("document")
        numbered_df = scratch.store(
            assigned_df.withColumn("number", F.monotonically_increasing_id())
        )
        partitioned_df = materialize_to_parquet(
            partition_by_range(numbered_df, "shard", sort_columns)
        )
    slots_df = with_prefix_sum(partitioned_df, "shard", sort_columns, "1L")
    return slots_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


def write_shards(
    docs: DataFrame,
    tree: Sequence[Node],
    path: str,
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> None:
    """Write documents to ``shard=<n>`` Parquet partitions in the new directory ``path``, matching ``shard_documents``.

    Large shards are written by multiple tasks; reading a shard's files in name order yields its rows in slot order.
    An existing ``shard`` column is replaced.
    """
    sorted_df = _with_shard_placement(docs, tree, key, seed).orderBy(
        "shard", *_SLOT_ORDER
    )
    output_df = sorted_df.select(
        "shard", F.col("document").dropFields("shard").alias("row")
    ).select("shard", "row.*")
    with Folder(docs.sparkSession, path).publishing() as staging_dir:
        output_df.write.partitionBy("shard").parquet(staging_dir.path)


def _with_shard_placement(
    docs: DataFrame, tree: Sequence[Node], key: str, seed: int
) -> DataFrame:
    columns = exprs(
        f"length({TEXT_BYTES}) + {FRAME_BYTES}L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
    )
    assigned_df = docs.select(
        "doc_id",
        *columns,
        assign_shard(tree, key, seed).alias("shard"),
        F.struct("*").alias("document"),
    )
    return assigned_df.withColumn("draw", random_sort_key(seed, "doc_id", "text_crc32"))


def _spare_probability(nodes: Sequence[Node]) -> float:
    """Return the probability that one traversal starting from these sibling nodes ends at a spare shard."""
    eligible_nodes = [node for node in nodes if node.weight]
    spare_weight = sum(
        node.weight
        * (_spare_probability(node.children) if node.children else node.spare)
        for node in eligible_nodes
    )
    return spare_weight / sum(node.weight for node in eligible_nodes)


def _flatten_levels(tree: Sequence[Node]) -> list[list[list[dict]]]:
    """Flatten the tree into levels of children grouped by parent. ``next`` is a next-level index or a shard number."""
    levels, frontier = [], [("", tree)]
    while frontier:
        level, next_frontier = [], []
        for parent_path, children in frontier:
            if not all(0 <= child.weight < math.inf for child in children):
                raise ValueError("weights must be finite and not negative")
            eligible_nodes = [child for child in children if child.weight > 0]
            if not eligible_nodes or len(
                {child.name for child in eligible_nodes}
            ) < len(eligible_nodes):
                raise ValueError(
                    f"{parent_path or 'the tree'} needs children with different names and some weight"
                )
            level.append([])
            for child in eligible_nodes:
                path = f"{parent_path}/{child.name}"
                target = (
                    len(next_frontier)
                    if child.children
                    else None if child.spare else int(child.name)
                )
                level[-1].append(
                    {"path": path, "weight": float(child.weight), "next": target}
                )
                if child.children:
                    next_frontier.append((path, child.children))
        if 0 < len(next_frontier) < sum(map(len, level)):
            raise ValueError("all shards must lie at the same depth")
        levels.append(level)
        frontier = next_frontier
    return levels
