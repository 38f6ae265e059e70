"""Verify candidates by exact Jaccard similarity on their full shingle sets.

Many trees produce the same candidates, so overlapping stars are first merged into candidate groups (``circle``), and
each text is shuffled once per group instead of once per pair. If a group fits in one task, all its pairs are compared
there at once.

A larger group is partitioned into blocks, and its most central member, the ``anchor``, is replicated to each block.
Members connected to the anchor within their block are transitively connected and need no cross-block comparison. Only
the unanchored members (``stray``) are then compared with every block. When there are many, as with documents that share
a template, those with too many exclusive shingles are pruned first. This preserves connectivity, and a very large group
of near-duplicates or near misses costs little more than a scan.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.batches import (
    find_run_starts,
    slice_batches,
    label_components,
    rebatch_by_group,
)
from incident_atlas.llm.near_dedup.shingles import shingle_set
from incident_atlas.llm.skew import salted_join
from incident_atlas.sources.scratch import ScratchTables

BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 2**19
_COLUMN_BATCH_SIZE = 2048
_TASK_KEY = ("circle", "block", "stray_block")
_COMPARISON_SCHEMA = (
    "circle BIGINT, member BIGINT, n_shingles BIGINT, root BIGINT, stray BOOLEAN"
)
_OWN_BLOCK = "array(pmod(xxhash64(member), blocks))"
_ALL_BLOCKS = "sequence(0, blocks - 1)"


def verify_candidate_links(
    stars: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges ``a, b`` with the same connectivity as the true matches within each candidate group.

    ``members`` has the columns ``member, n_shingles, row_key``, and ``texts`` has the ``data`` for each ``row_key``.
    """
    ranked_texts = texts.selectExpr(
        "row_key",
        "data",
        "row_number() OVER (PARTITION BY row_key ORDER BY row_key) AS n",
    )
    group_members = scratch.store(
        _merge_stars(stars, scratch)
        .join(members, "member")
        .join(ranked_texts.filter("n = 1"), "row_key")
        .drop("row_key", "n")
    )
    anchor_expr = "max((partners, member)).member AS anchor"
    group_stats = scratch.store(
        group_members.groupBy("circle").agg(
            *exprs("count(*) AS size", f"{_blocks()} AS blocks", anchor_expr)
        )
    )

    def run_comparisons(tasks: DataFrame) -> DataFrame:
        compare = partial(_compare_tasks, width=width, threshold=threshold)
        sorted_tasks = tasks.repartition(*_TASK_KEY).sortWithinPartitions(
            *_TASK_KEY, "member"
        )
        return sorted_tasks.mapInArrow(compare, _COMPARISON_SCHEMA)

    probe_rows = salted_join(
        group_members, group_stats, "circle", spread_by="member"
    ).withColumn("asks", F.lit(True))
    results = scratch.store(
        run_comparisons(
            _dealt(
                probe_rows,
                f"if(member = anchor, {_ALL_BLOCKS}, {_OWN_BLOCK})",
                "array(0L)",
            )
        )
    )
    if not (unanchored := results.filter("stray")).isEmpty():
        join_sides = scratch.store(
            _split_probe_sides(
                unanchored, group_members, group_stats, width, threshold, scratch
            )
        )
        results = results.unionByName(
            run_comparisons(_build_block_tasks(join_sides, scratch))
        )
    return results.filter("member != root").selectExpr("root AS a", "member AS b")


def _split_probe_sides(
    unanchored: DataFrame,
    group_members: DataFrame,
    group_stats: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Split each group with unanchored members into two subgroups, each with a probe side (``asks``) and a build side.

    To match, a set must share at least a ``threshold`` fraction of its shingles with other sets, and the smaller set of
    a pair must share at least ``2 * threshold / (1 + threshold)``. Unanchored members that meet the stricter bound are
    compared with all members; the rest are compared only with members that meet it.
    """
    probe_block_counts = unanchored.groupBy("circle").agg(
        F.expr(f"{_blocks()} AS stray_blocks")
    )
    unresolved_groups = scratch.store(group_stats.join(probe_block_counts, "circle"))
    rows = salted_join(group_members, unresolved_groups, "circle", spread_by="member")
    n_shared_expr = "(n_shingles - coalesce(n_own, 0))"
    numerator = threshold.numerator
    denominator = threshold.denominator
    side_exprs = "if(stray, (int(smaller), true), NULL), (1, false), if(smaller, (0, false), NULL)"
    return (
        rows.join(
            unanchored.select("circle", "member", "stray"), ["circle", "member"], "left"
        )
        .join(
            _count_exclusive_shingles(rows.filter("stray_blocks > 1"), width),
            ["circle", "member"],
            "left",
        )
        .filter(f"{n_shared_expr} * {denominator} >= n_shingles * {numerator}")
        .withColumn(
            "smaller",
            F.expr(
                f"{n_shared_expr} * {denominator + numerator} >= n_shingles * {2 * numerator}"
            ),
        )
        .selectExpr("*", f"inline(array_compact(array({side_exprs}))) AS (half, asks)")
        .selectExpr(
            "2 * circle + half AS circle",
            "member",
            "n_shingles",
            "anchor",
            "asks",
            "data",
        )
    )


def _count_exclusive_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Return ``circle, member, n_own``, where ``n_own`` counts the shingles unique to that member within its group."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingle_set(data, width) for data in batch["data"].to_pylist()
            ]
            exploded = batch.drop_columns("data").take(
                np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            )
            yield exploded.append_column(
                "shingle", np.concatenate(shingle_sets).view(np.int64)
            )

    return (
        rows.select("circle", "member", "data")
        .mapInArrow(explode_shingles, "circle BIGINT, member BIGINT, shingle BIGINT")
        .groupBy("circle", "shingle")
        .agg(*exprs("count(*) AS holders", "min(member) AS member"))
        .filter("holders = 1")
        .groupBy("circle", "member")
        .agg(F.expr("count(*) AS n_own"))
    )


def _build_block_tasks(join_sides: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Create a comparison task for every pair of a probe-side block and a build-side block within a group."""
    count_exprs = exprs(
        "count(*) AS size",
        f"{_blocks('asks')} AS stray_blocks",
        f"{_blocks('NOT asks')} AS blocks",
    )
    group_stats = scratch.store(
        join_sides.groupBy("circle")
        .agg(*count_exprs)
        .filter("stray_blocks > 0 AND blocks > 0")
    )
    return _dealt(
        salted_join(join_sides, group_stats, "circle", spread_by="member"),
        f"if(asks, {_ALL_BLOCKS}, {_OWN_BLOCK})",
        "if(asks, array(pmod(hash(member), stray_blocks)), sequence(0, stray_blocks - 1))",
    )


def _dealt(rows: DataFrame, blocks: str, stray_blocks: str) -> DataFrame:
    """Replicate each row to its comparison tasks by exploding two SQL array expressions of block IDs."""
    rows = rows.withColumn("block", F.expr(f"explode({blocks})"))
    rows = rows.withColumn("stray_block", F.expr(f"explode({stray_blocks})"))
    return rows.select(*_TASK_KEY, "member", "anchor", "blocks", "asks", "data")


def _merge_stars(stars: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Merge each star into the lowest-ID star containing its hub. Unlike a transitive closure, merges do not chain."""
    min_hubs = (
        stars.groupBy("member")
        .agg(F.min("hub").alias("circle"))
        .withColumnRenamed("member", "hub")
    )
    hubs = scratch.store(
        stars.groupBy("hub").agg(F.expr("count(*) AS size")).join(min_hubs, "hub")
    )
    merged = salted_join(stars, hubs, "hub", spread_by="member")
    return merged.groupBy("circle", "member").agg(F.sum("partners").alias("partners"))


def _blocks(condition: str = "true") -> str:
    """Return a SQL aggregate expression for the number of blocks needed by the rows matching ``condition``."""
    n_members_expr = f"count_if({condition})"
    n_shingles_expr = f"sum(if({condition}, n_shingles, 0))"
    return f"least({n_members_expr}, ceil(greatest({n_members_expr} / {BLOCK_MEMBERS}, {n_shingles_expr} / {BLOCK_SHINGLES})))"


def _compare_tasks(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Match each task's probe rows (``asks``) against all its rows. ``root`` is the smallest member of a component."""
    for tasks, bounds in rebatch_by_group(batches, *_TASK_KEY):
        shingle_sets = [shingle_set(data, width) for data in tasks["data"].to_pylist()]
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        members = tasks["member"].to_numpy()
        is_probe = tasks["asks"].to_numpy()
        edges = []
        for start, end in pairwise(bounds):
            probe_indices = np.flatnonzero(is_probe[start:end])
            intersection_sizes = _count_intersections(
                shingle_sets[start:end], probe_indices
            )
            union_sizes = (
                sizes[start + probe_indices, None]
                + sizes[start:end]
                - intersection_sizes
            )
            left, right = np.nonzero(
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            edges.append(start + np.stack([probe_indices[left], right]))

        roots = label_components(len(tasks), *np.concatenate(edges, axis=1))
        is_anchored = np.isin(roots, roots[members == tasks["anchor"].to_numpy()])
        needs_cross_block_check = ~is_anchored & (tasks["blocks"].to_numpy() > 1)
        columns = {
            "member": members,
            "n_shingles": sizes,
            "root": members[roots],
            "stray": needs_cross_block_check,
        }
        yield pa.record_batch({"circle": tasks["circle"].to_numpy()} | columns)


def _count_intersections(
    shingle_sets: list[np.ndarray], probe_indices: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe set with every other set by multiplying incidence matrices."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(shingles))
    rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection_sizes = np.zeros((len(probe_indices), len(shingle_sets)), np.int64)
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, len(doc_freqs) - start)),
            np.float32,
        )
        incidence[rows[entries], columns[entries] - start] = 1
        intersection_sizes += (incidence[probe_indices] @ incidence.T).astype(np.int64)
    return intersection_sizes
