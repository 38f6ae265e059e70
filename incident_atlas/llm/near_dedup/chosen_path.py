"""Candidate generation for a similarity join using Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

The root of a tree contains all members. Each node hashes its path to select, on average, ``1 / threshold`` signature
positions, and partitions its members by their MinHash value at each one. A pair at the threshold is therefore expected
to share one node at every depth, while less similar pairs separate quickly. Independent trees increase recall.

A node stops splitting when it is small, in which case all its pairs are compared, or when its members are so similar
that splitting would not shrink it, in which case all become candidates. Depth is capped at the value used to size the
forest, since going deeper would separate more true pairs than the recall target allows. A node that is still large at
that depth belongs to a large cluster, where even rare misses add up, so all members of its parent become candidates.
Nodes are represented only as ``(node, member)`` rows, so a node does not have to fit in one task until it is small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.batches import (
    concat_ranges,
    splitmix64,
    slice_batches,
    label_components,
    rebatch_by_group,
)
from incident_atlas.llm.near_dedup.shingles import SIGNATURE_LENGTH, signature_matrix
from incident_atlas.llm.skew import salted_join
from incident_atlas.sources.scratch import ScratchTables

SMALL_NODE = 250
# Number of tree levels each task traverses locally before a shuffle computes the node sizes.
LEVELS_PER_SHUFFLE = 4
# Maximum tree depth, also used to choose the number of trees. Nearly all nodes stop splitting at half this depth.
RECALL_DEPTH = 2 * LEVELS_PER_SHUFFLE
# A large node is dense if the mean similarity in a sample of about this size exceeds this fraction of the threshold.
_DENSITY_PROBE = 64
_DENSE_SHARE = 0.9


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters, including the number of ``trees`` and the matching MinHash values a candidate pair needs."""

    threshold: float
    trees: int
    min_agreement: int
    seed: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, seed: int) -> Self:
        """Return the smallest forest that finds a pair at the threshold with probability at least ``recall``."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, n)) for n in range(SIGNATURE_LENGTH + 1)]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100))

        second_branch_prob, collision_prob = 1 / threshold - 1, np.where(
            match_counts < min_agreement, 0.0, 1.0
        )
        for _ in range(RECALL_DEPTH):
            branch_collision_prob = collision_prob * match_counts / SIGNATURE_LENGTH
            collision_prob = 1 - (1 - branch_collision_prob) * (
                1 - second_branch_prob * branch_collision_prob
            )
        num_trees = next(
            n for n in count(1) if match_pmf @ (1 - collision_prob) ** n <= 1 - recall
        )
        return cls(threshold, num_trees, min_agreement, seed)

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each member from its current ``nodes`` to their descendants ``LEVELS_PER_SHUFFLE`` levels down."""
        for batch in slice_batches(batches):
            signatures = signature_matrix(batch["signature"])
            row_indices = np.repeat(
                np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
            )
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            for _ in range(LEVELS_PER_SHUFFLE):
                node_hashes = splitmix64(nodes)
                fanouts = 1 + (node_hashes / 2.0**64 < 1 / self.threshold - 1)
                row_indices = np.repeat(row_indices, fanouts)
                branch_hashes = splitmix64(
                    np.repeat(node_hashes, fanouts)
                    + concat_ranges(fanouts).astype(np.uint64)
                )
                nodes = splitmix64(
                    branch_hashes
                    ^ signatures[row_indices, branch_hashes % SIGNATURE_LENGTH]
                )
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64),
                    "member": batch["member"].take(row_indices),
                }
            )

    def compare_small(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all pairs in each small node by set size and signature, and emit one star per connected component."""
        for nodes, bounds in rebatch_by_group(batches, "node"):
            signatures = signature_matrix(nodes["signature"])
            sizes = nodes["n_shingles"].to_numpy()
            node_ends = np.repeat(bounds[1:], np.diff(bounds))
            indices = np.arange(len(nodes))
            pairs = [np.empty((2, 0), np.int64)]
            for gap in range(1, np.diff(bounds).max()):
                indices = indices[indices + gap < node_ends[indices]]
                sizes_a = sizes[indices]
                sizes_b = sizes[indices + gap]
                left = indices[
                    np.minimum(sizes_a, sizes_b) + 0.5
                    >= self.threshold * np.maximum(sizes_a, sizes_b)
                ]
                left = left[
                    (signatures[left] == signatures[left + gap]).sum(
                        axis=1, dtype=np.uint8
                    )
                    >= self.min_agreement
                ]
                pairs.append(np.stack([left, left + gap]))

            pairs = np.concatenate(pairs, axis=1)
            members = nodes["member"].to_numpy()
            hubs = members[label_components(len(nodes), *pairs)]
            degrees = np.bincount(pairs.ravel(), minlength=len(nodes))
            yield pa.record_batch(
                {"hub": hubs, "member": members, "partners": degrees}
            ).filter(degrees > 0)

    def judge_large(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Estimate whether each large node is dense from a sample of its members."""
        for nodes, bounds in rebatch_by_group(batches, "node"):
            signatures = signature_matrix(nodes["signature"])
            is_dense = []
            for start, end in pairwise(bounds):
                sample, n = signatures[start:end], end - start
                similarity_sum = (
                    sample[:, None] == sample
                ).sum() / SIGNATURE_LENGTH - n
                is_dense.append(
                    bool(similarity_sum > _DENSE_SHARE * self.threshold * n * (n - 1))
                )
            yield from nodes.select(["node", "size"]).take(bounds[:-1]).append_column(
                "dense", [is_dense]
            ).to_batches()


def find_candidate_stars(
    members: DataFrame, forest: ForestConfig, scratch: ScratchTables
) -> DataFrame:
    """Group ``member, n_shingles, signature`` rows into star graphs, returned as ``hub, member, partners`` rows.

    Every candidate pair shares a hub, the smallest member of its star. ``partners`` is the number of times the member
    appeared in a candidate pair.
    """
    roots = F.array(
        *(F.xxhash64(F.lit(forest.seed), F.lit(tree)) for tree in range(forest.trees))
    )
    frontier = members.withColumn("nodes", roots)
    split_rows = None
    stars = []

    def join_signatures_and_partition(df: DataFrame) -> DataFrame:
        return (
            df.join(members, "member")
            .repartition("node")
            .sortWithinPartitions("node", "member")
        )

    def convert_nodes_to_stars(df: DataFrame) -> DataFrame:
        return df.selectExpr("hub", "member", "size - 1 AS partners")

    for depth in count(LEVELS_PER_SHUFFLE, LEVELS_PER_SHUFFLE):
        paths = frontier.select("member", "signature", "nodes").mapInArrow(
            forest.descend, "node BIGINT, member BIGINT"
        )
        node_stats = scratch.store(
            paths.groupBy("node")
            .agg(*exprs("count(*) AS size", "min(member) AS hub"))
            .filter("size > 1")
        )
        node_members = scratch.store(
            salted_join(paths, node_stats, "node", spread_by="member")
        )
        small_nodes = join_signatures_and_partition(
            node_members.filter(f"size <= {SMALL_NODE}").select("node", "member")
        )
        stars.append(
            small_nodes.mapInArrow(
                forest.compare_small, "hub BIGINT, member BIGINT, partners BIGINT"
            )
        )

        large_nodes = node_members.filter(f"size > {SMALL_NODE}")
        if large_nodes.isEmpty():
            break
        if depth >= RECALL_DEPTH:
            # A node's hub is also a member of its parent, so it can be used to look the parent up.
            parent_rows = split_rows.join(
                large_nodes.filter("member = hub").select("member"),
                "member",
                "left_semi",
            )
            parents = scratch.store(parent_rows.select("node", "size").distinct())
            stars.append(
                convert_nodes_to_stars(
                    salted_join(
                        split_rows.drop("size"), parents, "node", spread_by="member"
                    )
                )
            )
            break
        samples = join_signatures_and_partition(
            large_nodes.filter(
                f"pmod(xxhash64(node, member), size) < {_DENSITY_PROBE} OR member = hub"
            )
        )
        density_flags = scratch.store(
            samples.mapInArrow(
                forest.judge_large, "node BIGINT, size BIGINT, dense BOOLEAN"
            )
        )
        classified_rows = salted_join(
            large_nodes.drop("size"), density_flags, "node", spread_by="member"
        )
        stars.append(convert_nodes_to_stars(classified_rows.filter("dense")))
        if density_flags.filter("NOT dense").isEmpty():
            break
        split_rows = classified_rows.filter("NOT dense")
        nodes_by_member = split_rows.groupBy("member").agg(
            F.collect_list("node").alias("nodes")
        )
        frontier = scratch.store(nodes_by_member.join(members, "member"))

    all_stars = reduce(DataFrame.unionByName, stars)
    return scratch.store(
        all_stars.groupBy("hub", "member").agg(F.sum("partners").alias("partners"))
    )
