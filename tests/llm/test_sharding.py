import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from incident_atlas.llm.sharding import (
    Node,
    build_uniform_tree,
    shard_documents,
    assign_shard,
    write_shards,
)
from incident_atlas.session import setting
from tests.llm.made_up import counted, make_documents_df, numbered, make_edge_case_rows

NUM_KEYS = 100_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    keys = spark.range(NUM_KEYS).select(
        assign_shard(old_tree, "id").alias("old"),
        assign_shard(new_tree, "id").alias("new"),
    )
    return {
        (old, new): n for old, new, n in keys.groupBy("old", "new").count().collect()
    }


def make_two_region_tree(west_weight=3.0, rack_weight=1.0):
    east = [Node("a", rack_weight, [Node(0), Node(1, 4.0)]), Node("b", 1.0, [Node(2)])]
    return [
        Node("east", 1.0, east),
        Node("west", west_weight, [Node("a", 1.0, [Node(3), Node(4), Node(5, 0.0)])]),
    ]


def test_key_distribution_matches_weights_at_every_level(spark):
    fractions = {
        old: n / NUM_KEYS
        for (old, _), n in count_shard_moves(
            spark, make_two_region_tree(), make_two_region_tree()
        ).items()
    }
    assert fractions == pytest.approx(
        {0: 0.025, 1: 0.1, 2: 0.125, 3: 0.375, 4: 0.375}, abs=0.005
    )


def test_keys_move_only_to_or_from_reweighted_subtree(spark):
    rack_moves = count_shard_moves(
        spark, make_two_region_tree(), make_two_region_tree(rack_weight=2.0)
    )
    assert {move for move in rack_moves if move[0] != move[1]} == {(2, 0), (2, 1)}
    region_moves = count_shard_moves(
        spark, make_two_region_tree(), make_two_region_tree(west_weight=1.0)
    )
    assert all(old == new or new < 3 <= old for old, new in region_moves)


@pytest.mark.parametrize("n_shards", [7, 40, 63])
def test_adding_shard_rebalances_evenly_with_minimal_movement(spark, n_shards):
    moves = count_shard_moves(
        spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
    )
    assert {old for old, _ in moves} == set(range(n_shards))
    assert {new for old, new in moves if old != new} == {n_shards}
    for shard in range(n_shards + 1):
        assert sum(n for (_, new), n in moves.items() if new == shard) == pytest.approx(
            NUM_KEYS / (n_shards + 1), rel=0.07
        )


def test_index_is_contiguous_and_independent_of_order_and_partitioning(spark):
    rows = (
        numbered(map(str, range(1000)))
        + make_edge_case_rows()
        + [(None, "hot", "en", "web")] * 500
    )
    index = shard_documents(
        make_documents_df(spark, rows), build_uniform_tree(4)
    ).collect()
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    assert counted([row[:3] for row in index]) == counted(
        [(id_, len(t) + 16, zlib.crc32(t)) for id_, t in texts]
    )
    sizes = Counter(row.shard for row in index)
    assert sorted(row[3:] for row in index) == [
        (shard, slot) for shard in range(4) for slot in range(sizes[shard])
    ]
    assert counted(
        shard_documents(
            make_documents_df(spark, rows[::-1], partitions=5), build_uniform_tree(4)
        )
    ) == counted(index)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = make_documents_df(
        spark, numbered(map(str, range(300))) + make_edge_case_rows()
    )
    tree = build_uniform_tree(3)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_shards(docs, tree, str(tmp_path / "shards"))
    written = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and list(rows[0]) == docs.drop("shard").columns
        written += [
            (row["doc_id"], zlib.crc32((row["text"] or "").encode()), shard, n)
            for n, row in enumerate(rows)
        ]
    assert counted(written) == counted(shard_documents(docs, tree).drop("size"))


def test_empty_table(spark):
    assert (
        shard_documents(make_documents_df(spark, []), build_uniform_tree(4)).count()
        == 0
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Node(0, -1.0)],
        [Node(0, spare=True)],
        [Node(0), Node(0)],
        [Node(0), Node("rack", 1.0, [Node(1)])],
    ],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        assign_shard(tree)
