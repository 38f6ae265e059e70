import random

import numpy as np
import pyarrow as pa
import pytest

from incident_atlas.llm.near_dedup import (
    SimilarityConfig,
    chosen_path,
    confirm,
    drop_near_duplicates,
    find_near_duplicates,
)
from incident_atlas.llm.near_dedup.components import connected_components
from incident_atlas.llm.near_dedup.shingles import SIGNATURE_LENGTH
from incident_atlas.sources.scratch import ScratchTables
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    replace_random_words,
    numbered,
    make_edge_case_rows,
    generate_text,
)


def make_distinct_words(prefix, n_words):
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def test_components_match_brute_force(spark):
    originals = [generate_text(seed, 100) for seed in range(60)]
    variants = [
        replace_random_words(text, seed, seed % 10)
        for seed, text in enumerate(originals)
    ]
    chain = [generate_text("chain", 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 7))
    random.Random(1).shuffle(chain)
    # Sharing 80 of 100 bigrams meets the similarity threshold; 79 of 100 does not.
    borderline = [
        make_distinct_words("a", 101),
        make_distinct_words("a", 81),
        make_distinct_words("b", 101),
        make_distinct_words("b", 80),
    ]
    rows = (
        numbered([*originals, *variants, *chain, *borderline, *["a hot text"] * 300])
        + make_edge_case_rows()
    )

    results = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
    ).collect()
    assert counted([row[:3] for row in results]) == counted(
        brute_force.near_copies(rows, 2)
    )
    assert sum(row.component_size for row in results if row.kept) == len(rows)
    assert all(row.doc_id == row.component_id for row in results if row.kept)


def test_groups_exceeding_node_or_block_size_lose_no_edges(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 20)
    monkeypatch.setattr(confirm, "BLOCK_MEMBERS", 25)
    original = generate_text("hot", 150)
    template = generate_text("template", 70)
    variants = [
        replace_random_words(original, seed, 1 + seed % 12) for seed in range(300)
    ]
    two_hop_variants = [
        replace_random_words(text, -seed, 5)
        for seed, text in enumerate(variants[:60], 1)
    ]
    templated_texts = [
        f"{template} {generate_text(seed // 2, 30)} {seed}" for seed in range(200)
    ]
    rows = numbered([*variants, *two_hop_variants, *templated_texts])
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert counted(result_df.select("doc_id", "n_shingles", "component_id")) == counted(
        brute_force.near_copies(rows, 2)
    )


def test_many_variants_similar_only_to_original_form_one_component(spark):
    original = make_distinct_words("y", 204)
    # Suffixes of 44 to 50 words give a similarity of 0.80 to 0.82 with the original, and under 0.7 between variants.
    rows = numbered(
        [
            original,
            *(
                f"{original} {make_distinct_words(f'own{n}x', 44 + n % 7)}"
                for n in range(5000)
            ),
        ]
    )
    actual = counted(
        find_near_duplicates(make_documents_df(spark, rows)).select(
            "doc_id", "n_shingles", "component_id"
        )
    )
    n_missing = (counted(brute_force.near_copies(rows, 5)) - actual).total()
    assert (n_missing, actual.total()) == (0, len(rows))


def test_large_group_just_below_threshold_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(confirm, "BLOCK_MEMBERS", 20)
    row_counts, original_fn = [], confirm._dealt
    monkeypatch.setattr(
        confirm,
        "_dealt",
        lambda *args: row_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    template = make_distinct_words("t", 101)
    # Suffixes of 13 words give a similarity of 0.79. Only a shared first word or a shorter suffix meets the threshold.
    suffixes = [make_distinct_words(f"own{n}x", 13 + n % 3) for n in range(600)]
    suffixes += [
        f"own{n}x0 {make_distinct_words(f'other{n}x', 13)}" for n in range(1, 7)
    ] + [make_distinct_words("short", 12)]
    rows = numbered(f"{template} {suffix}" for suffix in suffixes)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert counted(result_df.select("doc_id", "n_shingles", "component_id")) == counted(
        brute_force.near_copies(rows, 2)
    )
    assert len(row_counts) == 2 and sum(row_counts) < 4 * len(rows)


def test_keeps_one_full_row_per_component(spark):
    text = generate_text("original", 300)
    rows = numbered(
        [
            replace_random_words(text, 1, 2),
            text,
            replace_random_words(text, 2, 40),
            "Too few words",
            "too  few\nwords",
            "too few",
        ]
    )
    docs_df = make_documents_df(spark, rows + rows[:1])
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [0, 2, 3, 5] and counted(
        deduped_rows
    ) <= counted(docs_df)


def test_forest_meets_target_recall_at_threshold():
    forest = chosen_path.ForestConfig.for_recall(0.8, 0.95, seed=1)
    rng = np.random.default_rng(1)
    n_pairs = 4000
    left, right = rng.integers(
        2**16, size=(2, n_pairs, SIGNATURE_LENGTH), dtype=np.uint16
    )
    right = np.where(rng.random(left.shape) < 0.8, left, right)
    roots = rng.integers(2**62, size=(n_pairs, forest.trees)).tolist()

    def get_deepest_nodes(signatures):
        nodes = roots
        for _ in range(chosen_path.RECALL_DEPTH // chosen_path.LEVELS_PER_SHUFFLE):
            batch = pa.record_batch(
                {
                    "member": range(n_pairs),
                    "signature": list(map(bytes, signatures)),
                    "nodes": nodes,
                }
            )
            paths = pa.Table.from_batches(forest.descend([batch]))
            nodes = (
                paths.group_by("member")
                .aggregate([("node", "list")])
                .sort_by("member")["node_list"]
                .to_pylist()
            )
        return map(set, nodes)

    recall = np.mean(
        [bool(a & b) for a, b in zip(get_deepest_nodes(left), get_deepest_nodes(right))]
    )
    assert 0.94 <= recall <= 0.985


def test_path_and_star_graphs_form_two_components(spark):
    path_nodes = random.Random(2).sample(range(30), 30)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(100, 700)),
    ]
    with ScratchTables(spark) as scratch:
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, "a LONG, b LONG"), scratch
            ).collect()
        )
    assert len(labels) == 631
    assert (
        len({(node < 30, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.2)
