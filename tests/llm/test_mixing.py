from collections import Counter

import pytest
from pyspark.sql import functions as F

from incident_atlas.llm.mixing import mix_documents, plan_mix
from incident_atlas.operators import joins
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *numbered((generate_text(seed, 20 + seed % 300) for seed in range(700)), "web"),
    *numbered((generate_text(seed, 200) for seed in range(90)), "News", first=1000),
    *numbered((generate_text(seed, 150) for seed in range(50)), "😀", first=2000),
    *numbered([generate_text(1, 10)], "￮", first=3000),
    *numbered(["", None], "silent", first=4000),
    *[(5000, "the same row", "en", "web")] * 400,
    *make_edge_case_rows(),
]


def test_source_budgets_are_exact_regardless_of_row_order_and_partitioning(spark):
    plan = plan_mix(make_documents_df(spark, ROWS), (3, 1, 2), scale=1.5).collect()
    targets = brute_force.mix_targets(ROWS)
    word_counts = Counter()
    for row in plan:
        word_counts[row.source] += row.taken
        epochs = row.target / row.source_size if row.source_size else 0
        assert int(epochs) * row.size <= row.taken <= min(2, int(epochs) + 1) * row.size
    expected_sizes = [
        (doc_id, len(brute_force.split_words(text))) for doc_id, text, *_ in ROWS
    ]
    assert counted([(row.doc_id, row.size) for row in plan]) == counted(expected_sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert word_counts == pytest.approx(targets, abs=0.5)
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )
    assert counted(
        plan_mix(
            make_documents_df(spark, ROWS[::-1], partitions=7), (3, 1, 2), scale=1.5
        )
    ) == counted(plan)


def test_mix_word_counts_match_budgets(spark):
    weights = {"web": 1.0, "News": 1.3, "absent": 5.0}
    docs_df = make_documents_df(spark, ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    mixed_df = mix_documents(docs_df, weights, scale=0.45, max_epochs=3)
    word_counts = Counter()
    texts_by_id = {}
    for doc_id, text, *_ in ROWS:
        texts_by_id.setdefault(doc_id, set()).add(text or "")
    for row in mixed_df.collect():
        word_counts[row.source] += len(brute_force.split_words(row.text))
        assert row.n_chars == len(row.text) and any(
            text.startswith(row.text) for text in texts_by_id[row.doc_id]
        )
    assert mixed_df.dtypes == docs_df.dtypes
    assert word_counts == pytest.approx(
        +Counter(brute_force.mix_targets(ROWS, weights, 0.45, 3)), abs=0.5
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_mix_matches_plan_when_budget_cutoff_falls_within_duplicate_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    duplicate_rows = [
        (6000, generate_text("echo", 97), lang, "echo")
        for lang in ("en", "de")
        for _ in range(700)
    ]
    docs_df = make_documents_df(spark, ROWS + duplicate_rows)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df, [1], scale=1.3).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    for row in mix_documents(docs_df, [1], scale=1.3).collect():
        actual_counts[row.doc_id, row.source] += len(brute_force.split_words(row.text))
    assert (
        dict(actual_counts) == dict(+planned_counts)
        and actual_counts[6000, "echo"] % 97
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    assert all(
        row.taken == 2 * row.size
        for row in plan_mix(
            make_documents_df(spark, make_edge_case_rows()), [1], scale=9
        ).collect()
    )


def test_empty_table(spark):
    assert mix_documents(make_documents_df(spark, []), [1]).count() == 0


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(make_documents_df(spark, []), {"web": -1})
