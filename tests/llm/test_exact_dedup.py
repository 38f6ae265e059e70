import hashlib
from collections import defaultdict

import pytest

from incident_atlas.llm import exact_dedup
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)

TEXTS = [generate_text(seed % 150, 12) for seed in range(600)]
ROWS = (
    numbered([*TEXTS, *map(str.upper, TEXTS[:40]), *["A hot text"] * 400])
    + make_edge_case_rows()
)


def compute_expected(rows, pick, normalise=brute_force.lower):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256(normalise(text).encode()).hexdigest()].append(
            doc_id
        )
    results = []
    for digest, ids in ids_by_digest.items():
        canonical_id = pick(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        results += [
            (doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            for i, doc_id in enumerate(ids)
        ]
    return counted(results)


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_duplicate_groups_match_brute_force(spark, keep, pick, fan_in):
    result_df = exact_dedup.find_copies(
        make_documents_df(spark, ROWS, partitions=7), keep=keep, fan_in=fan_in
    )
    assert counted(result_df.drop("row_key")) == compute_expected(ROWS, pick)


def test_colliding_digests_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST_BITS", 2)
    result_df = exact_dedup.find_copies(
        make_documents_df(spark, ROWS), ignore_case=False
    )
    assert counted(result_df.drop("row_key")) == compute_expected(
        ROWS, min, lambda text: text or ""
    )


def test_merge_tree_uses_one_exchange_and_sorted_merge_per_level(spark):
    input_df = spark.range(0, 100, numPartitions=9).selectExpr(
        "id % 7 AS digest", "struct(id % 7) proof", "struct(id) row"
    )
    merged_df = exact_dedup.merge_runs(input_df, "min", fan_in=3)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "HashAggregate" not in plan
    assert sorted((row.digest, row.keeper.id) for row in merged_df.collect()) == [
        (n, n) for n in range(7)
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and counted(rows) <= counted(docs_df)
    assert sorted(brute_force.lower(row.text) for row in rows) == sorted(
        {brute_force.lower(row[1]) for row in ROWS}
    )


def test_empty_table(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
