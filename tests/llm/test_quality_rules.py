import random

import numpy as np
import pytest

from incident_atlas.llm import quality_rules
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)


def with_symbols(seed):
    return generate_text(seed, 100).replace(" ", " * ", 30 + seed % 20)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "a ", "b ", "b ", " ", "\n", "\r\n", "#", "<é>", "😀 ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    rows = (
        numbered(
            [*texts, "a " * 5, "a " * 6, "a b c d e x a b c d e", "spam " * 50_000]
        )
        + make_edge_case_rows()
    )
    results = quality_rules.judge_quality(make_documents_df(spark, rows)).collect()
    expected_counts = [(row[0], *brute_force.text_counts(row[1])) for row in rows]
    assert counted([row[:7] for row in results]) == counted(
        [(*c, c[1] < 10 or 100 * c[5] > 20 * c[1]) for c in expected_counts]
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in results
    )


def test_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    rows = [
        *numbered((generate_text(seed, 100) for seed in range(600)), "prose"),
        *numbered(map(with_symbols, range(80)), "tables", first=1000),
        *numbered(
            [
                with_symbols(1),
                generate_text(1, 100).upper(),
                generate_text(2, 200).replace("x ", "x"),
            ],
            "prose",
            first=2000,
        ),
        *numbered(
            [with_symbols(2), with_symbols(3), generate_text("small", 100)],
            None,
            first=3000,
        ),
    ]
    docs_df = make_documents_df(spark, rows + rows[:1])
    filtered_df = quality_rules.filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[0] for row in counted(docs_df) - counted(filtered_df)) == [
        2000,
        2001,
        2002,
        3000,
        3001,
    ]


def test_merged_sketches_approximate_exact_quartiles(spark):
    values = np.concatenate(
        [np.zeros(500), np.random.default_rng(1).lognormal(0, 3, 4500)]
    )
    signals = [quality_rules.Signal("x", "x", 0.0)]
    metrics_df = spark.createDataFrame(
        enumerate(values.tolist()), "id LONG, x DOUBLE"
    ).selectExpr("*", "id % 3 cohort")
    left_df, right_df = (
        quality_rules.build_quantile_sketches(metrics_df.filter(predicate), signals)
        for predicate in ("id < 1000", "id >= 1000")
    )
    [merged] = quality_rules.compute_quartiles(
        left_df.union(right_df), "true"
    ).collect()
    expected = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    assert merged.n == 5000 and [merged.lower, merged.upper] == pytest.approx(
        expected, rel=quality_rules.RELATIVE_ERROR
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert [
        row.kept
        for row in quality_rules.judge_quality(make_documents_df(spark, rows)).collect()
    ] == [False] * len(rows)
