import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_atlas.llm import substring_dedup
from incident_atlas.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    replace_random_words,
    numbered,
    make_edge_case_rows,
    generate_text,
)


def assert_matches_brute_force(spark, rows, min_length):
    deduped = substring_dedup.remove_duplicate_substrings(
        make_documents_df(spark, rows), min_length
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in deduped
    ]
    assert counted(actual) == counted(brute_force.without_repeats(rows, min_length))


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 5),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, repeats):
    data = pattern * repeats
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    expected_lcp = [
        len(commonprefix([data[prev:], data[curr:]]))
        for prev, curr in pairwise([len(data), *suffix_array])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_vectorized_path_on_long_text():
    data = (generate_text(1, 8000) + "ab" * 200 + generate_text(1, 50)).encode()
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset : offset + 1000]
    )


def test_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text("passage", 150)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (400, 399)
    )
    texts = [
        *(
            f"{generate_text(seed, 30)} {passage[seed:]} {generate_text(-seed, 30)}"
            for seed in range(1, 30)
        ),
        *(
            f"{delimiter}{substring}{delimiter}"
            for substring in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        *(
            generate_text("alone", 100) + " and again " + generate_text("alone", 100),
            replace_random_words(generate_text("long", 40_000), 1, 300),
        ),
        *("x" * 400, "y" * 401, "ab" * 3000, "é" * 150 + "😀" * 101),
        # Matches must not span documents, even if the two halves of a text end up adjacent.
        *(
            generate_text("whole", 70),
            generate_text("whole", 70)[:250],
            generate_text("whole", 70)[250:],
        ),
        *[generate_text("hot", 90)] * 300,
    ]
    assert_matches_brute_force(spark, numbered(texts) + make_edge_case_rows(), 400)


def test_splitting_hot_anchors_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", 2)
    rng = random.Random(2)
    boilerplate = "a line that very many of the documents have in common"
    texts = [
        boilerplate.join("".join(rng.choices("ab", k=12)) for _ in range(3))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, numbered(texts), 64)


@pytest.mark.parametrize("rows", [[], numbered(["ab", "bc", "d"])])
def test_empty_table_and_single_byte_matches(spark, rows):
    assert_matches_brute_force(spark, rows, 1)
