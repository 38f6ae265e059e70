"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_atlas.llm.pii import find_personal_data, fit_classifier
from incident_atlas.llm.pii.candidates import find_candidate_spans
from incident_atlas.llm.pii.model import estimate_reliabilities
from tests.llm import brute_force
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *"a_.@+- ()é\n0٣",
    "12",
    "255",
    "256",
    "007",
    "1.2.3",
    "a@b.c",
    "4111 1111",
    "11111111",
    "+49 30",
]
PII_CASES = {
    "Write to ann.lee@example.org today": "Write to <EMAIL> today",
    "Contact ann [at] example [dot] org today": "Contact <EMAIL> today",
    "login from 203.0.113.7 failed": "login from <IP> failed",
    "paid by card 4111 1111 1111 1111.": "paid by card <CARD>.",
    "my amex is 3782 822463 10005, thanks": "my amex is <CARD>, thanks",
    "call +1 (202) 555-0147 now": "call <PHONE> now",
    "phone: (202) 555-0147": "phone: <PHONE>",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN <IBAN> please",
    "his SSN is 078-05-1120": "his SSN is <SSN>",
    'set token = "0123456789abcdef0123456789abcdef" first': 'set token = "<SECRET>" first',
    "😀 signed, Maria Okonkwo": "😀 signed, <NAME>",
}
NON_PII_TEXTS = [
    "see the Apache License for more",
    "order 4111111111111112 was sent",
    "version 300.2.11.4 is out",
    "commit 0123456789abcdef0123456789abcdef01234567 fixes it",
    "invoice no. 2024 1187 5530 is due",
    "at 1700000000004 milliseconds",
]


@settings(deadline=None, max_examples=2000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_brute_force(text):
    assert sorted(
        span[:3] for span in find_candidate_spans(text) if span.base
    ) == sorted(brute_force.find_strict_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "@a", "+1", "a-", "Aa"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert not any(span.base for span in find_candidate_spans(unit * 200_000 + " x 1"))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    accuracy_draws, abstain_draws = rng.random((2, len(true_labels), 5))
    votes = np.where(accuracy_draws < true_reliabilities, true_labels, -true_labels) * (
        abstain_draws < 0.6
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_redacts_pii_and_preserves_other_text(spark):
    rows = (
        numbered(
            [
                *PII_CASES,
                *NON_PII_TEXTS,
                *(generate_text(seed, 80) for seed in range(20)),
            ]
            * 3
        )
        + make_edge_case_rows()
    )
    results = find_personal_data(make_documents_df(spark, rows)).collect()
    expected = [
        (
            row[0],
            PII_CASES.get(row[1], row[1] or ""),
            tuple(brute_force.find_strict_pii_spans(row[1])),
        )
        for row in rows
    ]
    actual = [
        (row.doc_id, row.redacted, tuple(span[:3] for span in row.spans if span.base))
        for row in results
    ]
    assert counted(actual) == counted(expected)


def test_base_spans_are_redacted_regardless_of_classifier_score(spark):
    untrained_classifier = fit_classifier(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, numbered(["version 127.0.0.1 and +10.20.30.40"]))
    [row] = find_personal_data(docs_df, untrained_classifier, threshold=1.0).collect()
    assert [span[:3] for span in row.spans] == [
        ("ip", 8, 17),
        ("ip", 23, 34),
        ("phone", 22, 34),
    ]
    assert row.redacted == "version <IP> and <PHONE>"


def test_empty_table(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
