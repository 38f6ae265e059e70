import numpy as np
import pytest

from incident_atlas.llm import pu_learning
from incident_atlas.llm.quality_classifier import (
    extract_document_features,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text[:20] * 30,
)


def is_good(doc_id):
    return doc_id % 4 != 0


ROWS = numbered(
    (str if is_good(n) else TEXT_CORRUPTIONS[n % 3])(generate_text(n, 40 + n % 200))
    for n in range(1200)
)


def make_trusted_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id LONG")


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    true_labels = rng.random(6000) < prior
    unlabelled = np.column_stack(
        [
            np.ones(6000),
            rng.normal(size=(6000, 3)) + np.where(true_labels, 1.3, -1.3)[:, None],
        ]
    )
    positives = np.column_stack([np.ones(2000), rng.normal(size=(2000, 3)) + 1.3])
    ranking_weights = pu_learning.fit_ranking(positives, unlabelled)
    histograms = (
        np.histogram(-examples @ ranking_weights, 400, (-20, 20))[0]
        for examples in (positives, unlabelled)
    )
    estimated_prior = pu_learning.estimate_prior(*histograms)
    weights = pu_learning.fit_non_negative(positives, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert np.mean((unlabelled @ weights > 0) == true_labels) > 0.97


def test_risk_is_non_negative():
    positives = np.array([[1.0, 1.0]])
    unlabelled = np.array([[1.0, -1.0]])
    assert pu_learning.non_negative_risk(
        np.array([0.0, 50.0]), positives, unlabelled, 0.9
    ) == pytest.approx(0)


def test_held_out_accuracy_with_bounded_training_sample(spark):
    features_df = extract_document_features(make_documents_df(spark, ROWS))
    trusted_ids_df = make_trusted_ids_df(spark, filter(is_good, range(0, 1200, 3)))
    model = fit_quality(
        features_df, trusted_ids_df, learn_from="doc_id < 900", max_examples=200
    )
    held_out = (
        features_df.filter("doc_id >= 900").select("doc_id", model.score()).collect()
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert (
        np.mean([(score >= 0.5) == is_good(doc_id) for doc_id, score in held_out])
        >= 0.98
    )
    noisy_ids_df = trusted_ids_df.union(
        make_trusted_ids_df(spark, [*range(900, 1200), None, 3, 3, 10**9])
    )
    assert (
        fit_quality(
            features_df.repartition(5),
            noisy_ids_df,
            learn_from="doc_id < 900",
            max_examples=200,
        )
        == model
    )


def test_filter_keeps_high_quality_rows_unchanged(spark):
    docs_df = make_documents_df(spark, ROWS + make_edge_case_rows())
    filtered_rows = drop_low_quality(
        docs_df, make_trusted_ids_df(spark, filter(is_good, range(600)))
    ).collect()
    ids = [row.doc_id for row in filtered_rows]
    assert (
        counted(filtered_rows) <= counted(docs_df)
        and ids.count(9005) == 2
        and ids.count(None) == 2
    )
    assert not {9001, 9002, 9003} & set(ids)
    assert sum((n in ids) == is_good(n) for n in range(1200)) >= 1185


def test_scores_are_neutral_without_trusted_documents(spark):
    scores_df = score_quality(
        make_documents_df(spark, make_edge_case_rows()), make_trusted_ids_df(spark, [])
    ).select("score")
    assert counted(scores_df) == {(0.0,): 4, (0.5,): len(make_edge_case_rows()) - 4}


def test_empty_table(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), make_trusted_ids_df(spark, [1])
        ).count()
        == 0
    )
