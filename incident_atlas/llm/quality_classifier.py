"""Document quality classifier trained with positive-unlabelled learning.

Trusted documents are the positives, and the corpus is the unlabelled set. Weights are fitted on a bounded sample of
each. The class prior (the fraction of high-quality documents) is estimated from the full corpus. Each text is reduced
to a small feature vector and scored in plain SQL, so no text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.draws import DEFAULT_SEED, uniform_sql
from incident_atlas.functions.sql import exprs, literal
from incident_atlas.llm.pu_learning import estimate_prior, fit_non_negative, fit_ranking
from incident_atlas.llm.quality_features import FEATURES, extract_text_features
from incident_atlas.llm.texts import TEXT_BYTES
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

MAX_EXAMPLES = 20_000
_RANKING_BINS = 1000
# Floor on the standard deviation, so standardising does not amplify near-constant features.
_MIN_DEVIATION = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a bias, one weight per entry in ``FEATURES``, and the estimated class prior."""

    weights: tuple[float, ...] = (0.0,) * (1 + len(FEATURES))
    prior: float | None = None

    def score(self) -> Column:
        """Return a score in [0, 1] computed from the ``features`` column. Texts without words score 0."""
        return F.expr(f"if(features[0] = 0, 0D, {_probability_sql(self.weights)})")


def score_quality(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """Fit a quality model and return ``doc_id, score`` for every row. ``options`` are passed to ``fit_quality``.

    Scoring uses the full text, without truncation, and no other column. Null, empty or blank texts score 0. With no
    trusted documents the model is untrained and all other texts score 0.5. Duplicate rows get the same score, rows
    with a null id are scored but never trusted, and empty input returns no rows.
    """
    features_df = materialize_to_parquet(extract_document_features(docs))
    return features_df.select(
        "doc_id",
        fit_quality(features_df, trusted_ids, **options).score().alias("score"),
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, min_score: float = 0.5, **options
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns.

    Features are recomputed during filtering, because joining to the stored features would shuffle the text.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        model = fit_quality(
            scratch.store(extract_document_features(docs)), trusted_ids, **options
        )
    featurized_df = docs.select(F.struct("*").alias("document"), _features_column())
    return featurized_df.filter(model.score() >= min_score).select("document.*")


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, features`` for every row."""
    return docs.select("doc_id", _features_column())


def fit_quality(
    features_df: DataFrame,
    trusted_ids: DataFrame,
    *,
    learn_from: str = "true",
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on the ``extract_document_features`` rows that match the SQL predicate ``learn_from``.

    ``trusted_ids`` lists the ``doc_id`` of high-quality documents; null, duplicate and unknown ids are ignored. Weights
    are fitted on a sample of at most ``max_examples`` positives and ``max_examples`` unlabelled rows.
    """
    labels_df = (
        trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    train_df = features_df.filter(learn_from).filter("features[0] > 0")
    joined_df = train_df.filter("doc_id IS NOT NULL").join(labels_df, "doc_id", "left")
    with ScratchTables(features_df.sparkSession) as scratch:
        examples_df = scratch.store(
            joined_df.unionByName(
                train_df.filter("doc_id IS NULL"), allowMissingColumns=True
            ).selectExpr(
                "features",
                "trusted IS NOT NULL AS trusted",
                f"{uniform_sql(seed, 'doc_id', 'features')} AS draw",
            )
        )
        n_trusted, n_total = examples_df.selectExpr(
            "count_if(trusted)", "count(*)"
        ).first()
        if not n_trusted:
            return QualityModel()
        positives = _sample_features(
            examples_df.filter("trusted"), n_trusted, max_examples
        )
        unlabelled = _sample_features(examples_df, n_total, max_examples)

        std = np.maximum(unlabelled.std(axis=0), _MIN_DEVIATION)
        scaling_matrix = np.diag(1 / std)
        scaling_matrix[0] = -unlabelled.mean(axis=0) / std
        scaling_matrix[0, 0] = 1
        positives, unlabelled = positives @ scaling_matrix, unlabelled @ scaling_matrix
        prior = _estimate_corpus_prior(
            examples_df, scaling_matrix @ fit_ranking(positives, unlabelled)
        )
    return QualityModel(
        tuple(
            (scaling_matrix @ fit_non_negative(positives, unlabelled, prior)).tolist()
        ),
        prior,
    )


def _features_column() -> Column:
    """Build the ``features`` column. The UDF is marked nondeterministic so Spark does not inline it per score term."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_features(text.as_py()) for text in texts),
            pa.list_(pa.float32()),
        )

    return (
        F.arrow_udf(extract_batch, "ARRAY<FLOAT>")
        .asNondeterministic()(F.expr(TEXT_BYTES))
        .alias("features")
    )


def _sample_features(
    examples_df: DataFrame, n_rows: int, sample_size: int
) -> np.ndarray:
    """Collect the features of the rows with the smallest ``draw`` and prepend an intercept column.

    Pre-filtering on ``draw`` avoids computing a full top-k in every task.
    """
    candidates_df = examples_df.filter(
        f"draw <= {literal((1.05 * sample_size + 50) / n_rows)}"
    )
    values = (
        candidates_df.orderBy("draw")
        .limit(sample_size)
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
        .flatten()
    )
    return np.insert(
        values.to_numpy().astype(float).reshape(-1, len(FEATURES)), 0, 1, axis=1
    )


def _estimate_corpus_prior(
    examples_df: DataFrame, ranking_weights: np.ndarray
) -> float:
    bins = examples_df.groupBy(
        F.expr(f"int({_RANKING_BINS} * {_probability_sql(ranking_weights)}) AS bin")
    )
    _, positive_hist, unlabelled_hist = np.array(
        sorted(bins.agg(*exprs("count_if(trusted)", "count(*)")).collect())[::-1]
    ).T
    return estimate_prior(positive_hist, unlabelled_hist)


def _probability_sql(weights: tuple[float, ...] | np.ndarray) -> str:
    terms = "".join(
        f" + {literal(weight)} * features[{i}]" for i, weight in enumerate(weights[1:])
    )
    return f"(1 / (1 + exp(-({literal(weights[0])}{terms}))))"
