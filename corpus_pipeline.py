"""Corpus preprocessing pipeline that converts raw documents to token ids for a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, without truncating
its input texts. All stages except the last preserve their input columns, regardless of name. Null ids, languages and
sources are treated as ordinary values, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.llm import pieces
from incident_atlas.llm.exact_dedup import drop_exact_duplicates
from incident_atlas.llm.mixing import mix_documents
from incident_atlas.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from incident_atlas.llm.quality_classifier import drop_low_quality
from incident_atlas.llm.queries import MIN_QUALITY, MIX_CONFIG, read_trusted_ids
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet
from incident_atlas.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positive examples in the ``labels`` table.

    Null and blank texts are dropped. Duplicate rows are all kept or all dropped. If there are no positive labels,
    all non-blank texts are kept.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir), MIN_QUALITY)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal. Exactly one row is kept among duplicate rows or rows tied on that id.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group connected by 80% five-word shingle similarity.

    Null and blank texts never match and are always kept. Among other duplicate or tied rows, exactly one is kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's word budget.

    Null and blank texts are excluded. Duplicate rows count separately. One text per source may be truncated to fit.
    """
    return mix_documents(docs, **MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, n_tokens, ids``, token ``offsets`` in the text, and ``decoded_sha256``.

    The hash is computed on the text decoded from the ids. A null or empty text has no ids and decodes to an empty
    string. Duplicate rows are encoded and decoded separately.
    """
    return pieces.encode(docs, pieces.read_model(), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) n_tokens",
        "ids",
        "offsets",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables(spark) as scratch:
        for stage_index, stage in enumerate(intermediate_stages):
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_docs)
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))
