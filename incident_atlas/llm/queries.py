"""Predefined reports over a data directory containing ``documents``, ``labels`` and ``pages``.

Each report applies one operator to a full table. Long outputs are hashed so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_atlas.llm import pieces
from incident_atlas.llm.exact_dedup import find_copies
from incident_atlas.llm.mixing import plan_mix
from incident_atlas.llm.near_dedup import SimilarityConfig, find_near_duplicates
from incident_atlas.llm.pii import find_personal_data
from incident_atlas.llm.pii.candidates import BASE_KINDS
from incident_atlas.llm.quality_classifier import score_quality
from incident_atlas.llm.quality_rules import judge_quality
from incident_atlas.llm.sharding import (
    build_uniform_tree,
    shard_documents,
    assign_shard,
)
from incident_atlas.llm.substring_dedup import remove_duplicate_substrings
from incident_atlas.llm.warc import read_archives, write_archives
from incident_atlas.session import resolve_output_folder
from incident_atlas.sources.tables import read_table

NUM_SHARDS = 40
# 20% holdout split, excluded from classifier training. Rows with a null id are never held out.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 <=> 0"
MIN_QUALITY = 0.3
# Source weights cycle through 3, 1, 2 in name order. The total budget is 1.5 times the corpus size.
MIX_CONFIG = {"weights": (3, 1, 2), "scale": 1.5, "max_epochs": 2}


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles and a similarity threshold of 0.8."""
    clusters_df = find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )
    return clusters_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "component_size",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_copies(_read_documents(spark, data_dir), keep="largest").drop("row_key")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, hashes of its token ids and decoded text, and the bytes its tokens span."""
    return pieces.encode(
        _read_documents(spark, data_dir), pieces.read_model(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(offsets[size(ids)] - offsets[0]) AS spanned_bytes",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a hash of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_personal_data(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across ``NUM_SHARDS`` shards keyed by id, and its shard after adding one."""
    index_df = shard_documents(
        _read_documents(spark, data_dir), build_uniform_tree(NUM_SHARDS)
    )
    rebalanced_shard = assign_shard(build_uniform_tree(NUM_SHARDS + 1)).alias(
        "grown_shard"
    )
    return index_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``out_dir`` (default: the shared folder) and return the records read back."""
    out_dir = resolve_output_folder(spark, out_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), out_dir)
    records_df = read_archives(spark, out_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes removed from each text as duplicate substrings (400+ bytes) and a hash of the remainder."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores_df = score_quality(
        _read_documents(spark, data_dir),
        read_trusted_ids(spark, data_dir),
        learn_from=f"NOT ({HOLDOUT_CONDITION})",
    )
    return scores_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it passes its cohort's quality rules, and any failed rules."""
    results_df = judge_quality(_read_documents(spark, data_dir, "lang", "source"))
    return results_df.drop("row_key").withColumn(
        "failed_rules", F.array_join("failed_rules", ",")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``MIX_CONFIG``."""
    plan_df = plan_mix(_read_documents(spark, data_dir, "source"), **MIX_CONFIG)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled high quality, excluding the holdout split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(f"quality = 1 AND NOT ({HOLDOUT_CONDITION})")
        .select("doc_id")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
