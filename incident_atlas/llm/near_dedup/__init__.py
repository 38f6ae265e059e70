"""Near-duplicate detection using a chosen-path similarity join on word shingles.

Documents with identical shingle sets are first collapsed into one *member*. ``chosen_path`` generates candidates,
``confirm`` verifies them on their full sets, and ``components`` groups the verified links into connected components.
No step enumerates all pairs in a group: links are represented as star graphs, which preserve connectivity.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs
from incident_atlas.llm.near_dedup.chosen_path import ForestConfig, find_candidate_stars
from incident_atlas.llm.near_dedup.components import connected_components
from incident_atlas.llm.near_dedup.confirm import verify_candidate_links
from incident_atlas.llm.near_dedup.shingles import with_signatures
from incident_atlas.llm.rows import ROW_KEY, select_kept_documents
from incident_atlas.llm.skew import salted_join
from incident_atlas.llm.texts import TEXT_BYTES
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when the Jaccard similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, 0.5 <= threshold <= 1 and 0 < recall < 1"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find near duplicates, returning ``doc_id, n_shingles, component_id, component_size, kept, row_key`` per row.

    The full text is ASCII-lowercased and tokenized on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Null or blank text has no shingles and never matches. Every link is
    verified on the full shingle sets, with shingles compared by 64-bit hash.

    ``component_id`` is the smallest id in the connected component, null only if all its ids are. Exactly one row with
    that id is ``kept``, even with duplicate rows or ids. Other columns only break ties. Empty input returns no rows.
    """
    texts = docs.selectExpr("doc_id", f"{ROW_KEY} AS row_key", f"{TEXT_BYTES} AS data")
    forest_config = ForestConfig.for_recall(
        similarity.threshold, similarity.recall, similarity.seed
    )
    with ScratchTables(docs.sparkSession) as scratch:
        signatures = with_signatures(texts, similarity.shingle_words, similarity.seed)
        row_expr = "struct(doc_id IS NULL AS unnamed, doc_id, row_key, monotonically_increasing_id() AS number) AS row"
        rows = scratch.store(
            signatures.selectExpr(row_expr, "set_digest", "n_shingles", "signature")
        )
        non_empty_rows = rows.filter("n_shingles > 0")
        members = scratch.store(
            non_empty_rows.groupBy("set_digest", "n_shingles")
            .agg(
                *exprs(
                    "min(row) AS first",
                    "count(*) AS size",
                    "first(signature) AS signature",
                )
            )
            .withColumn("member", F.col("first.number"))
        )

        candidates = find_candidate_stars(
            members.select("member", "n_shingles", "signature"), forest_config, scratch
        )
        links = verify_candidate_links(
            candidates,
            members.select("member", "n_shingles", "first.row_key"),
            texts,
            similarity.shingle_words,
            Fraction(str(similarity.threshold)).limit_denominator(10**6),
            scratch,
        )
        groups = _build_duplicate_groups(
            members, connected_components(links, scratch), scratch
        )

        joined = salted_join(
            non_empty_rows, groups, "set_digest", spread_by="row.number", how="left"
        )
        all_rows = joined.unionByName(
            rows.filter("n_shingles = 0"), allowMissingColumns=True
        )
        return materialize_to_parquet(
            all_rows.selectExpr(
                "row.doc_id",
                "n_shingles",
                "coalesce(keeper, row).doc_id AS component_id",
                "coalesce(component_size, 1) AS component_size",
                "coalesce(keeper, row).number = row.number AS kept",
                "row.row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per group found by ``find_near_duplicates``, preserving all columns."""
    return select_kept_documents(find_near_duplicates(docs, similarity), docs)


def _build_duplicate_groups(
    members: DataFrame, components: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``set_digest, size, keeper, component_size`` for each shingle set that belongs to a duplicate group."""
    duplicates = scratch.store(
        members.join(components.toDF("member", "component"), "member", "left")
        .filter("size > 1 OR component IS NOT NULL")
        .selectExpr(
            "set_digest", "size", "first", "coalesce(component, member) AS component"
        )
    )
    component_aggs = exprs(
        "count(*) AS n_sets", "min(first) AS keeper", "sum(size) AS component_size"
    )
    component_stats = scratch.store(
        duplicates.groupBy("component").agg(*component_aggs)
    )
    joined = salted_join(
        duplicates, component_stats, "component", size="n_sets", spread_by="set_digest"
    )
    return scratch.store(
        joined.select("set_digest", "size", "keeper", "component_size")
    )
