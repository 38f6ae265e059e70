"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Each shuffle merges ``fan_in`` adjacent runs, as in a binomial
reduction, until one run remains. Merged runs are range-partitioned by digest instead of being sent to a single
task, so tasks stay balanced at every level and each exchanges data with only ``fan_in`` others. Even a hot key
covering a third of the corpus is reduced to one entry per run from the first level on.

Runs are sorted by a short digest. Two entries merge only if their length and SHA-256 also match, and the
merged entry retains the preferred id and the row count. Only built-in SQL is used, and no text is shuffled.
"""

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.rows import ROW_KEY, select_kept_documents
from incident_atlas.llm.skew import salted_join
from incident_atlas.llm.texts import TEXT, lower_ascii
from incident_atlas.sources.scratch import materialize_to_parquet

DIGEST_BITS = 40
# Per strategy: the aggregate that selects the row to keep, and a leading sort key that prefers non-null ids.
_KEEP_STRATEGIES = {
    "smallest": ("min", "doc_id IS NULL"),
    "largest": ("max", "doc_id IS NOT NULL"),
}


def find_copies(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = True,
    fan_in: int = 8,
) -> DataFrame:
    """Find exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256, row_key`` for each row.

    Texts are compared in full, by default after ASCII lowercasing; null text is treated as empty. Exactly one row
    per group is ``kept``, even with duplicate rows or tied ids: the one with the smallest or largest id. A null id is
    kept only if all ids in its group are null. Other columns only break ties. Empty input returns no rows.
    """
    if keep not in _KEEP_STRATEGIES or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    agg_func, null_rank = _KEEP_STRATEGIES[keep]
    text = lower_ascii(TEXT) if ignore_case else TEXT
    rows = materialize_to_parquet(
        docs.selectExpr(
            "doc_id", f"{ROW_KEY} AS row_key", f"{text} AS text"
        ).selectExpr(
            f"struct({null_rank} AS rank, doc_id, row_key, monotonically_increasing_id() AS number) AS row",
            f"shiftrightunsigned(xxhash64(text), {64 - DIGEST_BITS}) AS digest",
            "struct(octet_length(text) AS length, unhex(sha2(text, 256)) AS sha256) AS proof",
        )
    )
    groups = materialize_to_parquet(
        merge_runs(rows, agg_func, fan_in)
        .filter("size > 1")
        .select("proof", "keeper", "size")
    )
    return salted_join(
        rows, groups, "proof", spread_by="row.number", how="left"
    ).selectExpr(
        "row.doc_id",
        "coalesce(keeper, row).doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(keeper, row).number = row.number AS kept",
        "lower(hex(proof.sha256)) AS text_sha256",
        "row.row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, preserving all columns."""
    return select_kept_documents(find_copies(docs, **options), docs)


def merge_runs(rows: DataFrame, agg_func: str, fan_in: int) -> DataFrame:
    """Tree-reduce ``(digest, proof, row)`` to one ``(digest, proof, keeper, size)`` row per distinct text."""
    with_run_id = rows.withColumn("run", F.spark_partition_id())
    n_runs = with_run_id.selectExpr("coalesce(max(run), 0) + 1").first()[0]
    entries = with_run_id.selectExpr(
        f"run % {n_runs} AS run", "digest", "proof", "row AS keeper", "1L AS size"
    )
    entries = _merge_level(entries, agg_func, n_runs, ranges=1)
    remaining_runs = n_runs
    while remaining_runs > 1:
        remaining_runs = math.ceil(remaining_runs / fan_in)
        regrouped = entries.withColumn("run", F.expr(f"run DIV {fan_in}"))
        entries = _merge_level(
            regrouped,
            agg_func,
            remaining_runs,
            ranges=math.ceil(n_runs / remaining_runs),
        )
    return entries.drop("run")


def _merge_level(
    entries: DataFrame, agg_func: str, n_runs: int, ranges: int
) -> DataFrame:
    """Repartition by run and digest range, then sort each partition and merge its duplicate entries."""
    partition_expr = (
        f"int(run * {ranges} + shiftright(digest * {ranges}, {DIGEST_BITS}))"
    )
    sort_keys = ("task", "run", "digest", "proof")
    return (
        entries.withColumn("task", F.expr(partition_expr))
        .repartitionById(n_runs * ranges, "task")
        .sortWithinPartitions(*sort_keys)
        .groupBy(*sort_keys)
        .agg(*exprs(f"{agg_func}(keeper) AS keeper", "sum(size) AS size"))
        .drop("task")
    )
