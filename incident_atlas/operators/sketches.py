"""Approximate per-cluster statistics using mergeable sketches, with a single scan and fixed-size state per cluster."""

from pyspark.sql import DataFrame, GroupedData

from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import ATTRIBUTES

# 2^14 entries keep the standard error of a distinct count under 1%. Smaller counts are exact.
_DISTINCT_SKETCH_BITS = 14
# This size gives a quantile rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 2**14
# Sketches are merged in two stages, so no task merges more than this many, even with a million input splits.
MERGE_WIDTH = 1000


def estimate_distinct_counts(members: DataFrame) -> DataFrame:
    """Return each cluster's size and approximate distinct counts of times, categories and full records.

    A theta sketch retains the smallest hashes, so the estimate does not depend on row order.
    Values are hashed first because the sketch ignores empty strings.
    """

    def sketch_sql(name: str, *columns: str) -> str:
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        value_hash = f"if({not_null}, xxhash64({', '.join(columns)}), NULL)"
        return f"theta_sketch_agg({value_hash}, {_DISTINCT_SKETCH_BITS}) AS {name}"

    def estimate_sql(name: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({name}, {_DISTINCT_SKETCH_BITS})) AS {name}"

    metrics = {
        "distinct_times": ["time_of_day"],
        "distinct_categories": ["category"],
        "distinct_records": ATTRIBUTES,
    }
    partials = _build_partial_sketches(
        members, *(sketch_sql(name, *columns) for name, columns in metrics.items())
    )
    return partials.agg(*exprs("sum(n) AS n", *map(estimate_sql, metrics)))


def estimate_distance_quantiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and the maximum and approximate 50th, 90th and 99th percentiles of ``distance``."""
    sketch_sql = f"kll_sketch_agg_double(distance, {_QUANTILE_SKETCH_SIZE}) AS sketch"
    merge_sql = f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})"
    quantiles_sql = (
        f"kll_sketch_get_quantile_double({merge_sql}, array(0.5D, 0.9D, 0.99D)) AS q"
    )
    return (
        _build_partial_sketches(
            assignments, sketch_sql, "max(distance) AS max_distance"
        )
        .agg(*exprs("sum(n) AS n", quantiles_sql, "max(max_distance) AS max_distance"))
        .selectExpr(
            "cluster_id",
            "n",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_distance",
        )
    )


def find_frequent_pairs(members: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find the (category, community) pairs whose share of a cluster's members is at least ``min_support``.

    The sketch is sized to keep the error below 10% of ``min_support``, and the reporting threshold is 90% of
    ``min_support`` so that no frequent pair is missed. Members with a null in either column are ignored.
    """
    threshold = 0.9 * min_support
    max_tracked = int(50 / min_support)
    sketch_sql = (
        f"approx_top_k_accumulate(concat(area, ',', category), {max_tracked}) AS sketch"
    )
    pairs_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {int(2 / threshold)}) AS pairs"
    return (
        _build_partial_sketches(
            members.filter("category IS NOT NULL AND area IS NOT NULL"), sketch_sql
        )
        .agg(*exprs("sum(n) AS n_cluster", pairs_sql))
        .selectExpr("cluster_id", "n_cluster", "inline(pairs) AS (pair, n_estimate)")
        .filter(f"n_estimate >= {threshold}D * n_cluster")
        .selectExpr(
            "cluster_id",
            "substr(pair, instr(pair, ',') + 1) AS category",
            "int(substring_index(pair, ',', 1)) AS area",
            "n_estimate",
            "n_cluster",
        )
    )


def _build_partial_sketches(df: DataFrame, *agg_exprs: str) -> GroupedData:
    """Pre-aggregate each cluster's count and sketches per ``MERGE_WIDTH`` partitions, grouped for the final merge."""
    grouped = df.selectExpr(
        "*", f"spark_partition_id() DIV {MERGE_WIDTH} AS _part"
    ).groupBy("cluster_id", "_part")
    return grouped.agg(*exprs("count(*) AS n", *agg_exprs)).groupBy("cluster_id")
