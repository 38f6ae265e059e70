"""Skew-resistant joins and prefix sums for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.functions.sql import literal

# A hot key holds more than 1 / MAX_HOT_KEYS of the rows, so there are always fewer than MAX_HOT_KEYS of them.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 256


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    on: str,
    *,
    spread_by: str,
    size: str = "size",
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the materialized ``groups_df``, whose ``size`` column holds the row count per join key.

    Hot keys are salted with a hash of the ``spread_by`` expression, and the number of salts grows with the key's row
    count. The join key must have the same type on both sides.
    """
    salt_count = _salt_count_sql(groups_df, f"xxhash64({on})", size)
    salted_df = df.withColumn("salt", F.expr(f"pmod(hash({spread_by}), {salt_count})"))
    replicated_df = groups_df.withColumn("salts", F.expr(salt_count)).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    return salted_df.join(replicated_df, [on, "salt"], how).drop("salt", "salts")


def _salt_count_sql(groups_df: DataFrame, key_hash: str, size: str) -> str:
    """Return SQL for a key's salt count: a power of four for the bounded set of hot keys, and 1 for all others."""
    total_rows, max_size = groups_df.selectExpr(
        f"coalesce(sum({size}), 0)", f"coalesce(max({size}), 0)"
    ).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_rows // MAX_HOT_KEYS)
    if max_size <= rows_per_salt:
        return "1"
    salt_count = f"int(pow(4, ceil(log(4, {size} / {rows_per_salt}))))"
    hot_keys = sorted(
        groups_df.filter(f"{size} > {rows_per_salt}")
        .selectExpr(salt_count, key_hash)
        .collect()
    )
    cases = (
        f"WHEN {key_hash} IN ({', '.join(literal(key) for _, key in keys)}) THEN {count}"
        for count, keys in groupby(hot_keys, itemgetter(0))
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def partition_by_range(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition ``df`` by ``group_col`` and ``order_by`` into partitions of roughly equal size.

    Adds the partition ID as ``range``. The boundaries are sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(group_col, *order_by).withColumn(
        "range", F.spark_partition_id()
    )


def with_prefix_sum(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], value_expr: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_expr`` over the preceding rows of the same group.

    ``df`` must be the materialized output of ``partition_by_range``. Each partition computes a local prefix sum and
    offsets it by the group's total in earlier partitions. Only the first group in a partition can have an offset, so
    the broadcast offsets table has at most one row per partition.
    """

    def preceding_rows(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    offsets_df = (
        df.groupBy(group_col, "range")
        .agg(F.expr(f"sum({value_expr}) AS total"))
        .withColumn(
            "start",
            F.sum("total").over(
                preceding_rows(Window.partitionBy(group_col).orderBy("range"))
            ),
        )
        .filter("start IS NOT NULL")
        .select(F.struct(group_col, "range").alias("stretch"), "start")
    )
    local_sum = F.sum(F.expr(value_expr)).over(
        preceding_rows(Window.partitionBy(group_col, "range").orderBy(*order_by))
    )
    return (
        df.withColumns({"inside": local_sum, "stretch": F.struct(group_col, "range")})
        .join(F.broadcast(offsets_df), "stretch", "left")
        .withColumn("before", F.expr("coalesce(start, 0) + coalesce(inside, 0)"))
        .drop("range", "stretch", "start", "inside")
    )
