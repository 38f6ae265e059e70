from collections import Counter

from pyspark.sql import functions as F

from incident_atlas.llm.skew import salted_join, partition_by_range, with_prefix_sum
from incident_atlas.session import setting
from incident_atlas.sources.scratch import materialize_to_parquet


def skewed_df(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "id % 7 AS value"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    key_counts = materialize_to_parquet(
        skewed_df(spark)
        .groupBy("key")
        .agg(F.expr("count(*) AS size"))
        .filter("key < 10")
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined = salted_join(
            skewed_df(spark), key_counts, "key", spread_by="id", how="left"
        )
        rows = joined.select("size", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.size for row in rows) == {10_000: 10_000, 1: 6, None: 19_994}
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_prefix_sum_carries_across_range_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partitioned = materialize_to_parquet(
            partition_by_range(
                skewed_df(spark).withColumn("key", F.expr("nullif(key % 5, 0)")),
                "key",
                ["id"],
            )
        )
    assert partitioned.filter("key IS NULL").select("range").distinct().count() > 2
    totals = Counter()
    for row in (
        with_prefix_sum(partitioned, "key", ["id"], "value").orderBy("id").collect()
    ):
        assert row.before == totals[row.key]
        totals[row.key] += row.value
