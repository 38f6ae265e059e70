"""Tests for operators that handle skewed keys, high-diameter graphs and large tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_atlas.clustering import density
from incident_atlas.operators import joins, quantiles
from incident_atlas.operators.components import connected_components
from incident_atlas.operators.frames import collect_bounded
from incident_atlas.queries import other_features, other_features_sql
from incident_atlas.session import setting
from tests import made_up
from tests.comparing import assert_matches_sql, frame, rows


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_balances_partitions_and_matches_plain_join(
    spark, how
):
    facts_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = joins.lookup(
            facts_df,
            lookup_df,
            ["key"],
            table_bytes=joins.BROADCAST_BYTES + 1,
            spread_by="id",
            how=how,
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


def test_order_statistics_are_exact_for_ties_weights_and_wide_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "BUCKETS", 50)
    rng = np.random.default_rng(5)
    groups = {
        1: rng.normal(size=900),
        2: np.repeat([1.0, 2.0], 450),
        3: 10 ** rng.uniform(-3, 9, 900),
        4: [7.0],
    }
    records = [
        (id_, float(value), i % 3 + 1)
        for id_, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = frame(spark, records, "id LONG, value DOUBLE, copies LONG")
    expanded_values = {
        id_: sorted(v for g, v, weight in records if g == id_ for _ in range(weight))
        for id_ in groups
    }
    for rank_fn in (lambda n: 1, lambda n: (n + 1) // 2, lambda n: n):
        expected = {
            id_: values[rank_fn(len(values)) - 1]
            for id_, values in expanded_values.items()
        }
        assert (
            quantiles.find_values_at_rank(df, "id", "value", rank_fn, weight="copies")
            == expected
        )


def test_connected_components_of_path_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-1, -2), (-2, -1)]
    )
    components_df = connected_components(frame(spark, edges, "a LONG, b LONG"))
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(stats_df.collect()) == [(-2, -1, 2), (0, 600, 601), (1000, 1299, 300)]


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    components_df = connected_components(
        spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 20
    )


def test_hot_spots_merge_across_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(density, "TILE_SIDE", 3)
    rng = random.Random(2)
    dense_cells = [
        (east, north)
        for east in range(-9, 9)
        for north in range(-9, 9)
        if rng.random() < 0.33
    ]
    cells = dense_cells * 9 + [(100 + 2 * i, 0) for i in range(10 * len(dense_cells))]
    incidents = [
        {
            "incident_id": i,
            "category": rng.choice(["a", "b", None]),
            "east_km": east / 4,
            "north_km": north / 4,
        }
        for i, (east, north) in enumerate(cells)
    ]
    data_dir = made_up.write_tables(tmp_path, {"incidents": incidents})
    hot_spots_df = other_features.density_hot_spots(spark, data_dir)
    assert_matches_sql(hot_spots_df, other_features_sql.DENSITY_HOT_SPOTS, data_dir)
    assert hot_spots_df.agg(F.max("n_cells")).first()[0] > 9


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")
