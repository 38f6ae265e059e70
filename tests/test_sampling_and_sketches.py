from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from incident_atlas.functions.draws import poisson_count, uniform_sql
from incident_atlas.operators import sketches
from incident_atlas.operators.sampling import (
    sample_weighted_rows,
    sample_per_group,
    held_out,
)
from incident_atlas.queries import inputs, profiles, quality
from tests import brute_force
from tests.comparing import frame, get_executed_plan, rows


@pytest.fixture
def clusters(data_dir):
    members_by_cluster = defaultdict(list)
    for row in brute_force.read_cluster_members(data_dir):
        members_by_cluster[row["cluster_id"]].append(row)
    return members_by_cluster


def test_cluster_samples_are_distinct_members(spark, data_dir, clusters):
    actual = profiles.sample_cluster_members(spark, data_dir).collect()
    assert len({row.incident_id for row in actual}) == len(actual)
    for id_, members in clusters.items():
        sampled_rows = [row for row in actual if row.cluster_id == id_]
        assert sorted(row.draw_no for row in sampled_rows) == list(
            range(1, min(50, len(members)) + 1)
        )
        candidates = {
            (m["incident_id"], m["time_of_day"], m["category"], m["area"], len(members))
            for m in members
        }
        assert {row[2:] for row in sampled_rows} <= candidates


def test_cluster_samples_are_independent_of_partitioning(spark, awkward_dir):
    members_df = inputs.read_labelled_incidents(spark, awkward_dir).select(
        "cluster_id", "incident_id"
    )
    first, second = (
        rows(
            sample_per_group(members_df.repartition(n), "cluster_id", "incident_id", 5)
        )
        for n in (1, 9)
    )
    assert first == second


def test_sample_per_group_is_uniform(spark):
    sampled_df = sample_per_group(
        spark.range(20_000).selectExpr("id", "id DIV 10 AS part"), "part", "id", 1
    )
    assert all(
        150 < n < 250
        for _, n in sampled_df.groupBy(F.expr("id % 10")).count().collect()
    )


def test_weighted_sampling_is_proportional_and_without_replacement(spark):
    counts_df = frame(
        spark,
        [("common", 3 * 10**11), ("rarer", 10**11), ("once", 1)],
        "item STRING, n LONG",
    )
    sample_counts = Counter(
        row.item for row in sample_weighted_rows(counts_df, ["item"], 400)
    )
    assert (
        sample_counts.total() == 400
        and 270 < sample_counts["common"] < 330
        and not sample_counts["once"]
    )

    small_counts_df = frame(spark, [("a", 3), ("b", 1)], "item STRING, n LONG")
    assert sorted(
        row.item for row in sample_weighted_rows(small_counts_df, ["item"], 10)
    ) == ["a", "a", "a", "b"]


@pytest.mark.parametrize("size", [10, 23, 60, 5000])
def test_holdout_is_about_20_percent_even_for_small_inputs(spark, size):
    df = spark.range(size)
    assert 0.15 <= df.filter(held_out("id", among=df)).count() / size <= 0.25


@pytest.mark.parametrize("size", [25, 1995, 2005, 4000])
def test_holdout_size_is_within_one_row_of_20_percent(spark, size):
    df = spark.range(size)
    assert df.filter(held_out("id", among=df)).count() == pytest.approx(size / 5, abs=1)


def test_poisson_counts_have_unit_mean_and_variance(spark):
    counts_df = (
        spark.range(50_000)
        .selectExpr(f"{uniform_sql(1, 'id')} AS u")
        .select(poisson_count("u").alias("n"))
    )
    assert list(counts_df.selectExpr("avg(n)", "var_pop(n)").first()) == pytest.approx(
        [1, 1], abs=0.03
    )


def test_small_distinct_counts_are_exact(spark, data_dir, clusters):
    def count_distinct(members, *columns):
        return len(
            {
                values
                for m in members
                if None not in (values := tuple(m[column] for column in columns))
            }
        )

    assert sorted(
        profiles.approx_cluster_distinct(spark, data_dir).collect()
    ) == sorted(
        (
            id_,
            len(m),
            count_distinct(m, "time_of_day"),
            count_distinct(m, "category"),
            count_distinct(m, *brute_force.ATTRIBUTES),
        )
        for id_, m in clusters.items()
    )


def test_large_distinct_counts_are_within_tolerance_and_independent_of_partitioning(
    spark,
):
    exprs = (
        "1 AS cluster_id",
        "string(id % 50000) AS time_of_day",
        "'' AS category",
        "int(id % 3) AS area",
    )
    partitioned_dfs = (
        spark.range(0, 300_000, 1, n_partitions).selectExpr(*exprs)
        for n_partitions in (1, 7)
    )
    first, second = (
        sketches.estimate_distinct_counts(df).first() for df in partitioned_dfs
    )
    assert first == second
    assert list(first[2:]) == pytest.approx([50_000, 1, 150_000], rel=0.03)


def test_distance_quantiles_are_within_rank_error_bound(spark, data_dir):
    ids, centroids = brute_force.base(data_dir)
    points = brute_force.features(
        brute_force.filter_complete(brute_force.table(data_dir, "incidents"))
    )
    distances = brute_force.squared_distances(points, centroids)
    actual = quality.approx_distance_quantiles(spark, data_dir).collect()
    assert sum(row.n for row in actual) == len(points)
    for row in actual:
        cluster_distances = distances.min(axis=1)[
            distances.argmin(axis=1) == ids.index(row.cluster_id)
        ]
        assert (row.n, row.max_distance) == (
            len(cluster_distances),
            cluster_distances.max(),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in cluster_distances
            assert (cluster_distances < value).sum() <= (quantile + 0.001) * row.n + 1
            assert (cluster_distances <= value).sum() >= (quantile - 0.001) * row.n - 1


def test_frequent_pairs_are_included_and_rare_pairs_excluded(spark, data_dir, clusters):
    actual = {
        row[:3]: row
        for row in profiles.approx_frequent_profiles(spark, data_dir).collect()
    }
    for id_, members in clusters.items():
        pair_counts = Counter(
            pair for m in members if None not in (pair := (m["category"], m["area"]))
        )
        for pair, n in pair_counts.items():
            if row := actual.pop((id_, *pair), None):
                assert n >= 0.004 * pair_counts.total() == 0.004 * row.n_cluster
                assert abs(row.n_estimate - n) <= 0.001 * pair_counts.total()
            else:
                assert n < 0.005 * pair_counts.total()
    assert not actual


def test_frequent_pairs_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    category_expr = "CASE WHEN id % 200 = 0 THEN 'a,b' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END AS category"
    [actual] = sketches.find_frequent_pairs(
        spark.range(400_000).selectExpr("1 cluster_id", category_expr, "-1 area")
    ).collect()
    assert actual == (1, "a,b", -1, pytest.approx(2000, abs=400), 400_000)


def test_sketches_merge_in_two_levels_without_coalescing_scan(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_WIDTH", 3)
    exprs = (
        "1 AS cluster_id",
        "string(id % 100) AS time_of_day",
        "string(id % 2) AS category",
        "1 AS area",
    )
    members_df = spark.range(0, 500_000, 1, 10).selectExpr(
        *exprs, "double(id) AS distance"
    )
    assert "Coalesce" not in get_executed_plan(
        sketches.estimate_distinct_counts(members_df)
    )
    assert rows(sketches.estimate_distinct_counts(members_df)) == [
        (1, 500_000, 100, 2, 100)
    ]
    assert rows(sketches.find_frequent_pairs(members_df), "category", "n_estimate") == [
        ("0", 250_000),
        ("1", 250_000),
    ]
    assert sketches.estimate_distance_quantiles(members_df).first()[
        2:5
    ] == pytest.approx((250_000, 450_000, 495_000), abs=500)
