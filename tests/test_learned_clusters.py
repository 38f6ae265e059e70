"""Tests for models with no single expected result: metrics must be exact and quality close to full k-means."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from incident_atlas.clustering import hierarchy
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.hierarchy import (
    fit_cluster_tree,
    assign_hierarchical_clusters,
)
from incident_atlas.clustering.lloyd import Points
from incident_atlas.clustering.mixture import fit_mixture
from incident_atlas.clustering.shortcuts import (
    approximate_kmeans,
    build_coreset,
    auto_init_kmeans,
)
from incident_atlas.clustering.summary import SUMMARY_CELLS, summarize
from incident_atlas.diagnostics.stability import cluster_stability
from incident_atlas.queries import kmeans, kmeans_sql, other_features
from incident_atlas.sources.models import load_model
from tests import brute_force, made_up
from tests.comparing import frame, run_sql

RNG = np.random.default_rng(3)
CITY_POINTS = RNG.uniform(0, 30, (4000, 2))
POINT_DISTRIBUTIONS = {
    "far strays": np.vstack([CITY_POINTS, [[1e6, -1e6], [3e9, 0], [-4e4, 4e4]]]),
    "tight far clumps": RNG.normal(0, 1e-3, (4000, 2))
    + 1e3 * RNG.integers(0, 3, (4000, 2)),
    "one busy address": np.vstack([CITY_POINTS, np.full((2000, 2), 7.3)]),
    "a single street": CITY_POINTS * [1, 0],
}


def make_points(spark, positions):
    return Points(
        frame(spark, np.asarray(positions, dtype=float).tolist(), "x DOUBLE, y DOUBLE"),
        ["x", "y"],
    )


@pytest.fixture
def on_map(data_dir):
    """Return the geolocated incidents, their coordinates, and a full k-means baseline fitted on them."""
    incidents = brute_force.filter_located(brute_force.table(data_dir, "incidents"))
    points = brute_force.get_positions(incidents)
    return (
        incidents,
        points,
        brute_force.kmeans(
            points, brute_force.get_positions(brute_force.read_examples(data_dir))
        ),
    )


@pytest.fixture
def small_summary(monkeypatch):
    """Lower the summary cell limit so that even small inputs are downsampled."""
    monkeypatch.setattr("incident_atlas.clustering.summary.SUMMARY_CELLS", 500)


def assert_costs_preserved(points, coreset, weights):
    """Assert the coreset preserves cost within 5% for random, coreset-sampled, farthest-first and converged centres."""
    rng = np.random.default_rng(1)
    seeds = points[:1]
    while len(seeds) < 10:
        seeds = np.vstack(
            [
                seeds,
                points[
                    brute_force.squared_distances(points, seeds).min(axis=1).argmax()
                ],
            ]
        )
    trials = [
        rng.choice(source, k)
        for source in (points, coreset)
        for k in (1, 2, 5, 10, 10, 10)
    ]
    assert len(coreset) <= 1000 and weights.min() > 0 and weights.sum() == len(points)
    for centres in [*trials, seeds, brute_force.kmeans(points, seeds).centres]:
        true_cost = brute_force.squared_distances(points, centres).min(axis=1).sum()
        assert weights @ brute_force.squared_distances(coreset, centres).min(
            axis=1
        ) == pytest.approx(true_cost, rel=0.05)


def compute_log_densities(points, weights, means, covariances):
    return np.array(
        [
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance))))
            - ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(
                axis=1
            )
            / 2
            for weight, mean, covariance in zip(weights, means, covariances)
        ]
    )


def test_incident_coreset_preserves_costs(spark, data_dir, on_map):
    actual = np.array(sorted(other_features.kmeans_coreset(spark, data_dir).collect()))
    assert actual[:, 0].tolist() == list(range(1, len(actual) + 1))
    assert_costs_preserved(on_map[1], actual[:, 1:3], actual[:, 3])


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_coreset_preserves_costs_for_edge_case_distributions(spark, shape):
    assert_costs_preserved(
        POINT_DISTRIBUTIONS[shape],
        *map(
            np.array,
            zip(*build_coreset(make_points(spark, POINT_DISTRIBUTIONS[shape]))),
        ),
    )


def test_coreset_of_small_input_is_exact(spark):
    assert build_coreset(make_points(spark, [])) == []
    coreset = build_coreset(make_points(spark, [[0.1, 0.2]] * 3 + [[5, 5]]))
    assert [(point.tolist(), weight) for point, weight in coreset] == [
        ([0.1, 0.2], 3),
        ([5, 5], 1),
    ]


def test_summary_is_bitwise_identical_across_partition_counts(spark):
    points = make_points(spark, POINT_DISTRIBUTIONS["one busy address"])
    first, second = (
        summarize(Points(points.frame.repartition(n), points.features), 10)
        for n in (1, 11)
    )
    assert np.array_equal(first.means, second.means) and np.array_equal(
        first.weights, second.weights
    )


def test_8d_summary_meets_error_tolerance_and_preserves_outlier_cluster(spark):
    values = np.vstack(
        [np.random.default_rng(1).uniform(0, 1, (300_000, 8)), np.full((3, 8), 300.0)]
    )
    feature_cols = [f"x{axis}" for axis in range(8)]
    with Points(
        spark.createDataFrame(pa.table(list(values.T), feature_cols)).repartition(8),
        feature_cols,
    ).cached() as points:
        summary = summarize(points, 10)
    assert (
        summary.hidden.sum() <= summary.tolerated(10)
        and len(summary) < 1.05 * SUMMARY_CELLS
    )
    assert summary.weights.sum() == pytest.approx(len(values), rel=0.01)
    for centres in (values[:1], values[:10], values[-10:]):
        cost = brute_force.squared_distances(values, centres).min(axis=1).sum()
        assert summary.cost(centres) == pytest.approx(cost, rel=0.03)


def test_coreset_counts_all_points_when_summary_is_downsampled(spark, small_summary):
    coreset, weights = map(
        np.array, zip(*build_coreset(make_points(spark, CITY_POINTS)))
    )
    assert_costs_preserved(CITY_POINTS, coreset, weights)
    assert weights @ coreset == pytest.approx(CITY_POINTS.sum(axis=0), rel=1e-12)


def test_approximate_centroids_use_all_points_when_summary_is_downsampled(
    spark, small_summary
):
    blobs = (
        CITY_POINTS
        + np.array([[0, 0], [70, 0], [140, 0]])[np.arange(len(CITY_POINTS)) % 3]
    )
    result = approximate_kmeans(
        make_points(spark, blobs), Centroids.numbered(blobs[:3])
    )
    assert result.before.points == pytest.approx(
        np.array([blobs[i::3].mean(axis=0) for i in range(3)]), rel=1e-9
    )


def test_tree_splits_use_all_points_when_summary_is_downsampled(spark, small_summary):
    blobs = (
        CITY_POINTS
        + np.array([[0, 0], [60, 0], [200, 0], [261, 0]])[
            np.arange(len(CITY_POINTS)) % 4
        ]
    )
    means = np.array([blobs[i::4].mean(axis=0) for i in range(4)])
    root, child = (
        np.array(sorted(pair.tolist()))
        for pair in fit_cluster_tree(make_points(spark, blobs), 3).splits.values()
    )
    assert root == pytest.approx(means.reshape(2, 2, 2).mean(axis=1), rel=1e-9)
    assert child == pytest.approx(
        max(means[:2], means[2:], key=lambda pair: pair.var(axis=0).sum()), rel=1e-9
    )


def test_tree_splits_node_missed_by_downsampled_summary(spark, monkeypatch):
    points = make_points(spark, [[0, 0], [0, 1], [100, 0], [100, 9]])
    sample = replace(
        summarize(make_points(spark, [[0, 0], [0, 1], [100, 0]]), 3), thinned=True
    )
    monkeypatch.setattr(
        hierarchy,
        "summarize",
        lambda data, k: sample if data is points else summarize(data, k),
    )
    _, child = fit_cluster_tree(points, 3).splits.values()
    assert sorted(child.tolist()) == [[100, 0], [100, 9]]


@pytest.mark.parametrize(
    "name",
    ["kmeans_coreset", "kmeans_approximate", "cluster_hierarchy", "mixture_hot_spots"],
)
def test_fails_fast_when_squared_coordinate_overflows(
    spark, awkward_dir, tmp_path, name
):
    tables = {
        table: brute_force.table(awkward_dir, table)
        for table in ("incidents", "example_incidents")
    }
    tables["incidents"][0] |= {"east_km": 1e160, "north_km": 0.0}
    with pytest.raises(ValueError, match="east_km, north_km lie too far apart"):
        getattr(other_features, name)(spark, made_up.write_tables(tmp_path, tables))


def test_raises_when_not_converged_within_iteration_limit(spark):
    with pytest.raises(ValueError, match="not settled after 1 passes"):
        auto_init_kmeans(make_points(spark, CITY_POINTS), least_gain=-1, max_passes=1)
    with pytest.raises(ValueError, match="not settled after 1 steps"):
        fit_mixture(make_points(spark, CITY_POINTS), max_steps=1)


def test_approximate_kmeans_has_exact_metrics_and_near_baseline_cost(
    spark, data_dir, on_map
):
    _, points, baseline = on_map
    actual = sorted(other_features.kmeans_approximate(spark, data_dir).collect())
    sq_dists = brute_force.squared_distances(
        points, np.array([(row.c_east, row.c_north) for row in actual])
    )
    assert [row.cluster_id for row in actual] == [
        row["cluster_id"] for row in brute_force.read_examples(data_dir)
    ]
    assert [row.n for row in actual] == np.bincount(
        sq_dists.argmin(axis=1), minlength=len(actual)
    ).tolist()
    assert [row.cost for row in actual] == pytest.approx(
        np.bincount(sq_dists.argmin(axis=1), sq_dists.min(axis=1), len(actual))
    )
    assert {row.n_total for row in actual} == {len(points)}
    assert sq_dists.min(axis=1).sum() <= 1.05 * baseline.cost(points)


def test_auto_init_cost_is_comparable_to_best_supplied_init(spark, data_dir, tmp_path):
    actual = sorted(
        kmeans.kmeans_auto_start(
            spark, data_dir, model_path=str(tmp_path / "model")
        ).collect()
    )
    centres = load_model(spark, str(tmp_path / "model")).points
    points = brute_force.features(
        brute_force.filter_complete(brute_force.table(data_dir, "incidents"))
    )
    next_pass = brute_force.kmeans(points, centres, max_passes=1)
    cost = sum(row.cost for row in actual)
    assert [list(row[1:4]) for row in actual] == centres.tolist()
    assert [row.n for row in actual] == next_pass.sizes and min(next_pass.sizes) > 0
    assert cost == pytest.approx(
        brute_force.squared_distances(points, centres).min(axis=1).sum()
    )
    assert next_pass.cost(points) > 0.99 * cost
    assert cost <= 1.05 * min(
        run_sql(kmeans_sql.KMEANS_BEST_OF_STARTS, data_dir)["cost"].to_pylist()
    )


def test_clustering_requires_at_least_k_distinct_points(spark):
    points = make_points(spark, [[0, 0], [0, 1e-9], [1e9, 0]] * 4)
    assert auto_init_kmeans(points, k=3).sizes.tolist() == [4, 4, 4]
    assert (
        assign_hierarchical_clusters(points.frame, points.features, ["a", "b"], 3)
        .distinct()
        .count()
        == 3
    )
    with pytest.raises(
        ValueError, match="cannot form 4 clusters from 3 distinct points"
    ):
        auto_init_kmeans(points, k=4)
    with pytest.raises(
        ValueError, match="cannot form 4 clusters from 3 distinct points"
    ):
        assign_hierarchical_clusters(points.frame, points.features, ["a", "b"], 4)


def test_hierarchy_is_full_binary_tree_and_meets_quality_thresholds(
    spark, data_dir, on_map
):
    incidents, points, baseline = on_map
    rows_by_id = {
        row.incident_id: row
        for row in other_features.cluster_hierarchy(spark, data_dir).collect()
    }
    actual = [rows_by_id.pop(row["incident_id"]) for row in incidents]
    leaves = {row.tree_path for row in actual}
    paths = np.array([row.tree_path for row in actual])
    assert (
        not rows_by_id
        and len(leaves) == 10
        and sum(0.5 ** len(leaf) for leaf in leaves) == 1
    )

    means = np.array([points[paths == path].mean(axis=0) for path in paths])
    assert np.array([(row.c_east, row.c_north) for row in actual]) == pytest.approx(
        means
    )
    assert ((points - means) ** 2).sum() <= 1.25 * baseline.cost(points)
    for node in {leaf[:depth] for leaf in leaves for depth in range(len(leaf))}:
        children = [points[np.char.startswith(paths, node + side)] for side in "01"]
        centres = np.array([child.mean(axis=0) for child in children])
        is_nearest = [
            brute_force.squared_distances(child, centres).argmin(axis=1) == side
            for side, child in enumerate(children)
        ]
        assert np.concatenate(is_nearest).mean() >= 0.95


def test_mixture_has_exact_metrics_and_likelihood_no_worse_than_kmeans(
    spark, data_dir, on_map
):
    _, points, baseline = on_map
    actual = sorted(other_features.mixture_hot_spots(spark, data_dir).collect())
    weights = np.array([row.mix_weight for row in actual])
    covariances = np.array(
        [
            [[r.var_east, r.cov_east_north], [r.cov_east_north, r.var_north]]
            for r in actual
        ]
    )
    log_densities = compute_log_densities(
        points, weights, [(row.c_east, row.c_north) for row in actual], covariances
    )
    assert len(actual) == 10 and weights.min() > 0 and weights.sum() == pytest.approx(1)
    assert np.linalg.eigvalsh(covariances).min() >= 1e-4
    assert [row.n for row in actual] == np.bincount(
        log_densities.argmax(axis=0), minlength=10
    ).tolist()
    assert actual[0].log_likelihood == pytest.approx(
        np.logaddexp.reduce(log_densities).mean()
    )

    clusters = [points[baseline.slots == idx] for idx in set(baseline.slots)]
    components = (
        (
            len(c) / len(points),
            c.mean(axis=0),
            np.cov(c.T, bias=True) + 1e-4 * np.eye(2),
        )
        for c in clusters
    )
    assert (
        actual[0].log_likelihood
        >= np.logaddexp.reduce(compute_log_densities(points, *zip(*components))).mean()
    )


@pytest.mark.parametrize(
    "positions",
    [[[1, 2]], *POINT_DISTRIBUTIONS.values()],
    ids=["one point", *POINT_DISTRIBUTIONS],
)
def test_mixture_is_non_degenerate_for_edge_case_distributions(spark, positions):
    fit = fit_mixture(make_points(spark, positions))
    assert fit.sizes.sum() == len(positions) and np.isfinite(fit.log_likelihood)
    assert (
        fit.mixture.weights.min() > 0
        and np.linalg.eigvalsh(fit.mixture.covariances).min() >= 1e-4
    )


def test_outliers_do_not_exhaust_mixture_components(spark):
    outliers = np.random.default_rng(0).uniform(-1e6, 1e6, (9, 2))
    fit = fit_mixture(make_points(spark, np.vstack([CITY_POINTS, outliers])))
    assert (fit.sizes > len(outliers)).sum() >= 8


def test_stability_distinguishes_separated_clusters_from_arbitrary_splits(spark):
    """Two well-separated groups are stable under resampling; a ring is not, as it has no unique three-way split."""

    def compute_stability(coords, k):
        incidents = [
            (n, "t", "\x01" * int(length), int(area))
            for n, (length, area) in enumerate(coords)
        ]
        incidents_df = frame(
            spark,
            incidents,
            "incident_id LONG, time_of_day STRING, category STRING, area INT",
        )
        return cluster_stability(incidents_df, k, resamples=12).collect()

    separated_stats = compute_stability(
        [(1, 1000 * (n % 2) + n % 7) for n in range(300)], k=2
    )
    assert [(row.n, row.n_resamples, row.is_stable) for row in separated_stats] == [
        (150, 12, True)
    ] * 2
    assert min(row.n_recovered for row in separated_stats) >= 11

    ring_stats = compute_stability(
        [
            (60 + 50 * np.cos(angle), 50 * np.sin(angle))
            for angle in np.linspace(0, 2 * np.pi, 300)
        ],
        k=3,
    )
    assert sum(row.n for row in ring_stats) == 300
    assert all(
        row.min_jaccard < 0.6 and row.mean_jaccard < 0.85 and row.n_recovered < 10
        for row in ring_stats
    )
