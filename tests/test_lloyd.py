import math
import shutil
from pathlib import Path

import numpy as np
import pytest

from incident_atlas.clustering import batches
from incident_atlas.clustering.assignment import (
    assign_nearest,
    assign_two_nearest,
    find_nearest_rows,
)
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import (
    Points,
    StopRule,
    draw_start,
    kmeans,
    fit_lloyd,
    fit_lloyd_multi_start,
)
from incident_atlas.clustering.variants import Scale
from incident_atlas.session import setting
from incident_atlas.sources.tables import read_centroid_set, read_table
from tests import brute_force
from tests.comparing import frame, rows

POINTS_1D = [(x,) for x in (0.0, 1.0, 2.0, 10.0, 11.0, 12.0)]


def generate_points(spark, size, width):
    """Generate points as both scalar columns and an array column, using integer values so ties are common."""
    points = np.random.default_rng(width).integers(-9, 9, (size, width)).astype(float)
    vectors_df = frame(
        spark, enumerate(points.tolist()), "id LONG, vector ARRAY<DOUBLE>"
    )
    feature_cols = [f"x{axis}" for axis in range(width)]
    return (
        points,
        vectors_df.selectExpr(
            "*",
            *(f"vector[{axis}] AS {name}" for axis, name in enumerate(feature_cols)),
        ),
        feature_cols,
    )


def test_kmeans_matches_hand_computed_example(spark):
    fit = kmeans(
        frame(spark, POINTS_1D, "x DOUBLE"), ["x"], Centroids.numbered([[0], [2]])
    )
    assert [step.after.points.ravel().tolist() for step in fit.passes] == [
        [0.5, 8.75],
        [1, 11],
        [1, 11],
    ]
    assert [step.shifts.sum() for step in fit.passes] == [45.8125, 5.3125, 0]
    assert (fit.converged, fit.cost) == (True, 4)


def test_single_pass_labels_by_initial_centroids_and_scores_by_updated_means(spark):
    points_df = frame(spark, POINTS_1D, "x DOUBLE")
    fit = kmeans(
        points_df, ["x"], Centroids.numbered([[0], [2]]), StopRule(max_passes=1)
    )
    assert [label for _, label in sorted(fit.label(points_df, ["x"]).collect())] == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert (fit.converged, fit.last.costs.tolist()) == (False, [0.5, 62.75])


def test_empty_cluster_keeps_centroid_and_can_gain_members(spark):
    fit = kmeans(
        frame(spark, POINTS_1D, "x DOUBLE"), ["x"], Centroids.numbered([[0], [0]])
    )
    assert (
        fit.passes[0].sizes.tolist(),
        fit.passes[0].after.points.ravel().tolist(),
    ) == ([6, 0], [6, 0])
    assert fit.centroids.points.ravel().tolist() == [11, 1]


@pytest.mark.parametrize("k", [2, 100])
def test_null_and_non_finite_rows_get_label_zero_and_do_not_affect_centroids(spark, k):
    col_name = "my `odd`.name"
    points_df = frame(
        spark, [*POINTS_1D, (None,), (math.nan,), (-math.inf,)], "x DOUBLE"
    ).toDF(col_name)
    fit = kmeans(
        points_df, [col_name], Centroids.numbered([[0], [2], *[[1e6]] * (k - 2)])
    )
    assert fit.centroids.points[:2].ravel().tolist() == [1, 11]
    labels = rows(
        assign_nearest(points_df, [col_name], fit.centroids), "cluster_id", "distance"
    )
    assert labels == [(0, None)] * 3 + [(1, 0), (1, 1), (1, 1), (2, 0), (2, 1), (2, 1)]


@pytest.mark.parametrize("k", [1, 100])
@pytest.mark.parametrize("operation", [assign_nearest, kmeans])
def test_feature_dimension_mismatch_raises(spark, operation, k):
    with pytest.raises(
        ValueError, match="1 features do not match centroids with 2 coordinates"
    ):
        operation(
            frame(spark, POINTS_1D, "x DOUBLE"), ["x"], Centroids.numbered([[0, 0]] * k)
        )


def test_empty_input_leaves_centroids_unchanged(spark):
    for features, schema in ((["x"], "x DOUBLE"), ("x", "x ARRAY<DOUBLE>")):
        fit = kmeans(frame(spark, [], schema), features, Centroids.numbered([[3]]))
        assert (
            len(fit.passes),
            fit.last.sizes.tolist(),
            fit.centroids.points.tolist(),
        ) == (1, [0], [[3]])


@pytest.mark.parametrize(
    ("k", "width", "as_array"),
    [(4, 3, False), (4, 3, True), (90, 2, False), (5, 30, False)],
)
def test_narrow_and_wide_models_match_brute_force(spark, k, width, as_array):
    points, points_df, feature_cols = generate_points(spark, 400, width)
    fit = kmeans(
        points_df,
        "vector" if as_array else feature_cols,
        Centroids.numbered(points[:k]),
    )
    expected = brute_force.kmeans(points, points[:k])
    assert (len(fit.passes), fit.last.sizes.tolist()) == (
        expected.passes,
        expected.sizes,
    )
    assert fit.centroids.points == pytest.approx(expected.centres)
    assert fit.cost == pytest.approx(expected.cost(points))
    costs = [step.costs.sum() for step in fit.passes]
    assert all(
        current <= previous + 1e-9 for previous, current in zip(costs, costs[1:])
    )


@pytest.mark.parametrize("as_array", [False, True])
def test_multi_start_runs_use_independent_k_and_weights(spark, as_array):
    points, points_df, feature_cols = generate_points(spark, 300, 2)
    weighted = Points(
        points_df.selectExpr("*", "array(1, id % 3) AS w"),
        "vector" if as_array else feature_cols,
        "w",
    )
    fits = fit_lloyd_multi_start(
        weighted, [Centroids.numbered(points[:6]), Centroids.numbered(points[:2])]
    )
    for fit, weights in zip(fits, (1, np.arange(300) % 3)):
        expected = brute_force.kmeans(
            np.repeat(points, weights, axis=0), fit.start.points
        )
        assert (len(fit.passes), fit.last.sizes.tolist()) == (
            expected.passes,
            expected.sizes,
        )


def test_seeding_and_fit_are_independent_of_partitioning(spark):
    _, points_df, feature_cols = generate_points(spark, 300, 3)
    results = []
    for partitioned_df in (points_df.coalesce(1), points_df.repartition(13)):
        init_centres, keys = draw_start(partitioned_df, feature_cols, "id", 4)
        results.append(
            (
                keys,
                fit_lloyd(
                    Points(partitioned_df, feature_cols), init_centres
                ).centroids.points.tolist(),
            )
        )
    assert results[0] == results[1]


def test_fit_survives_cache_loss_without_rereading_source(spark, awkward_dir, tmp_path):
    source = Path(shutil.copy(f"{awkward_dir}/incidents.parquet", tmp_path))
    init_centres = read_centroid_set(spark, awkward_dir)
    points = brute_force.features(
        brute_force.filter_complete(brute_force.table(awkward_dir, "incidents"))
    )

    def clear_source_and_cache(step):
        source.write_bytes(b"")
        spark.catalog.clearCache()
        return step

    with Points.encoded(
        read_table(spark, str(tmp_path), "incidents")
    ).pinned() as encoded_points:
        fit = fit_lloyd(encoded_points, init_centres, adjust=clear_source_and_cache)
    assert (
        len(fit.passes) > 1
        and fit.last.sizes.tolist()
        == brute_force.kmeans(points, init_centres.points).sizes
    )


def test_seeding_with_fewer_than_k_rows_raises(spark):
    with pytest.raises(ValueError, match="cannot draw 7 starting points from 6"):
        draw_start(frame(spark, POINTS_1D, "x DOUBLE"), ["x"], "x", 7)


@pytest.mark.parametrize("k", [1, 2, 500])
def test_assign_two_nearest_matches_brute_force_with_ties(spark, k):
    points, points_df, feature_cols = generate_points(spark, 3000, 2)
    centres = np.random.default_rng(k).integers(-12, 12, (k, 2)).astype(float)
    actual = assign_two_nearest(
        points_df.coalesce(1), feature_cols, Centroids.numbered(centres)
    ).collect()
    sq_dists = brute_force.squared_distances(points, centres)
    for row in actual:
        ranking = [
            (idx + 1, sq_dists[row.id, idx])
            for idx in np.argsort(sq_dists[row.id], kind="stable")[:2]
        ]
        assert [
            (row.cluster_id, row.distance),
            (row.second_id, row.second_distance),
        ] == [*ranking, (None, None)][:2]


def test_nearest_search_prunes_distant_centroids_for_large_2d_model(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    dist_fn = batches.squared_distances
    points = rng.random((10_000, 2))
    centres = rng.random((50_000, 2))
    monkeypatch.setattr(
        batches,
        "squared_distances",
        lambda a, b: pair_counts.append(len(a) * len(b)) or dist_fn(a, b),
    )
    indices, _ = batches.find_two_nearest(points, centres)
    assert np.array_equal(
        indices[:100],
        brute_force.squared_distances(points[:100], centres).argsort(axis=1)[:, :2],
    )
    assert sum(pair_counts) < len(points) * len(centres) / 25


@pytest.mark.parametrize("size", [3, 500])
def test_nearest_row_candidates_are_merged_across_arrow_batches(spark, size):
    points, points_df, feature_cols = generate_points(spark, size, 2)
    sq_dists = brute_force.squared_distances(points, points[:2])
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17):
        nearest_df = find_nearest_rows(
            points_df.repartition(3),
            feature_cols,
            Centroids.numbered(points[:2]),
            "id",
            5,
        )
        actual = rows(nearest_df, "cluster_id", "near_rank", "id")
    top_keys = (
        np.argsort(sq_dists[:, idx], kind="stable")[:5].tolist() for idx in range(2)
    )
    assert actual == [
        (id_, rank, key)
        for id_, keys in enumerate(top_keys, 1)
        for rank, key in enumerate(keys, 1)
    ]


def test_constant_feature_is_not_scaled(spark):
    scale = Scale.of(
        Points(
            frame(spark, [(0.1, 1), (0.1, 5), (0.1, 3)], "a DOUBLE, b INT"), ["a", "b"]
        )
    )
    assert scale.units.tolist() == [1, pytest.approx(math.sqrt(8 / 3))]


@pytest.mark.parametrize(
    ("ids", "points"),
    [
        ((), []),
        ((0,), [[1]]),
        ((2, 2), [[1], [2]]),
        ((1,), [[math.nan]]),
        ((1,), [[1], [2]]),
    ],
)
def test_invalid_centroids_are_rejected(ids, points):
    with pytest.raises(ValueError):
        Centroids(ids, np.array(points, dtype=float))
