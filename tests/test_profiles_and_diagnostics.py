"""Test profiles and diagnostics against known results and on edge cases missing from the sample tables."""

import numpy as np
import pytest

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Points
from incident_atlas.diagnostics import separation
from incident_atlas.diagnostics.agreement import label_agreement
from incident_atlas.diagnostics.encoding import feature_dominance
from incident_atlas.operators import means, profiles
from incident_atlas.operators.features import ATTRIBUTES
from tests import brute_force
from tests.comparing import assert_close, frame, rows


def make_single_cluster_df(spark, incidents):
    schema = "cluster_id LONG, id LONG, time_of_day STRING, category STRING, area INT"
    return frame(
        spark, [(1, i, *incident) for i, incident in enumerate(incidents)], schema
    )


def collect_profiles(members_df):
    profile_dfs = (
        profiles.profile_lowest(members_df, "id"),
        profiles.profile_nearest(members_df, "id"),
    )
    return [
        rows(df, *ATTRIBUTES)[0]
        for df in (*profile_dfs, profiles.profile_mode(members_df))
    ]


def test_lowest_nearest_and_mode_profiles_select_different_values(spark):
    incidents = [
        ("20:22:00", "THEFT", 5),
        ("22:21:00", "NARCOTICS", 40),
        ("08:00:00", "OTHER OFFENSE", 70),
    ]
    assert (
        collect_profiles(make_single_cluster_df(spark, [*incidents, incidents[-1]]))
        == incidents
    )


def test_ties_are_broken_by_first_row_or_lowest_value(spark):
    """The time hashes collide, the categories have equal byte sums, and the areas are equidistant from the mean."""
    members_df = make_single_cluster_df(
        spark, [("18:00:08", "SILENT", 10), ("08:00:00", "LISTEN", 9)]
    )
    assert collect_profiles(members_df) == [
        ("18:00:08", "SILENT", 9),
        ("18:00:08", "SILENT", 10),
        ("08:00:00", "LISTEN", 9),
    ]


def test_strings_are_ordered_by_code_point(spark):
    members_df = make_single_cluster_df(spark, [("t", "\U0001f6b2", 1), ("t", "Ｎ", 1)])
    assert rows(profiles.profile_mode(members_df), "category") == [("Ｎ",)]


def test_centroid_shift_joins_on_id_not_position(spark):
    schema = "cluster_id LONG, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE"
    old_df = frame(spark, [(1, 0.0, 0.0, 0.0), (2, 9.0, 9.0, 9.0)], schema)
    new_df = frame(
        spark, [(2, 9.0, 9.0, 7.0), (1, 1.0, 0.0, 0.0), (3, 5.0, 5.0, 5.0)], schema
    )
    assert rows(means.compute_centroid_shift(old_df, new_df)) == [(1, 1), (2, 4)]


@pytest.mark.parametrize("k", [4, 60])
def test_silhouette_matches_pairwise_computation(spark, k):
    vectors = np.vstack(
        [np.random.default_rng(0).integers(0, 12, (150, 2)), [[90, 90]]]
    ).astype(float)
    centroids = vectors[-k:]
    labels = brute_force.squared_distances(vectors, centroids).argmin(axis=1)
    distances = brute_force.squared_distances(vectors, vectors)
    scores = np.zeros(len(vectors))
    for i, label in enumerate(labels):
        if (labels == label).sum() > 1:
            intra_dist = distances[i, labels == label].sum() / (
                (labels == label).sum() - 1
            )
            inter_dist = min(
                distances[i, labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (inter_dist - intra_dist) / max(inter_dist, intra_dist)
    points = Points(frame(spark, vectors.tolist(), "x DOUBLE, y DOUBLE"), ["x", "y"])
    expected = [
        (c + 1, int((labels == c).sum()), scores[labels == c].mean(), scores.mean())
        for c in set(labels.tolist())
    ]
    assert_close(
        rows(separation.silhouette(points, Centroids.numbered(centroids))), expected
    )


def test_single_cluster_has_no_neighbour_and_zero_silhouette(spark):
    points = Points(frame(spark, [(1.0,), (5.0,)], "x DOUBLE"), ["x"])
    model = Centroids.numbered([[0], [99]])
    assert rows(separation.cluster_spread(points, model)) == [
        (1, 2, 8, 2, 2, None, None)
    ]
    assert rows(separation.silhouette(points, model)) == [(1, 2, 0, 0)]


def test_diagnostics_handle_empty_input(spark):
    points = Points(frame(spark, [], "x DOUBLE"), ["x"])
    model = Centroids.numbered([[0]])
    assert (
        rows(separation.cluster_spread(points, model))
        == rows(separation.silhouette(points, model))
        == []
    )
    assert separation.distance_cutoffs(points, model) == {}
    assert rows(feature_dominance(points.frame, ["x"], model)) == [
        ("x", 0, None, None, None, None, None, 0)
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 7), (1, 7), (2, 3), (2, 3)], (4, 1.0, 1.0, 1.0)),
        ([(1, 1), (1, 2), (2, 1), (2, 2)], (4, 0.5, -0.5, 0.0)),
        ([(1, 1), (1, 1)], (2, 1.0, None, None)),
        ([(1, 1)], (1, 1.0, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_label_agreement_edge_cases(spark, pairs, expected):
    assert_close(
        rows(label_agreement(frame(spark, pairs, "a LONG, b LONG"), "a", "b")),
        [expected],
    )
