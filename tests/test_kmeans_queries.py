"""Compare iterative queries that have no SQL reference against brute-force implementations."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from incident_atlas.clustering.lloyd import StopRule
from incident_atlas.clustering.per_group import kmeans_per_group
from incident_atlas.operators import joins
from incident_atlas.queries import kmeans, other_features
from incident_atlas.sources.models import load_model
from tests import brute_force
from tests.comparing import assert_close, frame, rows


def test_seeds_are_distinct_incidents_with_matching_features(spark, data_dir):
    incidents = {
        row["incident_id"]: row for row in brute_force.table(data_dir, "incidents")
    }
    seeds = sorted(kmeans.sample_seeds(spark, data_dir).collect())
    assert [seed.cluster_id for seed in seeds] == list(range(1, 11))
    assert len({seed.incident_id for seed in seeds}) == 10
    assert [list(seed[2:]) for seed in seeds] == brute_force.features(
        incidents[s.incident_id] for s in seeds
    ).tolist()
    assert sorted(kmeans.sample_seeds(spark, data_dir, seed=1).collect()) != seeds


def test_empty_cluster_reseeding_matches_brute_force(spark, data_dir):
    incidents = sorted(
        brute_force.table(data_dir, "incidents"), key=lambda row: row["incident_id"]
    )
    ids, init_centres = brute_force.base(data_dir)
    run = brute_force.kmeans(
        brute_force.features(brute_force.filter_complete(incidents)),
        init_centres,
        refill=True,
    )
    assert run.refills
    expected = [
        (id_, run.sizes[idx], *run.centres[idx].tolist(), run.refills[idx], run.passes)
        for idx, id_ in enumerate(ids)
    ]
    assert_close(rows(kmeans.kmeans_refill_empty(spark, data_dir)), expected)


def test_warm_start_uses_previous_quarter_and_saves_each_model(
    spark, data_dir, tmp_path
):
    actual = rows(kmeans.kmeans_warm_start(spark, data_dir, models_path=str(tmp_path)))
    rows_by_quarter = {}
    for row in brute_force.filter_complete(brute_force.table(data_dir, "incidents")):
        if day := row["occurred_on"]:
            rows_by_quarter.setdefault(
                date(day.year, (day.month - 1) // 3 * 3 + 1, 1), []
            ).append(row)
    (ids, init_centres), expected = brute_force.base(data_dir), []
    for quarter in sorted(rows_by_quarter):
        run = brute_force.kmeans(
            brute_force.features(rows_by_quarter[quarter]), init_centres
        )
        clusters = zip(
            ids,
            run.sizes,
            run.centres.tolist(),
            ((run.centres - init_centres) ** 2).sum(axis=1).tolist(),
        )
        expected += [
            (quarter, id_, n, *centre, shift, run.passes)
            for id_, n, centre, shift in clusters
        ]
        assert load_model(
            spark, f"{tmp_path}/quarter_start={quarter}"
        ).points == pytest.approx(run.centres)
        init_centres = run.centres
    assert_close(actual, expected)


def test_multi_start_saves_lowest_cost_model(spark, data_dir, tmp_path):
    runs = kmeans.kmeans_best_of_starts(
        spark, data_dir, model_path=str(tmp_path / "best")
    ).collect()
    points = brute_force.features(
        brute_force.filter_complete(brute_force.table(data_dir, "incidents"))
    )
    cost = (
        brute_force.squared_distances(
            points, load_model(spark, str(tmp_path / "best")).points
        )
        .min(axis=1)
        .sum()
    )
    assert cost == pytest.approx(min(run.cost for run in runs))


def test_kmeans_wide_vectors_matches_brute_force(spark, data_dir):
    valid_embeddings = {
        row["vec_id"]: row["embedding"]
        for row in brute_force.table(data_dir, "embeddings")
        if row["embedding"]
        and np.isfinite(np.array(row["embedding"], dtype=float)).all()
    }
    n_dims = brute_force.commonest(map(len, valid_embeddings.values()))
    vectors = np.array(
        [vector for vector in valid_embeddings.values() if len(vector) == n_dims]
    )
    actual = sorted(other_features.kmeans_wide_vectors(spark, data_dir).collect())
    run = brute_force.kmeans(
        vectors, np.array([valid_embeddings[row.start_vec_id] for row in actual])
    )
    assert len({row.start_vec_id for row in actual}) == 10
    assert [(r.n, r.passes, r.n_dims, r.n_used) for r in actual] == [
        (n, run.passes, n_dims, len(vectors)) for n in run.sizes
    ]
    assert np.array([row.centroid for row in actual]) == pytest.approx(run.centres)


def test_each_community_is_fitted_independently(spark, data_dir):
    incidents = {
        r["incident_id"]: r
        for r in brute_force.filter_located(brute_force.table(data_dir, "incidents"))
    }
    actual = sorted(other_features.kmeans_per_community(spark, data_dir).collect())
    expected = []
    for area in {row["area"] for row in incidents.values()} - {None}:
        area_rows = {id_: row for id_, row in incidents.items() if row["area"] == area}
        seeds = [row.start_incident_id for row in actual if row.area == area]
        assert len(set(seeds)) == min(3, len(area_rows))
        run = brute_force.kmeans(
            brute_force.get_positions(area_rows.values()),
            brute_force.get_positions(map(area_rows.get, seeds)),
        )
        clusters = enumerate(zip(seeds, run.sizes, run.centres.tolist()), start=1)
        expected += [
            (area, id_, seed, n, *centre, run.passes, len(area_rows))
            for id_, (seed, n, centre) in clusters
        ]
    assert_close(list(map(tuple, actual)), expected)


def test_kmeans_per_group_gives_same_result_without_broadcast(spark, monkeypatch):
    points_df = frame(
        spark,
        [(n, min(n % 9, 3), n * n % 101) for n in range(200)],
        "id LONG, part INT, x INT",
    )

    def fit_groups():
        return rows(
            kmeans_per_group(
                points_df, "part", ["x"], "id", 2, stop=StopRule(0, max_passes=2)
            )
        )

    broadcast_result = fit_groups()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert fit_groups() == broadcast_result
    assert {row[-2] for row in broadcast_result} == {2}


def test_kmodes_matches_brute_force(spark, data_dir):
    def get_features(row):
        return brute_force.parse_hour(row["time_of_day"]), row["category"], row["area"]

    def hamming_distance(a, b):
        return sum(x != y for x, y in zip(a, b))

    incidents = [
        row
        for row in map(get_features, brute_force.table(data_dir, "incidents"))
        if None not in row
    ]
    centres, previous, passes = (
        {
            row["cluster_id"]: get_features(row)
            for row in brute_force.read_examples(data_dir)
        },
        None,
        0,
    )
    while centres != previous:
        previous, passes = dict(centres), passes + 1
        labels = [
            min(centres, key=lambda id_: hamming_distance(row, previous[id_]))
            for row in incidents
        ]
        for id_ in set(labels):
            members = (row for row, label in zip(incidents, labels) if label == id_)
            centres[id_] = tuple(map(brute_force.commonest, zip(*members)))
    costs = Counter()
    for row, label in zip(incidents, labels):
        costs[label] += hamming_distance(row, centres[label])
    expected = [
        (id_, labels.count(id_), *centre, costs[id_], passes)
        for id_, centre in centres.items()
    ]
    assert_close(rows(other_features.kmodes_incidents(spark, data_dir)), expected)
