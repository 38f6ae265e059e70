"""Test incident series linking against a pairwise reference, and the backtest against hand-computed results."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from incident_atlas.clustering import series
from incident_atlas.clustering.series import ProximityThreshold, link_series
from incident_atlas.diagnostics.backtest import backtest
from incident_atlas.operators import joins
from incident_atlas.operators.components import connected_components
from tests.comparing import frame, sort_rows, rows

INCIDENT_LOCATION_SCHEMA = "incident_id BIGINT, category STRING, occurred_on DATE, east_km DOUBLE, north_km DOUBLE"
INCIDENT_TIME_SCHEMA = (
    "area INT, time_of_day STRING, occurred_on DATE, received_at TIMESTAMP_NTZ"
)


def date_from_epoch_day(epoch_day):
    return date(1970, 1, 1) + timedelta(epoch_day)


def numbered(incidents):
    ids = random.Random(1).sample(
        range(-len(incidents), 5 * len(incidents)), len(incidents)
    )
    return [(id_, *incident) for id_, incident in zip(ids, incidents)]


def find_series_brute_force(incidents, max_squared_km=0.04, max_days=7):
    def is_linked(left, right):
        dx, dy = left[3] - right[3], left[4] - right[4]
        within_window = abs((left[2] - right[2]).days) <= max_days
        return (
            left[1] == right[1]
            and within_window
            and dx * dx + dy * dy <= max_squared_km
        )

    unvisited = {
        row for row in incidents if None not in row and all(map(math.isfinite, row[3:]))
    }
    result = [
        (row[0], None, None, None, None) for row in incidents if row not in unvisited
    ]
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {row for row in unvisited if is_linked(member, row)}
            unvisited -= neighbours
            component += neighbours
        ids, _, dates, *_ = zip(*component)
        result += [(id_, min(ids), len(ids), min(dates), max(dates)) for id_ in ids]
    return sort_rows(result)


def generate_random_incidents(count):
    rng = random.Random(count)
    return [
        (
            rng.choice("AB"),
            date_from_epoch_day(rng.randrange(-40, 40)),
            *(rng.randrange(-90, 90) / 100 for _ in "xy"),
        )
        for _ in range(count)
    ]


def test_series_match_brute_force_on_edge_cases(spark):
    chain_rows = [
        ("CHAIN", date_from_epoch_day(7 * step), 0.19 * step, 0.0) for step in range(60)
    ]
    boundary_rows = [
        ("", date_from_epoch_day(0), 0.0, 0.0),
        ("", date_from_epoch_day(0), -0.0, 0.0),
        ("", date_from_epoch_day(0), 0.2, 0.0),
        ("", date_from_epoch_day(8), 0.0, -1e-300),
    ]
    extreme_rows = [
        ("A", date_from_epoch_day(0), east, north)
        for east in (2.0**51 + 1, 1e160, 1.6e308, 1.7e308)
        for north in (0.45, 0.6)
    ]
    invalid_rows = [
        (None, date_from_epoch_day(0), 0.0, 0.0),
        ("A", None, 0.0, 0.0),
        ("A", date_from_epoch_day(0), None, 0.0),
    ]
    invalid_rows += [
        ("A", date_from_epoch_day(0), math.nan, 0.0),
        ("A", date_from_epoch_day(0), 0.0, math.inf),
    ]
    incidents = numbered(
        generate_random_incidents(600)
        + chain_rows
        + boundary_rows
        + extreme_rows
        + 2 * invalid_rows
        + 300 * [("A", date_from_epoch_day(3), 0.5, 0.5)]
    )
    assert rows(
        link_series(frame(spark, incidents, INCIDENT_LOCATION_SCHEMA))
    ) == find_series_brute_force(incidents)


def test_dense_cells_are_linked_by_single_pair_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(series, "BLOCK_POINTS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTS", 8)
    dense_rows = [
        (category, date_from_epoch_day(0), east, step / 1e4)
        for category in "AB"
        for east in (-0.05, 0.3)
        for step in range(40)
    ]
    in_range_pair = [
        ("A", date_from_epoch_day(0), 0.03, 0.0),
        ("A", date_from_epoch_day(0), 0.22, 0.0),
    ]
    out_of_range_pair = [
        ("B", date_from_epoch_day(0), 0.03, -0.05),
        ("B", date_from_epoch_day(0), 0.22, 0.05),
    ]
    incidents = [
        (id_, *incident)
        for id_, incident in enumerate(dense_rows + in_range_pair + out_of_range_pair)
    ]
    actual = rows(link_series(frame(spark, incidents, INCIDENT_LOCATION_SCHEMA)))
    assert (
        actual == find_series_brute_force(incidents)
        and len({row[1] for row in actual}) == 3
    )


def test_series_respect_custom_proximity_threshold(spark):
    incidents = numbered(generate_random_incidents(500))
    series_df = link_series(
        frame(spark, incidents, INCIDENT_LOCATION_SCHEMA),
        ProximityThreshold(metres=350, days=0),
    )
    assert rows(series_df) == find_series_brute_force(incidents, 0.1225, 0)


def test_connected_components_receives_only_cross_tile_edges(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.select("a", "b").distinct().count())
        return connected_components(edges)

    monkeypatch.setattr(series, "connected_components", connected_components_spy)
    incidents = numbered(
        [
            ("A", date_from_epoch_day(0), east / 8, north / 8)
            for east in range(40)
            for north in range(40)
        ]
    )
    min_id = min(incidents)[0]
    expected = sort_rows(
        [
            (incident[0], min_id, 1600, date_from_epoch_day(0), date_from_epoch_day(0))
            for incident in incidents
        ]
    )
    assert (
        rows(link_series(frame(spark, incidents, INCIDENT_LOCATION_SCHEMA))) == expected
    )
    assert 0 < sum(edge_counts) < 20


@pytest.mark.parametrize("block_points", [1, series.BLOCK_POINTS])
def test_series_merge_across_corner_shared_by_eight_tiles(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr(series, "BLOCK_POINTS", block_points)
    rng = random.Random(3)
    centres = [
        (
            str(i % 60),
            rng.randrange(28, 52),
            rng.gauss(2.06, 0.2),
            rng.gauss(-2.06, 0.2),
        )
        for i in range(600)
    ]
    incidents = numbered(
        [
            (
                category,
                date_from_epoch_day(epoch_day + rng.randrange(3)),
                rng.gauss(east, 0.03),
                rng.gauss(north, 0.03),
            )
            for category, epoch_day, east, north in rng.choices(centres, k=1500)
        ]
    )
    assert rows(
        link_series(frame(spark, incidents, INCIDENT_LOCATION_SCHEMA))
    ) == find_series_brute_force(incidents)


def test_duplicate_rows_are_counted_and_null_ids_do_not_link_series(spark):
    incidents = [
        (1, "A", date_from_epoch_day(0), 2.1, 0.0),
        (1, "A", date_from_epoch_day(0), 2.1, 0.0),
        (None, "A", date_from_epoch_day(1), 2.1, 0.0),
    ]
    incidents += [
        (2, "A", date_from_epoch_day(0), 6.0, 0.0),
        (None, "A", date_from_epoch_day(0), 9.0, 0.0),
        (None, "B", date_from_epoch_day(0), 2.1, 0.0),
    ]
    expected = (
        [
            (id_, 1, 3, date_from_epoch_day(0), date_from_epoch_day(1))
            for id_ in (1, 1, None)
        ]
        + [(2, 2, 1, date_from_epoch_day(0), date_from_epoch_day(0))]
        + 2 * [5 * (None,)]
    )
    assert rows(
        link_series(frame(spark, incidents, INCIDENT_LOCATION_SCHEMA))
    ) == sort_rows(expected)


def test_backtest_history_excludes_late_arriving_records(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    on_time = datetime(2024, 1, 31, 23, 59, 59)
    late = datetime(2024, 2, 1)
    may = datetime(2024, 5, 1)
    incidents = [
        (1, "9:00:00", january, on_time),
        (1, "08:30:00", january, on_time),
        (2, "0:00:00", january, on_time),
    ]
    incidents += 5 * [(7, "23:00:00", january, late)]
    incidents += [
        (1, "08:00:00", february, may),
        *3 * [(7, "23:10:00", february, may)],
        (7, "23:59:59", april, may),
    ]
    incidents += [
        (None, "08:00:00", january, on_time),
        (1, "24:00:00", january, on_time),
        (1, "08:00:00", None, may),
    ]
    assert sorted(
        rows(backtest(frame(spark, incidents, INCIDENT_TIME_SCHEMA), [1, 100]))
    ) == [
        (january, 1, 0, 0, 8, 0, 0.0),
        (january, 100, 0, 0, 8, 0, 0.0),
        (february, 1, 3, 1, 4, 1, 0.25),
        (february, 100, 3, 3, 4, 1, 0.25),
        (april, 1, 8, 1, 1, 1, 1.0),
        (april, 100, 8, 4, 1, 1, 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(link_series(frame(spark, [], INCIDENT_LOCATION_SCHEMA)))
        == rows(backtest(frame(spark, [], INCIDENT_TIME_SCHEMA)))
        == []
    )
