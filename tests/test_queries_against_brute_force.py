"""Compare query results with plain Python reference implementations that use no SQL."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from incident_atlas.operators.means import compute_centroid_means
from incident_atlas.queries import kmeans, labelling, other_features, profiles, quality
from tests import brute_force
from tests.brute_force import (
    ATTRIBUTES,
    commonest,
    features,
    read_cluster_members,
    table,
)
from tests.comparing import assert_close, frame, rows


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def with_base_cluster(data_dir, incidents=None):
    """Return complete incidents with their ``point`` and the id of and squared ``distance`` to the nearest base centroid."""
    incidents = brute_force.filter_complete(
        table(data_dir, "incidents") if incidents is None else incidents
    )
    (ids, centroids), points = brute_force.base(data_dir), features(incidents)
    return [
        row
        | {
            "point": point,
            "cluster_id": ids[distances.argmin()],
            "distance": distances.min(),
        }
        for row, point, distances in zip(
            incidents, points, brute_force.squared_distances(points, centroids)
        )
    ]


def load_feature_vectors(data_dir):
    return features(brute_force.filter_complete(table(data_dir, "incidents")))


def label_records(data_dir):
    labels = {
        row["incident_id"]: row["cluster_id"] for row in read_cluster_members(data_dir)
    }
    for row in table(data_dir, "incidents"):
        yield row["incident_id"], *map(row.get, ATTRIBUTES), labels.get(
            row["incident_id"]
        )


def record_detail(data_dir):
    centroids = dict(zip(*brute_force.base(data_dir)))
    for row in read_cluster_members(data_dir):
        if (centroid := centroids.get(row["cluster_id"])) is not None:
            values, encoders = [row[name] for name in ATTRIBUTES], (
                brute_force.hash_code,
                brute_force.byte_sum,
                int,
            )
            point = [
                None if value is None else float(encode(value))
                for value, encode in zip(values, encoders)
            ]
            distance = None if None in point else ((point - centroid) ** 2).sum()
            yield row["incident_id"], *values, *point, row[
                "cluster_id"
            ], *centroid, distance


def attach_centroid(data_dir):
    return [(row[0], *row[7:11]) for row in record_detail(data_dir)]


def number_centroids(data_dir):
    centroids = dict(zip(*brute_force.base(data_dir)))
    sizes = Counter(row["cluster_id"] for row in with_base_cluster(data_dir))
    for rank, id_ in enumerate(
        sorted(sizes, key=lambda id_: (-sizes[id_], id_)), start=1
    ):
        yield rank, id_, sizes[id_], *centroids[id_]


def kmeans_history(data_dir):
    (ids, centroids), points = brute_force.base(data_dir), load_feature_vectors(
        data_dir
    )
    yield from (
        (0, id_, None, None, None, None, *centroid, None)
        for id_, centroid in zip(ids, centroids)
    )
    for iteration in range(1, brute_force.kmeans(points, centroids).passes + 1):
        result = brute_force.kmeans(points, centroids, max_passes=1)
        for i, (id_, n, new_centroid) in enumerate(
            zip(ids, result.sizes, result.centres)
        ):
            yield iteration, id_, n, *points[result.slots == i].sum(
                axis=0
            ), *new_centroid, ((new_centroid - centroids[i]) ** 2).sum()
        centroids = result.centres


def kmeans_standardized(data_dir):
    (ids, centroids), points = brute_force.base(data_dir), load_feature_vectors(
        data_dir
    )
    mean = points.mean(axis=0)
    stddev = points.std(axis=0)
    scaled = (points - mean) / stddev
    result = brute_force.kmeans(scaled, (centroids - mean) / stddev)
    for i, (id_, n, centroid) in enumerate(zip(ids, result.sizes, result.centres)):
        yield id_, n, *(centroid * stddev + mean), (
            (scaled[result.slots == i] - centroid) ** 2
        ).sum(), result.passes


def kmeans_choose_k(data_dir):
    points = load_feature_vectors(data_dir)
    total_ss = ((points - points.mean(axis=0)) ** 2).sum()
    sweep_rows = [
        row for row in table(data_dir, "centroid_sets") if row["set_role"] == "sweep"
    ]
    for name, seeds in group_by(
        sorted(sweep_rows, key=lambda row: row["cluster_id"]),
        lambda row: row["set_name"],
    ).items():
        result = brute_force.kmeans(
            points, [(row["c_time"], row["c_category"], row["c_area"]) for row in seeds]
        )
        cost = result.cost(points)
        n_nonempty = np.count_nonzero(result.sizes)
        calinski_harabasz = (
            (total_ss - cost) / (n_nonempty - 1) / (cost / (len(points) - n_nonempty))
            if n_nonempty > 1
            else None
        )
        yield name, len(seeds), int(
            n_nonempty
        ), result.passes, cost, 1 - cost / total_ss, calinski_harabasz


def kmeans_time_and_place(data_dir):
    def to_feature_vector(row):
        hours, minutes, seconds = map(int, row["time_of_day"].split(":"))
        angle = 2 * math.pi * (3600 * hours + 60 * minutes + seconds) / 86400
        return row["east_km"], row["north_km"], 5 * math.cos(angle), 5 * math.sin(angle)

    located = brute_force.filter_located(table(data_dir, "incidents"))
    examples = brute_force.read_examples(data_dir)
    points = np.array(
        [
            to_feature_vector(row)
            for row in located
            if brute_force.parse_hour(row["time_of_day"]) is not None
        ]
    )
    result = brute_force.kmeans(points, list(map(to_feature_vector, examples)))
    for example, n, centroid in zip(examples, result.sizes, result.centres):
        yield example["cluster_id"], n, *centroid, math.atan2(
            centroid[3], centroid[2]
        ) / math.tau * 24 % 24, result.passes


def density_hot_spots(data_dir):
    located = brute_force.filter_located(table(data_dir, "incidents"))
    in_bounds = [
        row for row in located if max(abs(row["east_km"]), abs(row["north_km"])) <= 1e6
    ]
    cells = group_by(
        in_bounds,
        lambda row: (math.floor(4 * row["east_km"]), math.floor(4 * row["north_km"])),
    )
    dense_cells = {
        cell
        for cell, members in cells.items()
        if len(members) * len(cells) >= 3 * len(in_bounds)
    }
    while dense_cells:
        component = [dense_cells.pop()]
        for east, north in component:
            neighbours = dense_cells & set(
                product(range(east - 1, east + 2), range(north - 1, north + 2))
            )
            component += neighbours
            dense_cells -= neighbours
        members = [row for cell in component for row in cells[cell]]
        category = commonest(
            row["category"] for row in members if row["category"] is not None
        )
        yield *min(component), len(component), len(members), *brute_force.get_positions(
            members
        ).mean(axis=0), category


def profile_top_values(data_dir):
    for name in ATTRIBUTES:
        non_null_rows = [
            row for row in read_cluster_members(data_dir) if row[name] is not None
        ]
        global_counts = Counter(row[name] for row in non_null_rows)
        for id_, members in group_by(
            non_null_rows, lambda row: row["cluster_id"]
        ).items():
            counts = Counter(sorted(row[name] for row in members))
            for rank, (value, n) in enumerate(counts.most_common()[:5], start=1):
                yield id_, name, rank, str(value), n, n / len(members), n / len(
                    members
                ) / (global_counts[value] / len(non_null_rows))


def profile_weekly_hours(data_dir):
    valid_rows = [
        r
        for r in read_cluster_members(data_dir)
        if r["occurred_on"] and brute_force.parse_hour(r["time_of_day"]) is not None
    ]
    for id_, members in group_by(valid_rows, lambda row: row["cluster_id"]).items():
        time_slots = [
            (
                row["occurred_on"].isoweekday(),
                brute_force.parse_hour(row["time_of_day"]),
            )
            for row in members
        ]
        counts = Counter(time_slots)
        peak_slot = commonest(time_slots)
        for slot in product(range(1, 8), range(24)):
            yield id_, *slot, counts[slot], counts[slot] / len(
                members
            ), slot == peak_slot


def community_hot_spots(data_dir):
    valid_rows = with_base_cluster(
        data_dir,
        brute_force.parse_all(row["line"] for row in table(data_dir, "incident_lines")),
    )
    rows_by_area = group_by(valid_rows, lambda row: row["area"])
    for area, area_rows in rows_by_area.items():
        rank = 1 + sum(len(other) > len(area_rows) for other in rows_by_area.values())
        modes = (
            commonest(row[name] for row in area_rows)
            for name in ("category", "time_of_day", "cluster_id")
        )
        yield area, len(area_rows), len(area_rows) / len(valid_rows), rank, *modes


def encoding_collisions(data_dir):
    for name, encode in (
        ("time_of_day", brute_force.hash_code),
        ("category", brute_force.byte_sum),
    ):
        values = [
            row[name] for row in table(data_dir, "incidents") if row[name] is not None
        ]
        for code, group in group_by(values, encode).items():
            if len(set(group)) > 1:
                mode = commonest(group)
                yield name, code, len(set(group)), len(group), mode, len(
                    group
                ) - group.count(mode)


def feature_dominance(data_dir):
    centroids = brute_force.base(data_dir)[1]
    points = load_feature_vectors(data_dir)
    labels = brute_force.squared_distances(points, centroids).argmin(axis=1)
    for axis, (name, values) in enumerate(
        zip(("f_time", "f_category", "f_area"), points.T)
    ):
        single_feature_labels = brute_force.squared_distances(
            points[:, [axis]], centroids[:, [axis]]
        ).argmin(axis=1)
        stats = (
            values.min(),
            values.max(),
            values.mean(),
            values.var(),
            values.var() / points.var(axis=0).sum(),
        )
        yield name, len(values), *stats, int((single_feature_labels == labels).sum())


def cluster_outliers(data_dir):
    for id_, members in group_by(
        with_base_cluster(data_dir), lambda row: row["cluster_id"]
    ).items():
        cutoff = sorted(row["distance"] for row in members)[
            math.ceil(99 * len(members) / 100) - 1
        ]
        for row in members:
            if row["distance"] > cutoff:
                yield row["incident_id"], id_, *map(row.get, ATTRIBUTES), row[
                    "distance"
                ], cutoff


def model_transitions(data_dir):
    ids, centroids = brute_force.base(data_dir)
    initial_labels = [row["cluster_id"] for row in with_base_cluster(data_dir)]
    final_labels = [
        ids[i]
        for i in brute_force.kmeans(load_feature_vectors(data_dir), centroids).slots
    ]
    for (old_id, new_id), n in Counter(zip(initial_labels, final_labels)).items():
        yield old_id, new_id, n, n / initial_labels.count(
            old_id
        ), n / final_labels.count(new_id)


def cluster_drift_by_month(data_dir):
    centroids = dict(zip(*brute_force.base(data_dir)))
    dated_rows = [row for row in with_base_cluster(data_dir) if row["occurred_on"]]
    monthly_counts = Counter(row["occurred_on"].replace(day=1) for row in dated_rows)
    groups = group_by(
        dated_rows, lambda row: (row["occurred_on"].replace(day=1), row["cluster_id"])
    )
    means = {
        key: np.mean([row["point"] for row in members], axis=0)
        for key, members in groups.items()
    }
    for (month, id_), mean in means.items():
        previous_mean = means.get(((month - timedelta(1)).replace(day=1), id_))
        n = len(groups[month, id_])
        shift = None if previous_mean is None else ((mean - previous_mean) ** 2).sum()
        yield month, id_, n, n / monthly_counts[month], *mean, (
            (mean - centroids[id_]) ** 2
        ).sum(), shift


REFERENCE_IMPLEMENTATIONS = {
    labelling.label_records: label_records,
    labelling.record_detail: record_detail,
    labelling.attach_centroid: attach_centroid,
    labelling.number_centroids: number_centroids,
    kmeans.kmeans_history: kmeans_history,
    kmeans.kmeans_standardized: kmeans_standardized,
    kmeans.kmeans_choose_k: kmeans_choose_k,
    other_features.kmeans_time_and_place: kmeans_time_and_place,
    other_features.density_hot_spots: density_hot_spots,
    profiles.profile_top_values: profile_top_values,
    profiles.profile_weekly_hours: profile_weekly_hours,
    profiles.community_hot_spots: community_hot_spots,
    quality.encoding_collisions: encoding_collisions,
    quality.feature_dominance: feature_dominance,
    quality.cluster_outliers: cluster_outliers,
    quality.model_transitions: model_transitions,
    quality.cluster_drift_by_month: cluster_drift_by_month,
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_brute_force(spark, sample_dir, query):
    expected = list(REFERENCE_IMPLEMENTATIONS[query](sample_dir))
    assert expected
    assert_close(rows(query(spark, sample_dir)), expected)


def test_centroid_means_match_known_values_exactly(spark):
    # Map the size and feature sums of ten clusters to their expected means.
    expected = {
        (240, 244348657976.0, 176452.0, 9566.0): (
            1.0181194082333333e9,
            735.2166666666667,
            39.858333333333334,
        ),
        (266, 532047383327.0, 192915.0, 10406.0): (
            2.0001781328082707e9,
            725.2443609022556,
            39.1203007518797,
        ),
        (106, 15739470592.0, 73226.0, 4057.0): (
            1.484855716226415e8,
            690.811320754717,
            38.27358490566038,
        ),
        (198, 182982272898.0, 140757.0, 7139.0): (
            9.241528934242424e8,
            710.8939393939394,
            36.05555555555556,
        ),
        (290, -354399188110.0, 212395.0, 11060.0): (
            -1.2220661658965516e9,
            732.3965517241379,
            38.13793103448276,
        ),
        (122, -112900290710.0, 99591.0, 4741.0): (
            -9.254122189344262e8,
            816.3196721311475,
            38.86065573770492,
        ),
        (92, -183905330224.0, 72176.0, 3284.0): (
            -1.9989709806956522e9,
            784.5217391304348,
            35.69565217391305,
        ),
        (81, 74940864825.0, 63184.0, 3052.0): (
            9.25195862037037e8,
            780.0493827160494,
            37.67901234567901,
        ),
        (308, -45692525967.0, 225642.0, 11491.0): (
            -1.483523570357143e8,
            732.6038961038961,
            37.30844155844156,
        ),
        (239, 477505027592.0, 185963.0, 8705.0): (
            1.9979289857405858e9,
            778.0878661087866,
            36.42259414225941,
        ),
    }
    sums_df = frame(
        spark,
        expected,
        "n BIGINT, sum_time DOUBLE, sum_category DOUBLE, sum_area DOUBLE",
    )
    assert {
        row[:4]: row[4:] for row in compute_centroid_means(sums_df).collect()
    } == expected
