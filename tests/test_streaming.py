"""Tests for streaming jobs, with restarts between micro-batches and one batch replayed to simulate crash recovery."""

from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from incident_atlas.sources.tables import read_centroid_set, read_table
from incident_atlas.streaming.corrected_centroids import CorrectedCentroids
from incident_atlas.streaming.daily_counts import DailyClusterCounts, DailyLineCounts
from incident_atlas.streaming.job import read_input_stream
from incident_atlas.streaming.kmeans import StreamingKMeans
from incident_atlas.streaming.labelling import LineLabeller
from incident_atlas.streaming.profiles import ClusterProfiles
from tests import brute_force, made_up
from tests.comparing import assert_close, sort_rows, rows


@pytest.fixture(scope="module")
def base(spark, awkward_dir):
    return read_centroid_set(spark, awkward_dir)


def assign_cluster_ids(centroid_set, incidents):
    squared_distances = brute_force.squared_distances(
        brute_force.features(incidents), centroid_set.points
    )
    return [centroid_set.ids[index] for index in squared_distances.argmin(axis=1)]


def feed_micro_batches(job, table, records):
    """Process the records in three micro-batches, yielding the cumulative input after each one."""
    job_dir = Path(job.folder.path)
    batch_size = len(records) // 3 + 1
    for batch_id in range(3):
        made_up.write_rows(
            job_dir / "inbox" / f"{batch_id}.parquet",
            table,
            records[batch_id * batch_size : (batch_id + 1) * batch_size],
        )
        job.drain(read_input_stream(job.spark, str(job_dir / "inbox"), table))
        if batch_id == 1:
            # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
            for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
        yield records[: (batch_id + 1) * batch_size]


def test_lines_are_labelled_or_quarantined_exactly_once(
    spark, awkward_dir, base, tmp_path
):
    job = LineLabeller(spark, str(tmp_path), base)
    assert job.read().isEmpty()
    for lines in feed_micro_batches(
        job, "incident_lines", brute_force.table(awkward_dir, "incident_lines")
    ):
        parsed = {row["row_id"]: brute_force.parse(row["line"]) for row in lines}
        valid_rows = {
            row_id: result
            for row_id, result in parsed.items()
            if isinstance(result, dict)
        }
        expected = (
            (row_id, *valid_rows[row_id].values(), cluster_id)
            for row_id, cluster_id in zip(
                valid_rows, assign_cluster_ids(base, valid_rows.values())
            )
        )
        assert rows(job.read()) == sort_rows(expected)
        assert rows(job.quarantine(), "row_id", "reason", "line") == sort_rows(
            (row["row_id"], parsed[row["row_id"]], row["line"])
            for row in lines
            if row["row_id"] not in valid_rows
        )


def line_counts(lines):
    counts_by_day = defaultdict(Counter)
    for row in lines:
        parsed = brute_force.parse(row["line"])
        counts_by_day[row["received_at"].date()][
            2 if isinstance(parsed, dict) else int(parsed != "field_count")
        ] += 1
    return sort_rows(
        (day, counts.total(), counts[0], counts[1], counts[2])
        for day, counts in counts_by_day.items()
    )


def test_line_counts_are_current_after_every_batch(spark, awkward_dir, tmp_path):
    job = DailyLineCounts(spark, str(tmp_path))
    job.compact_every = 2
    for lines in feed_micro_batches(
        job, "incident_lines", brute_force.table(awkward_dir, "incident_lines")
    ):
        assert rows(job.read()) == line_counts(lines)


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    job = DailyLineCounts(spark, str(tmp_path))
    lines = brute_force.table(awkward_dir, "incident_lines")
    made_up.write_rows(
        tmp_path / "inbox" / "first.parquet", "incident_lines", lines[:900]
    )
    made_up.write_rows(tmp_path / "second.parquet", "incident_lines", lines[900:])
    stream_df = read_input_stream(
        spark, str(tmp_path / "inbox"), "incident_lines", files_per_batch=1
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        (tmp_path / "second.parquet").rename(tmp_path / "inbox" / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (job.table.versions.numbers(), rows(job.read())) == (
        [1, 2],
        line_counts(lines),
    )


def test_late_incidents_update_counts_for_their_event_date(
    spark, awkward_dir, base, tmp_path
):
    job = DailyClusterCounts(spark, str(tmp_path), base)
    incidents = sorted(
        brute_force.table(awkward_dir, "incidents"), key=lambda row: row["received_at"]
    )
    for received_rows in feed_micro_batches(job, "incidents", incidents):
        late_flags = defaultdict(list)
        for row in received_rows:
            if event_date := row["occurred_on"]:
                [cluster_id] = assign_cluster_ids(
                    base, brute_force.filter_complete([row])
                ) or [0]
                late_flags[event_date, cluster_id].append(
                    (row["received_at"].date() - event_date).days > 7
                )
        assert rows(job.read()) == sort_rows(
            (*key, len(flags), sum(flags)) for key, flags in late_flags.items()
        )
    assert job.table.added_in(3).count() < len(late_flags) / 2


def test_profiles_aggregate_across_all_batches(spark, awkward_dir, base, tmp_path):
    job = ClusterProfiles(spark, str(tmp_path), base)
    for lines in feed_micro_batches(
        job, "incident_lines", brute_force.table(awkward_dir, "incident_lines")
    ):
        incidents, clusters = brute_force.parse_all(
            row["line"] for row in lines
        ), defaultdict(list)
        for incident, cluster_id in zip(incidents, assign_cluster_ids(base, incidents)):
            clusters[cluster_id].append(incident)
        expected = [
            (id_, len(members), *brute_force.features(members).mean(axis=0))
            + tuple(
                brute_force.commonest(row[name] for row in members)
                for name in brute_force.ATTRIBUTES
            )
            for id_, members in clusters.items()
        ]
        assert_close(rows(job.read()), expected)


def test_corrections_update_centroids(spark, awkward_dir, base, tmp_path):
    job = CorrectedCentroids(spark, str(tmp_path))
    incidents_df = read_table(spark, awkward_dir, "incidents")
    job.initialize(incidents_df, base)
    for changes in feed_micro_batches(
        job, "incident_changes", brute_force.table(awkward_dir, "incident_changes")
    ):
        job.initialize(incidents_df, base)
        current_rows = brute_force.filter_complete(
            brute_force.apply_corrections(
                brute_force.table(awkward_dir, "incidents"), changes
            )
        )
        expected = brute_force.kmeans(
            brute_force.features(current_rows), base.points, max_passes=1
        )
        assert_close(
            rows(job.read()),
            [
                (i, n, *mean)
                for i, n, mean in zip(base.ids, expected.sizes, expected.centres)
            ],
        )


@pytest.mark.parametrize("archive_size", [2000, 40_000])
def test_sparse_corrections_do_not_scan_archive(
    spark, awkward_dir, base, tmp_path, archive_size
):
    job = CorrectedCentroids(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    attribute_exprs = ("'1:00:00' AS time_of_day", "'A' AS category", "1 AS area")
    job.initialize(
        spark.range(archive_size).selectExpr("id AS incident_id", *attribute_exprs),
        base,
    )
    delete_template = brute_force.table(awkward_dir, "incident_changes")[0] | {
        "change_kind": "delete"
    }
    for batch_id in range(2):
        sparse_deletes = [
            delete_template | {"incident_id": id_}
            for id_ in range(batch_id, archive_size, archive_size // 4)
        ]
        made_up.write_rows(
            inbox / f"{batch_id}.parquet", "incident_changes", sparse_deletes
        )
        query = job.start(read_input_stream(spark, str(inbox), "incident_changes"))
        query.awaitTermination()
    assert (
        query.lastProgress.numInputRows
        == 4
        >= query.lastProgress.stateOperators[0].numRowsUpdated
    )
    assert sum(row.n for row in job.read().collect()) == archive_size - 8


def test_model_updates_once_per_quarter_regardless_of_batch_boundaries(
    spark, awkward_dir, base, tmp_path
):
    job = StreamingKMeans(spark, str(tmp_path), base)
    incidents = sorted(
        brute_force.table(awkward_dir, "incidents"), key=lambda row: row["received_at"]
    )
    for received_rows in feed_micro_batches(job, "incidents", incidents):
        centroids, clusters = base.points, [[] for _ in base.ids]
        for _, quarter_rows in groupby(
            brute_force.filter_complete(received_rows),
            lambda row: (row["received_at"].month - 1) // 3,
        ):
            points = brute_force.features(quarter_rows)
            for point, index in zip(
                points, brute_force.squared_distances(points, centroids).argmin(axis=1)
            ):
                clusters[index].append(point)
            centroids = np.array(
                [
                    np.mean(members, axis=0) if members else previous
                    for members, previous in zip(clusters, centroids)
                ]
            )
        assert_close(
            rows(job.read()),
            [
                (i, len(members), *mean)
                for i, members, mean in zip(base.ids, clusters, centroids)
            ],
        )
    assert (
        len(
            {
                job.versions[version].read_records()[0]["delivery"]
                for version in job.versions.numbers()[1:]
            }
        )
        == 5
    )
