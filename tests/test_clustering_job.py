"""End-to-end tests of the clustering job, from text files to saved outputs, via the Python API and the CLI."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from incident_atlas.cli import main
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.operators.features import CENTROID_COLUMNS
from incident_atlas.operators.parsing import MalformedLineError
from incident_atlas.plans import resumable
from incident_atlas.plans.clustering_job import ONE_PASS, JobSettings, cluster_incidents
from incident_atlas.plans.resumable import (
    cluster_incidents_resumable,
    with_saved_counts,
)
from incident_atlas.session import setting
from incident_atlas.sources.models import load_model
from incident_atlas.sources.report import read_report
from incident_atlas.sources.saved_runs import read_trace
from tests import brute_force
from tests.comparing import (
    assert_close,
    get_executed_plan,
    rows,
    snapshot_folder,
    read_output_lines,
)

LENIENT_SETTINGS = JobSettings(drop_malformed=True)
INITIAL_CENTROIDS = Centroids.numbered(
    [[-2e9, 0, 0], [-1.5e9, 0, 0], [-1.5e9, 0, 0], [9e9, 0, 0]]
)


@pytest.fixture(scope="module")
def lines(awkward_dir):
    return [row["line"] for row in brute_force.table(awkward_dir, "incident_lines")]


def prepare_job_paths(folder, lines):
    """Write the lines to two input files and return the input, output and report paths."""
    (folder / "in").mkdir()
    for name, part in (("a.csv", lines[:700]), ("b.csv", lines[700:])):
        (folder / "in" / name).write_text(
            "".join(f"{line}\n" for line in part), encoding="utf-8"
        )
    return [str(folder / name) for name in ("in", "out", "report")]


def collect_job_outputs(spark, summary, folder):
    saved = [
        read_output_lines(folder / "out" / name) for name in ("clusters", "records")
    ]
    return rows(summary), saved, rows(read_report(spark, str(folder / "report")))


@pytest.fixture(scope="module")
def uninterrupted(spark, lines, tmp_path_factory):
    folder = tmp_path_factory.mktemp("uninterrupted")
    return collect_job_outputs(
        spark,
        cluster_incidents(
            spark,
            *prepare_job_paths(folder, lines),
            LENIENT_SETTINGS,
            INITIAL_CENTROIDS,
        ),
        folder,
    )


@pytest.mark.parametrize(
    "settings",
    [
        LENIENT_SETTINGS,
        replace(ONE_PASS, drop_malformed=True),
        replace(LENIENT_SETTINGS, k=3, profile="nearest"),
    ],
)
def test_outputs_match_brute_force_from_sampled_centroids(
    spark, lines, tmp_path, settings
):
    actual = sorted(
        cluster_incidents(
            spark, *prepare_job_paths(tmp_path, lines), settings
        ).collect()
    )
    incidents = brute_force.parse_all(lines)
    points = brute_force.features(incidents)
    initial_centroids = [row[1:4] for row in actual]
    assert len(initial_centroids) == settings.k and Counter(
        initial_centroids
    ) <= Counter(map(tuple, points.tolist()))
    reference = brute_force.kmeans(
        points, np.array(initial_centroids), settings.stop.max_passes
    )

    def get_profile_value(cluster_index, axis, name):
        members = np.flatnonzero(reference.slots == cluster_index)
        if settings.profile == "mode" or not len(members):
            return brute_force.commonest(incidents[row][name] for row in members)
        offsets = points[members, axis] - reference.centres[cluster_index, axis]
        return incidents[
            members[
                (offsets if settings.profile == "lowest" else abs(offsets)).argmin()
            ]
        ][name]

    n_filtered = list(map(brute_force.parse, lines)).count("field_count")
    counts = (
        len(lines),
        n_filtered,
        len(lines) - n_filtered - len(incidents),
        len(incidents),
    )
    profiles = [
        [get_profile_value(i, *a) for a in enumerate(brute_force.ATTRIBUTES)]
        for i in range(settings.k)
    ]
    clusters = enumerate(
        zip(initial_centroids, reference.sizes, reference.centres.tolist(), profiles),
        start=1,
    )
    assert_close(
        list(map(tuple, actual)),
        [(i, *s, n, *c, reference.passes, *p, *counts) for i, (s, n, c, p) in clusters],
    )

    expected_records = (
        "(({},{},{}),{})".format(*row.values(), i + 1)
        for row, i in zip(incidents, reference.slots)
    )
    assert read_output_lines(tmp_path / "out" / "records") == sorted(expected_records)
    saved = (
        line.replace("(", "").replace(")", "").split(",")
        for line in read_output_lines(tmp_path / "out" / "clusters")
    )
    assert {int(id_): tuple(map(float, point)) for *point, id_ in saved} == {
        row[0]: row[5:8] for row in actual
    }
    expected_report = [
        (1, r.cluster_id, name, str(r[name]))
        for r in actual
        if r.n
        for name in brute_force.ATTRIBUTES
    ]
    expected_report += [
        (1, 0, name, str(actual[0][name]))
        for name in ("n_read", "n_filtered", "n_malformed", "n_kept")
    ]
    assert_close(rows(read_report(spark, str(tmp_path / "report"))), expected_report)


@pytest.mark.parametrize("profile", ["lowest", "nearest"])
def test_profiles_with_positional_tiebreak_scan_input_once(
    spark, lines, tmp_path, monkeypatch, profile
):
    plans, df_class = [], type(spark.range(0))
    for name in ("collect", "checkpoint"):
        action = getattr(df_class, name)
        monkeypatch.setattr(
            df_class,
            name,
            lambda df, original=action: plans.append(get_executed_plan(df))
            or original(df),
        )
    cluster_incidents(
        spark,
        *prepare_job_paths(tmp_path, lines),
        replace(ONE_PASS, drop_malformed=True, profile=profile),
    )
    assert "".join(plans).count("FileScan text") == 1


@pytest.mark.parametrize("split_bytes", [200, 2**27])
def test_ties_resolve_to_earliest_line_across_files_and_splits(
    spark, tmp_path, split_bytes
):
    # Synthetic data: anagrams encode to the same value, and Spark reads the larger, later file first.
    categories = {
        "a.csv": ["zzz"] * 40 + ["bca", "", "abc"] + ["cab"] * 20 + ["bca"],
        "b.csv": ["acb", "cba"] * 90,
    }
    paths = prepare_job_paths(tmp_path, [])
    for name, values in categories.items():
        (tmp_path / "in" / name).write_text(
            "".join(f"d 1:00:00 AM,{value},,1\n\n" for value in values)
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        summary = cluster_incidents(
            spark, *paths, replace(ONE_PASS, k=1, drop_malformed=True)
        )
    assert rows(summary, "category", "n_filtered", "n_malformed", "n_kept") == [
        ("bca", 244, 1, 243)
    ]


@pytest.mark.parametrize("extra", [[], ["--resumable"]])
def test_records_can_be_saved_in_input_order(spark, lines, tmp_path, extra):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        main(
            [
                "cluster",
                *prepare_job_paths(tmp_path, lines),
                "--drop-malformed",
                "--k",
                "1",
                "--keep-order",
                *extra,
            ]
        )
    parts = sorted((tmp_path / "out" / "records").glob("part-*"))
    expected = "".join(
        "(({},{},{}),1)\n".format(*row.values()) for row in brute_force.parse_all(lines)
    )
    assert (
        len(parts) > 1
        and b"".join(part.read_bytes() for part in parts) == expected.encode()
    )


def test_strict_mode_reports_malformed_line_and_writes_nothing(spark, lines, tmp_path):
    with pytest.raises(
        MalformedLineError,
        match="clock at file_name a.csv, line_no 3, line_index 3: ',a,b,1'",
    ):
        cluster_incidents(spark, *prepare_job_paths(tmp_path, lines))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_raises_when_fewer_valid_lines_than_clusters(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot draw 10 starting points from 9"):
        cluster_incidents(
            spark,
            *prepare_job_paths(tmp_path, ["d 1:00:00 AM,a,,1"] * 9 + ["filtered"]),
        )


@pytest.mark.parametrize("job", [cluster_incidents, cluster_incidents_resumable])
def test_fails_fast_when_output_exists(spark, tmp_path, job):
    (tmp_path / "records").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, "never read", str(tmp_path), str(tmp_path / "report"))
    assert not snapshot_folder(tmp_path)


def test_resume_skips_parsing_and_completed_iterations(
    spark, lines, tmp_path, uninterrupted, monkeypatch
):
    job_args = (
        spark,
        *prepare_job_paths(tmp_path, lines),
        LENIENT_SETTINGS,
        INITIAL_CENTROIDS,
    )
    assert cluster_incidents_resumable(*job_args, pause_after=1) is None
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_progress"]

    monkeypatch.delattr(resumable.job, "read_tally")
    calls, original_one_pass = [], resumable.one_pass
    monkeypatch.setattr(
        resumable,
        "one_pass",
        lambda *args: calls.append(args) or original_one_pass(*args),
    )
    summary = cluster_incidents_resumable(*job_args)
    assert collect_job_outputs(spark, summary, tmp_path) == uninterrupted
    assert len(calls) == summary.first().passes - 1 > 0
    assert all(
        row.n == row.n_saved
        for row in with_saved_counts(summary, job_args[2]).collect()
    )

    completed_snapshot = snapshot_folder(tmp_path)
    assert rows(cluster_incidents_resumable(*job_args)) == rows(summary)
    assert snapshot_folder(tmp_path) == completed_snapshot
    with pytest.raises(ValueError, match="other arguments"):
        cluster_incidents_resumable(*job_args[:-1])


@pytest.mark.parametrize("file_name", ["a.csv", "b.csv", "_c.csv"])
def test_resume_rejects_changed_input_before_writing(spark, lines, tmp_path, file_name):
    job_args = (
        spark,
        *prepare_job_paths(tmp_path, lines),
        LENIENT_SETTINGS,
        INITIAL_CENTROIDS,
    )
    cluster_incidents_resumable(*job_args, pause_after=1)
    with (tmp_path / "in" / file_name).open("a") as input_file:
        input_file.write("d 1:00:00 AM,a,,1\n")
    paused_snapshot = snapshot_folder(tmp_path)
    with pytest.raises(ValueError, match="have changed"):
        cluster_incidents_resumable(*job_args)
    assert snapshot_folder(tmp_path) == paused_snapshot


def test_outputs_are_written_exactly_once_after_crashes(
    spark, lines, tmp_path, uninterrupted, monkeypatch
):
    job_args = (
        spark,
        *prepare_job_paths(tmp_path, lines),
        LENIENT_SETTINGS,
        INITIAL_CENTROIDS,
    )
    for step in ("write_centroids", "write_tallied_records", "append_run"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(resumable, step, lambda *_: 1 / 0)
            cluster_incidents_resumable(*job_args)
    assert (
        collect_job_outputs(spark, cluster_incidents_resumable(*job_args), tmp_path)
        == uninterrupted
    )


def test_cli_exit_codes_and_output(spark, lines, tmp_path, sample_dir, capsys):
    input_dir, out, report = prepare_job_paths(tmp_path, lines)
    lenient_flags = ["--drop-malformed", "--max-passes", "1"]
    cases = [
        (["validate", input_dir], 0, "first_bad_line_no"),
        (["validate", input_dir, "--strict"], 1, "error: unreadable clock"),
        (
            [
                "cluster",
                input_dir,
                out,
                report,
                *lenient_flags,
                "--k",
                "1",
                "--resumable",
            ],
            0,
            "BIN FIRE",
        ),
        (["cluster", input_dir, out, report], 1, "already exists"),
        (
            ["cluster", input_dir, f"{out}2", report, *lenient_flags, "--start", out],
            0,
            "BIN FIRE",
        ),
        (["report", report], 0, "n_malformed"),
        (["report", f"{report}-missing"], 1, "error: [PATH_NOT_FOUND]"),
        (["load", out, f"{out}-table"], 0, str(len(brute_force.parse_all(lines)))),
        (["repair", out, f"{out}-repaired"], 0, "was_wrong"),
        (["ingest", input_dir, f"{out}-ingested"], 0, str(len(lines))),
        (
            ["query", "ingest_counts", sample_dir, "--save", f"{out}-counts"],
            0,
            "n_kept",
        ),
    ]
    for argv, exit_code, expected_output in cases:
        assert main(argv) == exit_code
        assert expected_output in "".join(capsys.readouterr())


@pytest.mark.parametrize("options", [[], ["--resumable"]])
def test_cli_saves_and_prints_trace(spark, lines, tmp_path, capsys, options):
    input_dir, out, report = prepare_job_paths(tmp_path, lines)
    assert (
        main(
            [
                "cluster",
                input_dir,
                out,
                report,
                "--drop-malformed",
                "--max-passes",
                "2",
                "--trace",
                *options,
            ]
        )
        == 0
    )
    assert main(["trace", out]) == 0 and "sum_category" in capsys.readouterr().out
    trace = sorted(read_trace(spark, out).collect())
    points = brute_force.features(brute_force.parse_all(lines))
    initial_centroids = np.array([row[6:9] for row in trace if row.pass_no == 0])
    for iteration in (1, 2):
        reference = brute_force.kmeans(points, initial_centroids, iteration)
        expected = [
            (n, *points[reference.slots == i].sum(axis=0), *reference.centres[i])
            for i, n in enumerate(reference.sizes)
        ]
        assert_close([row[2:9] for row in trace if row.pass_no == iteration], expected)


def test_cli_saves_model_to_output_path(spark, sample_dir, tmp_path, caplog):
    model_path = str(tmp_path / "model")
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "kmeans_auto_start",
                sample_dir,
                "--output",
                model_path,
                "--save",
                result_path,
            ]
        )
        == 0
    )
    assert model_path in caplog.text
    result_centroids = Centroids.from_frame(
        spark.read.parquet(result_path), CENTROID_COLUMNS
    )
    assert load_model(spark, model_path).rows(
        CENTROID_COLUMNS
    ) == result_centroids.rows(CENTROID_COLUMNS)
    assert main(["query", "ingest_counts", sample_dir, "--output", model_path]) == 1
