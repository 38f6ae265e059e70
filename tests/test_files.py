"""Tests for text file reads, atomic directory writes, and saved run formats."""

import gzip
import json
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.operators import joins
from incident_atlas.operators.features import CENTROID_COLUMNS
from incident_atlas.operators.frames import pinned
from incident_atlas.plans.earlier_runs import load_saved_records, repair_saved_run
from incident_atlas.plans.ingest import IngestedTable
from incident_atlas.queries import outputs
from incident_atlas.session import setting, get_shared_folder
from incident_atlas.sources import cluster_store, saved_runs, text_files
from incident_atlas.sources.delivery import Delivery
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.report import append_run, read_report
from incident_atlas.sources.scratch import ScratchTables
from incident_atlas.sources.text_files import read_lines, read_text
from tests import brute_force, made_up
from tests.comparing import (
    assert_close,
    frame,
    get_executed_plan,
    rows,
    snapshot_folder,
    read_output_lines,
)

RECORD_SCHEMA = "cluster_id LONG, time_of_day STRING, category STRING, area INT"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def delivered(tmp_path):
    """Write sample text files and return their directory and the rows expected from reading it."""
    files = {
        name: [f"{name} {n}" * (n % 4) for n in range(150)]
        for name in made_up.FILE_NAMES
    }
    files |= {"empty.csv": [], "blank.csv": ["", ""], "long.csv": ["é" * 3000, "after"]}
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    ordered_lines = [
        (name, line_no, line)
        for name in sorted(files)
        for line_no, line in enumerate(files[name])
    ]
    return str(tmp_path), [
        (name, line_no, index, line)
        for index, (name, line_no, line) in enumerate(ordered_lines)
    ]


def collect_renumbered_rows(lines_df):
    """Collect the rows in sorted order, with line_no and line_index renumbered consecutively."""
    line_no = "dense_rank() OVER (PARTITION BY file_name ORDER BY line_no) - 1"
    line_index = "dense_rank() OVER (ORDER BY line_index) - 1"
    return sorted(
        lines_df.selectExpr("file_name", line_no, line_index, "line").collect()
    )


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_line_numbers_are_independent_of_split_size(spark, delivered, split_bytes):
    with setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        lines_df = read_lines(spark, delivered[0])
        assert "hashpartitioning" not in get_executed_plan(lines_df)
        assert sorted(lines_df.collect()) == delivered[1]


def test_filter_preserves_line_numbers(spark, delivered):
    filtered_df = read_lines(spark, delivered[0]).filter(
        "file_name = 'z' AND line != ''"
    )
    assert sorted(filtered_df.collect()) == [
        row for row in delivered[1] if row[0] == "z" and row[-1]
    ]


def test_line_numbers_are_stable_when_parallelism_changes_between_scans(
    spark, delivered
):
    with setting(spark, MAX_PARTITION_BYTES_KEY, 700):
        lines_df = read_lines(spark, delivered[0])
    assert lines_df.sparkSession is spark
    assert sorted(lines_df.collect()) == delivered[1]


def test_numbering_with_too_many_splits_to_broadcast(spark, delivered, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert sorted(read_lines(spark, delivered[0]).collect()) == delivered[1]


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(700, 2**26), (2**27, 2**26), (700, 0)]
)
def test_numbering_with_gaps_preserves_line_order(
    spark, delivered, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        assert (
            collect_renumbered_rows(read_lines(spark, delivered[0], gaps=True))
            == delivered[1]
        )


def test_numbering_with_gaps_when_block_size_is_near_split_size(
    spark, delivered, monkeypatch
):
    monkeypatch.setattr(
        text_files,
        "_BLOCKS",
        sum(file.stat().st_size for file in Path(delivered[0]).iterdir()) // 600,
    )
    with setting(spark, MAX_PARTITION_BYTES_KEY, 700):
        assert (
            collect_renumbered_rows(read_lines(spark, delivered[0], gaps=True))
            == delivered[1]
        )


def test_numbering_with_gaps_handles_hidden_nested_compressed_and_empty_files(
    spark, tmp_path
):
    assert read_lines(spark, str(tmp_path), gaps=True).collect() == []
    (tmp_path / "_empty.csv").touch()
    assert read_lines(spark, str(tmp_path), gaps=True).collect() == []
    (tmp_path / "day=1").mkdir()
    for name in ("z.csv", ".c.csv", "at 12:00 %+.csv", "day=1/z.csv"):
        (tmp_path / name).write_bytes(b"same\r\n\r\nsame")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"\n" * 5000))
    assert collect_renumbered_rows(
        read_lines(spark, str(tmp_path), gaps=True)
    ) == sorted(read_lines(spark, str(tmp_path)).collect())


def test_empty_input_returns_no_lines(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).count() == 0
    (tmp_path / "_empty.csv").touch()
    assert read_lines(spark, str(tmp_path)).count() == 0


def test_handles_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"one\r\n\r\nthree")
    assert rows(read_lines(spark, str(tmp_path / "a")), "line_no", "line") == [
        (0, "one"),
        (1, ""),
        (2, "three"),
    ]


def test_each_input_file_is_read_and_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    table = IngestedTable(spark, str(tmp_path / "table"))
    first_batch = ["a.csv", "_b.csv", ".c.csv", "at 12:00 %+.csv", "day=1/x.csv"]
    next_batch = ["day=2/x.csv", "_late/y.csv", "plain/x.csv"]
    for run, names in enumerate(
        [
            [*first_batch, "_SUCCESS", "_temporary/0/part", "z.csv._COPYING_"],
            next_batch,
        ],
        start=1,
    ):
        for name in names:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(f"d 1:00:00 AM,{name},,1\n" * 40)
        assert table.load(str(input_dir)) == run
    assert table.load(str(input_dir)) is None

    expected = [
        (name, line_no, name)
        for name in sorted(first_batch + next_batch)
        for line_no in range(40)
    ]
    assert (
        sorted(table.incidents().select("file_name", "line_no", "category").collect())
        == expected
    )
    with setting(spark, MAX_PARTITION_BYTES_KEY, 300):
        numbered_rows = (
            read_lines(spark, str(input_dir)).orderBy("line_index").collect()
        )
    assert [
        (row.file_name, row.line_no, row.line.split(",")[1]) for row in numbered_rows
    ] == expected
    assert read_text(spark, str(input_dir)).count() == len(expected)


def test_reads_gzip_and_plain_text_with_gz_extension(spark, tmp_path):
    (tmp_path / "real.gz").write_bytes(gzip.compress(b"packed\n"))
    (tmp_path / "plain.gz").write_bytes(b"plain\n")
    assert rows(read_lines(spark, str(tmp_path / "r*")), "file_name", "line") == [
        ("real.gz", "packed")
    ]
    raw_delivery = Delivery.find(spark, str(tmp_path / "plain.gz"), decompress=False)
    assert rows(read_lines(spark, raw_delivery), "file_name", "line") == [
        ("plain.gz", "plain")
    ]


def test_intermediate_files_are_cleaned_up(spark):
    def list_files():
        return {
            path
            for path in Path(get_shared_folder(spark).removeprefix("file:")).rglob("*")
            if path.is_file()
        }

    get_shared_folder(spark)
    before = list_files()
    with pinned(spark.range(10)) as numbers_df, ScratchTables(spark) as scratch:
        assert scratch.store(numbers_df).count() == 10 and list_files() > before
    assert list_files() == before


def test_failed_write_publishes_nothing(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "out"))
    with pytest.raises(ZeroDivisionError), target.publishing() as staging:
        staging.write_records([{"half": "done"}])
        raise ZeroDivisionError
    assert not target.exists()
    target.publish_records([{"text": "é \n", "number": 0.1}])
    assert target.read_records() == [{"text": "é \n", "number": 0.1}]


def test_concurrent_writes_keep_first_commit(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "out"))
    with pytest.raises(FileExistsError), target.publishing() as staging:
        staging.write_records([{"writer": 2}])
        target.publish_records([{"writer": 1}])
    assert target.read_records() == [{"writer": 1}]


def test_non_local_master_requires_checkpoint_dir():
    def stub_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session("yarn", {}))


def test_centroid_text_uses_scientific_notation_for_large_and_small_values(
    spark, tmp_path
):
    points = [
        [182982272898 / 198, 140757 / 198, 7139 / 198],
        [-1.25e9, 0.0005, 41],
        [0, 0.001, 1e7],
    ]
    saved_runs.write_centroids(
        spark, Centroids((4, 5, 2**40), np.array(points)), str(tmp_path)
    )
    assert read_output_lines(tmp_path / "clusters") == [
        "((-1.25E9,5.0E-4,41.0),5)",
        "((0.0,0.001,1.0E7),1099511627776)",
        "((9.241528934242424E8,710.8939393939394,36.05555555555556),4)",
    ]
    assert (
        Centroids.from_frame(
            saved_runs.read_centroids(spark, str(tmp_path)), CENTROID_COLUMNS
        ).points.tolist()
        == points
    )


def test_saved_centroids_match_cluster_means_of_parsed_lines(spark, data_dir, tmp_path):
    incidents = brute_force.parse_all(
        row["line"] for row in brute_force.table(data_dir, "incident_lines")
    )
    ids, init_centres = brute_force.base(data_dir)
    means = brute_force.kmeans(
        brute_force.features(incidents), init_centres, max_passes=1
    ).centres.tolist()
    result_df = outputs.write_centroids(spark, data_dir, out_dir=str(tmp_path))
    assert_close(
        rows(result_df.drop("line")), [(id_, *mean) for id_, mean in zip(ids, means)]
    )
    assert sorted(row.line for row in result_df.collect()) == read_output_lines(
        tmp_path / "clusters"
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [(outputs.write_centroids, "clusters"), (outputs.write_records, "records")],
)
def test_existing_output_is_never_overwritten(spark, sample_dir, tmp_path, query, name):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match=name):
        query(spark, sample_dir, out_dir=str(tmp_path))


def test_skewed_duplicate_records_are_distributed_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_runs, "COPIES_PER_RUN", 10)
    monkeypatch.setattr(saved_runs, "LINES_PER_FILE", 100)
    record_counts = [
        (1, "t", "hot", 1, 1003),
        (2, "t", "even", 1, 20),
        (2, "t", "one", 1, 1),
    ]
    saved_runs.write_tallied_records(
        frame(spark, record_counts, f"{RECORD_SCHEMA}, n LONG"), str(tmp_path), 1024
    )
    assert read_output_lines(tmp_path / "records") == ["((t,even,1),2)"] * 20 + [
        "((t,hot,1),1)"
    ] * 1003 + ["((t,one,1),2)"]
    assert (
        max(
            part.read_text().count("hot")
            for part in (tmp_path / "records").glob("part-*")
        )
        < 300
    )


def test_records_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    records = [
        (n, "(0):-", category, -n)
        for n, category in enumerate(made_up.EDGE_CASE_CATEGORIES)
    ]
    saved_runs.write_records(frame(spark, records, RECORD_SCHEMA), str(tmp_path))
    # Intentionally malformed test data.
    malformed_lines = [
        "",
        "((a,b,c,1),2)",
        "((t,c,9999999999),1)",
        "((t,c,1),2) ",
        "((t,c,1),",
    ]
    (tmp_path / "records" / "part-extra").write_text("\n".join(malformed_lines))
    loaded_df, n_malformed = load_saved_records(
        spark, str(tmp_path), str(tmp_path / "table")
    )
    assert (sorted(loaded_df.collect()), n_malformed) == (records, len(malformed_lines))
    quarantined_df = spark.read.parquet(str(tmp_path / "table" / "fits=false"))
    assert sorted(row.bad_line for row in quarantined_df.collect()) == sorted(
        malformed_lines
    )


def test_repair_matches_centroids_to_records_without_modifying_source(spark, tmp_path):
    run_dir = tmp_path / "run"
    repaired_dir = tmp_path / "repaired"
    saved_runs.write_records(
        frame(
            spark, [(3, "a", "a", 1), (3, "a", "a", 4), (2, "z", "a", 1)], RECORD_SCHEMA
        ),
        str(run_dir),
    )
    saved_runs.write_centroids(
        spark, Centroids.numbered([[97, 97, 2.5], [122, 97, 1]]), str(run_dir)
    )
    before = snapshot_folder(run_dir)
    matches_df = repair_saved_run(spark, str(run_dir), str(repaired_dir))
    assert rows(matches_df) == [
        (1, 3, 2, 97, 97, 2.5, True),
        (2, 2, 1, 122, 97, 1, False),
    ]
    assert read_output_lines(repaired_dir / "clusters") == [
        "((122.0,97.0,1.0),2)",
        "((97.0,97.0,2.5),3)",
    ]
    assert snapshot_folder(run_dir) == before


def test_repair_requires_one_to_one_matching(spark, tmp_path):
    saved_runs.write_records(
        frame(spark, [(1, "a", "a", 1), (2, "z", "a", 1)], RECORD_SCHEMA), str(tmp_path)
    )
    saved_runs.write_centroids(
        spark, Centroids.numbered([[97, 97, 1], [98, 97, 1]]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="one to one"):
        repair_saved_run(spark, str(tmp_path), str(tmp_path / "repaired"))
    assert not (tmp_path / "repaired").exists()


def test_append_run_preserves_history_and_is_idempotent_per_token(spark, tmp_path):
    counts = {"n_read": 3, "n_filtered": 0, "n_malformed": 1, "n_kept": 2}
    profile = {
        "cluster_id": 4,
        "time_of_day": "0:05:00",
        "category": ' "NULL"\t🚲',
        "area": -1,
    }
    append_run(spark, str(tmp_path), counts, [profile])
    first_snapshot = snapshot_folder(tmp_path)
    for token in ("a", "b", "a"):
        append_run(spark, str(tmp_path), counts, [], token)
    report_df = read_report(spark, str(tmp_path))
    assert first_snapshot.items() <= snapshot_folder(tmp_path).items()
    assert rows(report_df.groupBy("run_no").count()) == [(1, 7), (2, 4), (3, 4)]
    assert rows(report_df.filter("metric = 'category'")) == [
        (1, 4, "category", profile["category"])
    ]
    assert (
        json.loads(
            (tmp_path / "run_no=1" / "records.json").read_text().splitlines()[0]
        )["metric"]
        == "n_read"
    )


def test_read_cluster_uses_partition_pruning(spark, tmp_path):
    members = [(1, "", None, 1, 10), (1, None, "", 2, 11), (2, "t", "c", 3, 12)]
    store_dir = tmp_path / "store"
    cluster_store.write_partitioned_by_cluster(
        frame(spark, members, f"{RECORD_SCHEMA}, incident_id LONG"), str(store_dir)
    )
    assert cluster_store.find_largest_cluster(spark, str(store_dir)) == 1
    for part in (store_dir / "cluster_id=2").glob("part-*"):
        part.write_text("Corrupted on purpose for the test.")
    cluster_df = cluster_store.read_cluster(spark, str(store_dir), 1)
    assert rows(cluster_df) == [(10, 1, "", None, 1), (11, 1, None, "", 2)]
    assert re.search(
        r"PartitionFilters: \[[^]]*cluster_id", get_executed_plan(cluster_df)
    )


def test_read_cluster_returns_no_rows_for_empty_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    cluster_store.write_partitioned_by_cluster(
        frame(spark, [], f"{RECORD_SCHEMA}, incident_id LONG"), store_dir
    )
    assert (
        rows(
            cluster_store.read_cluster(
                spark, store_dir, cluster_store.find_largest_cluster(spark, store_dir)
            )
        )
        == []
    )
