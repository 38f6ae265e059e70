"""Tests for incremental file ingestion (IngestedTable) and merging corrections (LabelledTable)."""

import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from incident_atlas.operators.features import ATTRIBUTES
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.plans import ingest
from incident_atlas.plans.corrections import LabelledTable
from incident_atlas.session import setting
from incident_atlas.sources.tables import SCHEMAS, read_centroid_set, read_table
from tests import brute_force, made_up
from tests.comparing import sort_rows, get_executed_plan, rows, snapshot_folder

# Synthetic input lines, one for each line status.
KEPT = "d 1:00:00 AM,a,,1\n"
FILTERED = "a,b\n"
MALFORMED = "d never,a,,1\n"


def create_inbox(folder, files):
    (folder / "inbox").mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / "inbox" / name).write_text(text)
    return str(folder / "inbox")


def test_every_line_is_loaded_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files = {name: [] for name in [*made_up.FILE_NAMES, "empty.csv"]}
    for row in brute_force.table(awkward_dir, "incident_lines"):
        files[row["file_name"]].append(row["line"])
    inbox = tmp_path / "inbox"
    table = ingest.IngestedTable(spark, str(tmp_path / "table"))
    inbox.mkdir()

    def write_input_files(names):
        for name in names:
            (inbox / name).write_text(
                "".join(f"{line}\n" for line in files[name]), encoding="utf-8"
            )

    assert table.load(str(inbox)) is None and table.incidents().isEmpty()
    write_input_files(list(files)[::2])
    assert table.load(str(inbox)) == 1
    first_run_rows = rows(table.incidents())

    write_input_files(list(files)[1::2])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "line_counts", lambda *_: 1 / 0)
        table.load(str(inbox))
    assert rows(table.incidents()) == first_run_rows
    assert table.load(str(inbox)) == 2

    snapshot = snapshot_folder(tmp_path)
    assert table.load(str(inbox)) is None and snapshot_folder(tmp_path) == snapshot

    parsed = [
        (name, n, line, brute_force.parse(line))
        for name in files
        for n, line in enumerate(files[name])
    ]
    valid_rows = [
        (name, n, *row.values(), *brute_force.features([row])[0])
        for name, n, _, row in parsed
        if isinstance(row, dict)
    ]
    assert rows(table.incidents()) == sort_rows(valid_rows)
    assert rows(
        table.quarantine(), "file_name", "line_no", "line", "reason"
    ) == sort_rows(entry for entry in parsed if isinstance(entry[-1], str))
    assert rows(table.files(), "file_name", "n_read") == sort_rows(
        (name, len(files[name])) for name in files
    )
    assert rows(table.run_counts(), "run", "n_kept") == [
        (1, len(first_run_rows)),
        (2, len(valid_rows) - len(first_run_rows)),
    ]


def test_load_scans_only_quarantine_partitions(spark, tmp_path, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or write_parquet(writer, path),
    )
    ingest.IngestedTable(spark, str(tmp_path / "table")).load(
        create_inbox(tmp_path, {"a": KEPT + FILTERED + MALFORMED})
    )
    [parquet_scan] = re.findall("FileScan parquet.*", "".join(plans))
    assert re.search(
        r"PartitionFilters: \[[^]]*NOT \(line_status#\d+ = kept\)", parquet_scan
    )


@pytest.mark.parametrize(
    "files",
    [
        {"empty": ("", 0, 0, 0)},
        {"clean": (KEPT * 3, 0, 0, 3)},
        {"blank": ("\n\n", 2, 0, 0), "broken": (MALFORMED * 2, 0, 2, 0)},
        {
            "split": ((KEPT * 3 + FILTERED * 2 + MALFORMED) * 50, 100, 50, 150),
            "unended": (KEPT.strip(), 0, 0, 1),
        },
    ],
    ids="-".join,
)
def test_load_records_line_counts_by_file_and_status(spark, tmp_path, files):
    table = ingest.IngestedTable(spark, str(tmp_path / "table"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700):
        table.load(
            create_inbox(tmp_path, {name: text for name, (text, *_) in files.items()})
        )
    assert rows(table.files()) == sort_rows(
        (1, name, sum(counts), *counts) for name, (_, *counts) in files.items()
    )
    assert table.incidents().count() == table.run_counts().first().n_kept


def test_file_truncated_during_load_is_not_recorded(spark, tmp_path, monkeypatch):
    table = ingest.IngestedTable(spark, str(tmp_path / "table"))
    read_lines = ingest.read_lines

    def read_then_truncate(*args):
        lines = read_lines(*args)
        create_inbox(tmp_path, {"a": KEPT})
        return lines

    inbox = create_inbox(tmp_path, {"a": KEPT * 3})
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="changed while being read"
    ):
        patch.setattr(ingest, "read_lines", read_then_truncate)
        table.load(inbox)
    assert table.load(inbox) == 1 and rows(table.files()) == [(1, "a", 1, 0, 0, 1)]


@pytest.fixture
def table(spark, awkward_dir, tmp_path):
    incidents_df = read_table(spark, awkward_dir, "incidents")
    return LabelledTable.create(
        incidents_df, read_centroid_set(spark, awkward_dir), str(tmp_path / "table")
    )


def collect_stored_rows(df):
    return rows(
        df, "incident_id", *ATTRIBUTES, "occurred_on", "cluster_id", "last_change_id"
    )


def replay_changes(data_dir, changes):
    cluster_ids, centroids = brute_force.base(data_dir)

    def assign_cluster_id(row):
        complete_rows = brute_force.filter_complete([row])
        return (
            cluster_ids[
                brute_force.squared_distances(
                    brute_force.features(complete_rows), centroids
                ).argmin()
            ]
            if complete_rows
            else 0
        )

    return sort_rows(
        (
            row["incident_id"],
            *(row[name] for name in ATTRIBUTES),
            row["occurred_on"],
            assign_cluster_id(row),
            row["change_id"],
        )
        for row in brute_force.apply_corrections(
            brute_force.table(data_dir, "incidents"), changes
        )
    )


def test_merge_handles_duplicate_and_out_of_order_batches(spark, awkward_dir, table):
    changes = sorted(
        brute_force.table(awkward_dir, "incident_changes"),
        key=lambda row: row["changed_at"],
    )
    newest = changes[250:]
    middle = changes[100:250]
    oldest = changes[:100]
    for version, batch in enumerate((newest, oldest, [], middle + oldest), start=1):
        assert (
            table.merge(
                create_small_dataframe(spark, batch, SCHEMAS["incident_changes"])
            )
            == version
        )
        if version == 2:
            table.compact()
    assert collect_stored_rows(table.read()) == replay_changes(awkward_dir, changes)
    assert collect_stored_rows(table.read(version=1)) == replay_changes(
        awkward_dir, newest
    )

    before = set(replay_changes(awkward_dir, newest + oldest))
    after = set(collect_stored_rows(table.read()))
    revisions_df = table.revisions(4)
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(incident_id",
        get_executed_plan(revisions_df),
    )
    assert collect_stored_rows(revisions_df.filter("sign = -1")) == sort_rows(
        before - after
    )
    assert collect_stored_rows(revisions_df.filter("sign = 1")) == sort_rows(
        after - before
    )


def test_failed_merge_leaves_previous_version_readable(spark, awkward_dir, table):
    changes_df = read_table(spark, awkward_dir, "incident_changes")
    with pytest.raises((PySparkException, Py4JJavaError), match="feed broke"):
        table.merge(
            changes_df.withColumn(
                "area", F.expr("if(change_id = 200, raise_error('feed broke'), area)")
            )
        )
    assert (table.version, collect_stored_rows(table.read())) == (
        0,
        replay_changes(awkward_dir, []),
    )
    assert table.merge(changes_df) == 1
