"""Incremental, idempotent ingestion of text files into a table of encoded incidents, with rejected lines quarantined.

Each run adds a ``run=<n>`` folder containing its lines, partitioned by status, and a ledger of its files. The folder
is published atomically, so a failed run loads nothing and is safe to retry. Files are identified by their path relative
to the input directory, and must be fully written by the time they appear there.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import ATTRIBUTES, FEATURES, featurize
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.operators.parsing import (
    LINE_COUNTS,
    classify_lines,
    kept,
    line_counts,
    filter_rejected,
)
from incident_atlas.sources.delivery import Delivery
from incident_atlas.sources.folders import Folder, VersionedFolder, read_parquet
from incident_atlas.sources.text_files import LineNumbering, read_lines

log = logging.getLogger(__name__)

_LINES_SCHEMA = """file_name STRING, line_no BIGINT, time_of_day STRING, category STRING, area INT, f_time DOUBLE,
            f_category DOUBLE, f_area DOUBLE, reason STRING, line STRING, line_status STRING"""
_LEDGER_SCHEMA = "run INT, file_name STRING, " + ", ".join(
    f"{name} BIGINT" for name in LINE_COUNTS
)
# Hive-style partition names let Spark read the folders of multiple runs as one table.
_LINES_FOLDER = "part=lines"
_LEDGER_FOLDER = "part=ledger"


@dataclass(frozen=True)
class IngestedTable:
    """An incident table stored at ``path``, created on the first load."""

    spark: SparkSession
    path: str

    def load(self, input_dir: str, *, decompress: bool = True) -> int | None:
        """Ingest new files from ``input_dir`` and return the run number, or None if there are no new files.

        Files are discovered with ``Delivery.find``, which includes subfolders and hidden files.
        """
        previous_runs = self._runs.numbers()
        delivery = Delivery.find(self.spark, input_dir, decompress=decompress)
        listing_df = create_small_dataframe(
            self.spark,
            ({"file_name": name} for name in delivery.names),
            "file_name STRING",
        )
        # Safe to collect: the result is no larger than the file listing, which is already in driver memory.
        new_file_names = {
            row.file_name
            for row in listing_df.join(
                self._ledger(previous_runs), "file_name", "anti"
            ).collect()
        }
        log.info("%d new files in %s", len(new_file_names), input_dir)
        if not new_file_names:
            return None

        run_id = max(previous_runs, default=0) + 1
        new_files = Delivery.of(
            [file for file in delivery.files if file.name in new_file_names]
        )
        numbering = LineNumbering.counted(self.spark, new_files)
        write_metrics = Observation()
        lines_df = featurize(
            classify_lines(read_lines(self.spark, numbering))
        ).selectExpr(
            "file_name",
            "line_no",
            *ATTRIBUTES,
            *FEATURES,
            "reason",
            "nvl2(reason, line, NULL) AS line",
            "line_status",
        )
        with self._runs[run_id].publishing() as staging_folder:
            lines_folder = staging_folder / _LINES_FOLDER
            lines_df.observe(write_metrics, F.expr("count(*) AS n")).write.partitionBy(
                "line_status"
            ).parquet(lines_folder.path)
            if write_metrics.get.get("n", 0) != numbering.total:
                raise ValueError(f"a file in {input_dir} changed while being read")
            ledger_df = _count_lines_per_file(
                new_file_names,
                numbering.offsets,
                filter_rejected(
                    read_parquet(self.spark, _LINES_SCHEMA, [lines_folder])
                ),
            )
            ledger_df.withColumn("run", F.lit(run_id)).write.parquet(
                (staging_folder / _LEDGER_FOLDER).path
            )
        return run_id

    def incidents(self) -> DataFrame:
        """Return one row per kept line, with its source file, line number, attributes and features."""
        return kept(self._lines()).select(
            "file_name", "line_no", *ATTRIBUTES, *FEATURES
        )

    def quarantine(self) -> DataFrame:
        """Return one row per filtered or malformed line, with its source, rejection reason and raw text."""
        return filter_rejected(self._lines()).select(
            "file_name", "line_no", "line_status", "reason", "line"
        )

    def files(self) -> DataFrame:
        """Return one row per ingested file, with the ``run`` that loaded it and its line counts."""
        return self._ledger(self._runs.numbers())

    def run_counts(self) -> DataFrame:
        """Return line counts aggregated by ``run``."""
        return (
            self.files()
            .groupBy("run")
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in LINE_COUNTS)))
        )

    @property
    def _runs(self) -> VersionedFolder:
        return VersionedFolder(Folder(self.spark, self.path), "run")

    def _lines(self) -> DataFrame:
        folders = [
            self._runs[run_id] / _LINES_FOLDER for run_id in self._runs.numbers()
        ]
        return read_parquet(self.spark, _LINES_SCHEMA, folders, basePath=self.path)

    def _ledger(self, run_ids: list[int]) -> DataFrame:
        return read_parquet(
            self.spark,
            _LEDGER_SCHEMA,
            [self._runs[run_id] / _LEDGER_FOLDER for run_id in run_ids],
        )


def _count_lines_per_file(
    file_names: set[str], splits_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Compute line counts per file without rescanning the kept lines.

    All ``n`` lines of a split initially count as kept; each quarantined line then subtracts one from that count and
    adds one to its own status. A zero-count row per file ensures that empty files are included.
    """
    split_counts_df = splits_df.selectExpr("file_name", "'kept' AS line_status", "n")
    adjustments_df = quarantine_df.selectExpr(
        "file_name", "stack(2, 'kept', -1, line_status, 1) AS (line_status, n)"
    )
    zero_counts_df = create_small_dataframe(
        splits_df.sparkSession,
        ({"file_name": name, "n": 0} for name in file_names),
        adjustments_df.schema,
    )
    return (
        split_counts_df.union(adjustments_df)
        .union(zero_counts_df)
        .groupBy("file_name")
        .agg(*line_counts("n"))
    )
