"""Clean, cluster and profile incident records on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import StopRule
from incident_atlas.operators.features import CENTROID_COLUMNS
from incident_atlas.operators.parsing import validate_files
from incident_atlas.plans.clustering_job import PROFILES, JobSettings, cluster_incidents
from incident_atlas.plans.earlier_runs import load_saved_records, repair_saved_run
from incident_atlas.plans.ingest import IngestedTable
from incident_atlas.plans.resumable import cluster_incidents_resumable
from incident_atlas.queries import (
    cleaning,
    kmeans,
    labelling,
    other_features,
    outputs,
    predictions,
    profiles,
    quality,
    recurrence,
)
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.report import read_report
from incident_atlas.sources.saved_runs import read_centroids, read_trace
from incident_atlas.sources.text_files import read_lines

MAX_DISPLAY_ROWS = 200
# The parameters by which queries are told where to save a model, a run, a report or a store.
OUTPUT_PARAMETERS = {
    "model_path",
    "models_path",
    "out_dir",
    "report_path",
    "store_path",
}

QUERIES = {
    name: query
    for module in (
        cleaning,
        labelling,
        kmeans,
        other_features,
        profiles,
        quality,
        recurrence,
        predictions,
        outputs,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster incident text, save centroids and labelled records, and append to the report."""
    stop = StopRule(args.tolerance, args.max_passes)
    settings = JobSettings(
        args.k,
        args.seed,
        stop,
        args.profile,
        args.drop_malformed,
        args.keep_order,
        args.trace,
    )
    start = (
        Centroids.from_frame(read_centroids(spark, args.start), CENTROID_COLUMNS)
        if args.start
        else None
    )
    job = cluster_incidents_resumable if args.resumable else cluster_incidents
    return job(spark, args.input, args.out_dir, args.report, settings, start)


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count each text file's lines by status and find its first malformed line."""
    return validate_files(
        read_lines(spark, args.input), "line_no", strict=args.strict
    ).orderBy("accepted", "file_name")


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the text files that have not been loaded yet into a table."""
    table = IngestedTable(spark, args.table)
    table.load(args.inbox)
    return table.run_counts().orderBy("run", ascending=False)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a report, latest run first."""
    return read_report(spark, args.report).orderBy(
        "run_no", "cluster_id", "metric", ascending=[False, True, True]
    )


def trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the sizes, sums and centroids of every pass of a run that was made with --trace."""
    return read_trace(spark, args.run_dir).orderBy("pass_no", "cluster_id")


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a run's saved records to a Parquet table."""
    records, _ = load_saved_records(spark, args.run_dir, args.table)
    return records.groupBy("cluster_id").count().orderBy("cluster_id")


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a copy of a run's centroids under the ids that its records bear."""
    return repair_saved_run(spark, args.run_dir, args.repaired_dir)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made analysis on a folder of Parquet tables."""
    analysis = QUERIES[args.name]
    output = dict.fromkeys(
        OUTPUT_PARAMETERS & inspect.signature(analysis).parameters.keys(), args.output
    )
    if args.output and not output:
        raise ValueError(
            f"{args.name} saves nothing of its own; --save writes its result"
        )
    result = analysis(spark, args.data_dir, **output)
    if not args.save:
        return result
    with Folder(spark, args.save).publishing() as draft:
        result.write.parquet(draft.path)
    return spark.read.parquet(args.save)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result. Cluster settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("incident_atlas").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("incident-atlas").getOrCreate()
    try:
        args.command(spark, args).show(MAX_DISPLAY_ROWS, truncate=60)
    except (ValueError, FileExistsError, AnalysisException) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="incident-atlas", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        return options

    usual = JobSettings()
    options = add(cluster, "input", "out_dir", "report")
    options.add_argument(
        "--k", type=int, default=usual.k, help="number of clusters (%(default)s)"
    )
    options.add_argument(
        "--seed",
        type=int,
        default=usual.seed,
        help="seed of the random start (%(default)s)",
    )
    options.add_argument(
        "--start",
        metavar="RUN_DIR",
        help="start from the centroids that an earlier run saved",
    )
    options.add_argument(
        "--max-passes",
        type=int,
        default=usual.stop.max_passes,
        help="limit on passes (%(default)s)",
    )
    options.add_argument(
        "--tolerance",
        type=float,
        default=usual.stop.tolerance,
        help="total squared movement to stop at (%(default)s)",
    )
    options.add_argument(
        "--profile",
        choices=PROFILES,
        default=usual.profile,
        help="values to report (%(default)s)",
    )
    options.add_argument(
        "--drop-malformed",
        action="store_true",
        help="count malformed lines instead of failing",
    )
    options.add_argument(
        "--keep-order",
        action="store_true",
        help="save records in input order, which takes a sort",
    )
    options.add_argument(
        "--trace",
        action="store_true",
        help="also save the sizes, sums and centroids of every pass",
    )
    options.add_argument(
        "--resumable",
        action="store_true",
        help="store progress, and continue from stored progress",
    )

    add(validate, "input").add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    add(ingest, "inbox", "table")
    add(report, "report")
    add(trace, "run_dir")
    add(load, "run_dir", "table")
    add(repair, "run_dir", "repaired_dir")

    options = add(query)
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    options.add_argument(
        "--output",
        metavar="PATH",
        help="where the query saves its model, run, report or store",
    )
    return parser
