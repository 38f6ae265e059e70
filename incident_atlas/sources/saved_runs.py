"""Readers and writers for a run's output: the ``clusters`` and ``records`` directories of tuple-formatted text.

Centroids are formatted as ``((c_time,c_category,c_area),cluster_id)`` and records as ``((time,category,area),cluster_id)``.
Values are unquoted, which is safe because parsed fields contain no commas or line breaks. A run may also write
``trace``, a Parquet table of the clusters after each iteration.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Fit
from incident_atlas.functions.sql import prevent_pushdown
from incident_atlas.operators.features import ATTRIBUTES, CENTROID_COLUMNS, SUM_COLUMNS
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.text_files import read_text

CLUSTERS_FOLDER = "clusters"
RECORDS_FOLDER = "records"
TRACE_FOLDER = "trace"
TRACE_SCHEMA = """pass_no INT, cluster_id BIGINT, n BIGINT, sum_time DOUBLE, sum_category DOUBLE, sum_area DOUBLE,
                  c_time DOUBLE, c_category DOUBLE, c_area DOUBLE, shift DOUBLE, total_shift DOUBLE, n_kept BIGINT"""

LINES_PER_FILE = 5_000_000
# Duplicates of a record are split into chunks of at most this size and distributed across tasks.
COPIES_PER_RUN = 50_000

_RECORD_PATTERN = r"^\(\([^,]*,[^,]*,-?[0-9]+\),-?[0-9]+\)\z"
_CENTROID_PATTERN = r"^\(\([^,]+,[^,]+,[^,]+\),[0-9]+\)\z"
_SPLIT_FIELDS_EXPR = "split(substr(line, 3, length(line) - 3), ',')"


def write_centroids(spark: SparkSession, centroids: Centroids, out_dir: str) -> None:
    """Write centroids to ``<out_dir>/clusters``, which must not exist. Coordinates round-trip exactly."""
    lines_df = (
        centroids.to_frame(spark, CENTROID_COLUMNS)
        .selectExpr(_format_tuple_expr(CENTROID_COLUMNS))
        .coalesce(1)
    )
    _publish(lines_df, Folder(spark, out_dir) / CLUSTERS_FOLDER)


def write_trace(spark: SparkSession, fit: Fit, out_dir: str) -> None:
    """Write the iteration history to ``<out_dir>/trace``, which must not exist."""
    total_shifts = [None, *(float(iteration.shifts.sum()) for iteration in fit.passes)]
    n_kept = int(fit.last.sizes.sum())
    rows = (
        row | {"total_shift": total_shifts[row["pass_no"]], "n_kept": n_kept}
        for row in fit.history(CENTROID_COLUMNS, SUM_COLUMNS)
    )
    with (Folder(spark, out_dir) / TRACE_FOLDER).publishing() as staging_dir:
        create_small_dataframe(spark, rows, TRACE_SCHEMA).coalesce(1).write.parquet(
            staging_dir.path
        )


def read_trace(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read each cluster's size, sums, centroid and shift per iteration; ``pass_no`` 0 holds the initial centroids.

    Each row also includes its iteration's ``total_shift`` and the run's valid line count, ``n_kept``.
    """
    return spark.read.schema(TRACE_SCHEMA).parquet(
        (Folder(spark, run_dir) / TRACE_FOLDER).path
    )


def write_records(labelled_df: DataFrame, out_dir: str) -> None:
    """Write labelled incidents to ``<out_dir>/records``, which must not exist."""
    _publish(
        labelled_df.selectExpr(_format_tuple_expr(ATTRIBUTES)),
        Folder(labelled_df.sparkSession, out_dir) / RECORDS_FOLDER,
    )


def write_tallied_records(counts_df: DataFrame, out_dir: str, total: int) -> None:
    """Like ``write_records``, but expand aggregated counts ``n``, which sum to ``total``, to avoid rescanning the input."""
    spark = counts_df.sparkSession
    num_partitions = max(
        math.ceil(total / LINES_PER_FILE), spark.sparkContext.defaultParallelism
    )
    lines_df = (
        counts_df.selectExpr(
            _format_tuple_expr(ATTRIBUTES),
            f"explode(sequence(n, 1, -{COPIES_PER_RUN})) AS remaining",
        )
        .repartition(num_partitions, "line", "remaining")
        .selectExpr("line", f"explode(sequence(1, least(remaining, {COPIES_PER_RUN})))")
        .select("line")
    )
    _publish(lines_df, Folder(spark, out_dir) / RECORDS_FOLDER)


def read_centroids(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved centroids, each with its raw ``line``. A malformed line fails the query."""
    fields_expr = f"if(line RLIKE r'{_CENTROID_PATTERN}', {_SPLIT_FIELDS_EXPR}, raise_error(concat('not a centroid: ', line)))"
    return (
        read_text(spark, (Folder(spark, out_dir) / CLUSTERS_FOLDER).path)
        .selectExpr("line", f"{fields_expr} AS pieces")
        .selectExpr(
            "bigint(pieces[3]) AS cluster_id",
            *(
                f"double(trim(TRAILING ')' FROM pieces[{index}])) AS {name}"
                for index, name in enumerate(CENTROID_COLUMNS)
            ),
            "line",
        )
    )


def read_record_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved records as raw text."""
    return read_text(spark, (Folder(spark, out_dir) / RECORDS_FOLDER).path)


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parse the saved records. Malformed rows have ``fits`` set to false, null values and the raw text in ``bad_line``."""
    column_exprs = {
        "cluster_id": "label",
        "time_of_day": "pieces[0]",
        "category": "pieces[1]",
        "area": "number",
    }
    return (
        read_record_lines(spark, out_dir)
        .withColumn(
            "pieces",
            prevent_pushdown(
                F.expr(
                    f"if(line RLIKE r'{_RECORD_PATTERN}', {_SPLIT_FIELDS_EXPR}, NULL)"
                )
            ),
        )
        .selectExpr(
            "*",
            "try_cast(substring_index(pieces[2], ')', 1) AS INT) AS number",
            "try_cast(pieces[3] AS BIGINT) AS label",
            "number IS NOT NULL AND label IS NOT NULL AS fits",
        )
        .selectExpr(
            *(
                f"if(fits, {expr}, NULL) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "if(fits, NULL, line) AS bad_line",
            "fits",
        )
    )


def _format_tuple_expr(columns: tuple[str, ...]) -> str:
    concat_args = ", ',', ".join(f"string({name})" for name in columns)
    return f"concat('((', {concat_args}, '),', string(cluster_id), ')') AS line"


def _publish(lines_df: DataFrame, folder: Folder) -> None:
    with folder.publishing() as staging_dir:
        lines_df.write.text(staging_dir.path)
