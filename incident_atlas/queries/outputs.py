"""Queries that write their output to storage, then read it back and return it."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.lloyd import Points, one_pass
from incident_atlas.operators.features import FEATURES, featurize
from incident_atlas.operators.frames import pinned
from incident_atlas.operators.parsing import kept, parse_incidents
from incident_atlas.plans.clustering_job import (
    count_lines,
    build_cluster_profiles,
    aggregate_lines,
)
from incident_atlas.queries import inputs
from incident_atlas.session import resolve_output_folder
from incident_atlas.sources import cluster_store, report, saved_runs
from incident_atlas.sources.tables import read_centroid_set


def write_centroids(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update the base centroids with one Lloyd iteration and write them to ``<out_dir>/clusters``."""
    out_dir = resolve_output_folder(spark, out_dir, "run")
    points = Points(featurize(parse_incidents(inputs.lines(spark, data_dir))), FEATURES)
    saved_runs.write_centroids(
        spark, one_pass(points, read_centroid_set(spark, data_dir)).after, out_dir
    )
    return saved_runs.read_centroids(spark, out_dir)


def write_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write valid records with their base cluster to ``<out_dir>/records`` and count each distinct output line."""
    out_dir = resolve_output_folder(spark, out_dir, "run")
    incidents = featurize(parse_incidents(inputs.lines(spark, data_dir)))
    saved_runs.write_records(
        assign_nearest(incidents, FEATURES, read_centroid_set(spark, data_dir)), out_dir
    )
    return (
        saved_runs.read_record_lines(spark, out_dir)
        .groupBy("line")
        .count()
        .toDF("line", "n")
    )


def run_report(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Append two runs to the report, profiling the base clusters by lowest encoded value and then by mode."""
    report_path = resolve_output_folder(spark, report_path, "report")
    with pinned(aggregate_lines(inputs.lines(spark, data_dir), "row_id")) as lines:
        counts = count_lines(lines)
        labelled = assign_nearest(
            kept(lines), FEATURES, read_centroid_set(spark, data_dir)
        )
        for profile_method in ("lowest", "mode"):
            report.append_run(
                spark,
                report_path,
                counts,
                build_cluster_profiles(labelled, profile_method),
            )
    return report.read_report(spark, report_path)


def select_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_id: int | None = None,
    store_path: str | None = None
) -> DataFrame:
    """Write the labelled incidents partitioned by cluster and read back one cluster (the largest by default)."""
    store_path = resolve_output_folder(spark, store_path, "by-cluster")
    cluster_store.write_partitioned_by_cluster(
        inputs.read_labelled_incidents(spark, data_dir), store_path
    )
    selected_id = (
        cluster_store.find_largest_cluster(spark, store_path)
        if cluster_id is None
        else cluster_id
    )
    return cluster_store.read_cluster(spark, store_path, selected_id)
