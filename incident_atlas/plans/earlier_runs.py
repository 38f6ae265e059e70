"""Load the text output of earlier runs into tables and repair its cluster ids."""

import logging

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import MAX_COORDINATES, Centroids
from incident_atlas.operators.features import ATTRIBUTES, CENTROID_COLUMNS
from incident_atlas.operators.frames import collect_bounded, create_small_dataframe
from incident_atlas.operators.means import compute_centroid_means, compute_cluster_sums
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.saved_runs import (
    read_centroids,
    read_records,
    write_centroids,
)

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = """saved_id BIGINT, cluster_id BIGINT, n BIGINT, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE,
              was_wrong BOOLEAN"""


def load_saved_records(
    spark: SparkSession, run_dir: str, table_path: str
) -> tuple[DataFrame, int]:
    """Convert a run's records to a new Parquet table and return the valid, typed rows and the invalid line count.

    Lines that do not match the record format are quarantined unmodified in the ``fits=false`` partition.
    """
    records = read_records(spark, run_dir)
    with Folder(spark, table_path).publishing() as staging:
        records.write.partitionBy("fits").parquet(staging.path)
    table = spark.read.schema(records.schema).parquet(table_path)
    if n_invalid := table.filter("NOT fits").count():
        log.warning(
            "%d lines of %s are not records; see %s/fits=false",
            n_invalid,
            run_dir,
            table_path,
        )
    return table.filter("fits").select("cluster_id", *ATTRIBUTES), n_invalid


def count_duplicates(records: DataFrame) -> DataFrame:
    """Aggregate identical records into one row with their count ``n``, since saved records have no ids."""
    return (
        records.groupBy("cluster_id", *ATTRIBUTES)
        .count()
        .withColumnRenamed("count", "n")
    )


def repair_saved_run(spark: SparkSession, run_dir: str, repaired_dir: str) -> DataFrame:
    """Reassign saved centroid ids to match the record labels and write the result to ``<repaired_dir>/clusters``.

    This repairs runs whose centroids were numbered independently of their records. Each centroid is matched to the
    label whose records have the nearest mean, and ``ValueError`` is raised unless the mapping is one-to-one. The
    original run is not modified. Returns one row per centroid, including its ``saved_id`` and a ``was_wrong`` flag.
    """
    means = compute_centroid_means(
        compute_cluster_sums(read_records(spark, run_dir).filter("fits"))
    )
    labels = {
        row.cluster_id: row
        for row in collect_bounded(
            means, MAX_COORDINATES // len(CENTROID_COLUMNS), "labels"
        )
    }
    saved_centroids = Centroids.from_frame(
        read_centroids(spark, run_dir), CENTROID_COLUMNS
    )

    saved_df = saved_centroids.to_frame(spark, CENTROID_COLUMNS).withColumnRenamed(
        "cluster_id", "saved_id"
    )
    matches = assign_nearest(
        saved_df,
        CENTROID_COLUMNS,
        Centroids.from_rows(labels.values(), CENTROID_COLUMNS),
    ).collect()
    if sorted(match.cluster_id for match in matches) != sorted(labels):
        id_mapping = ", ".join(
            f"{match.saved_id} -> {match.cluster_id}" for match in matches
        )
        raise ValueError(
            f"centroids do not match the record labels {sorted(labels)} one to one: {id_mapping}"
        )

    write_centroids(spark, Centroids.from_rows(matches, CENTROID_COLUMNS), repaired_dir)
    rows = (
        m.asDict()
        | {"n": labels[m.cluster_id].n, "was_wrong": m.saved_id != m.cluster_id}
        for m in matches
    )
    return create_small_dataframe(spark, rows, _MATCHES_SCHEMA)
