"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``.

Explicit schemas document the tables, avoid a schema inference job per read and allow streaming reads.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.centroids import MAX_COORDINATES, Centroids
from incident_atlas.functions.sql import literal
from incident_atlas.operators.features import CENTROID_COLUMNS
from incident_atlas.operators.frames import collect_bounded

INCIDENT_VALUES_SCHEMA = "time_of_day STRING, category STRING, area INT, occurred_on DATE, east_km DOUBLE, north_km DOUBLE"

SCHEMAS = {
    "incident_lines": "row_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, line STRING",
    "incidents": f"incident_id BIGINT, {INCIDENT_VALUES_SCHEMA}, received_at TIMESTAMP_NTZ",
    "incident_labels": "incident_id BIGINT, cluster_id BIGINT",
    "incident_changes": f"""change_id BIGINT, incident_id BIGINT, change_kind STRING, changed_at TIMESTAMP_NTZ,
                            {INCIDENT_VALUES_SCHEMA}, received_at TIMESTAMP_NTZ""",
    "centroid_sets": """set_name STRING, cluster_id BIGINT, set_role STRING,
                        c_time DOUBLE, c_category DOUBLE, c_area DOUBLE""",
    "example_incidents": """cluster_id BIGINT, time_of_day STRING, category STRING, area INT,
                            east_km DOUBLE, north_km DOUBLE""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, inferring its schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def read_centroid_set(
    spark: SparkSession, data_dir: str, set_name: str = "base"
) -> Centroids:
    """Read the named set from the ``centroid_sets`` table."""
    centroids_df = read_table(spark, data_dir, "centroid_sets").filter(
        f"set_name = {literal(set_name)}"
    )
    return Centroids.from_frame(centroids_df, CENTROID_COLUMNS)


def centroid_sets(
    spark: SparkSession, data_dir: str, role: str
) -> dict[str, Centroids]:
    """Read all centroid sets with the given role, keyed by set name."""
    centroids_df = read_table(spark, data_dir, "centroid_sets").filter(
        f"set_role = {literal(role)}"
    )
    rows_by_set = defaultdict(list)
    for row in collect_bounded(
        centroids_df, MAX_COORDINATES // len(CENTROID_COLUMNS), "centroids"
    ):
        rows_by_set[row.set_name].append(row)
    return {
        name: Centroids.from_rows(rows_by_set[name], CENTROID_COLUMNS)
        for name in sorted(rows_by_set)
    }
