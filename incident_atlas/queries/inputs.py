"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.lloyd import Points
from incident_atlas.operators.features import (
    POSITION_COLUMNS,
    filter_complete,
    featurize,
)
from incident_atlas.operators.labels import get_cluster_members
from incident_atlas.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_lines")


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_labels")


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "example_incidents")


def read_labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-labelled incidents with their assigned ``cluster_id``."""
    return get_cluster_members(incidents(spark, data_dir), read_labels(spark, data_dir))


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incidents that have all three attributes and add their feature columns."""
    return featurize(filter_complete(incidents(spark, data_dir)))


def read_encoded_points(spark: SparkSession, data_dir: str) -> Points:
    """Like ``encoded``, but aggregate duplicates into weighted points. The shuffle is amortized over several iterations."""
    return Points.encoded(incidents(spark, data_dir))


def read_spatial_points(spark: SparkSession, data_dir: str) -> Points:
    """Read the coordinates of incidents that have a location."""
    return Points.of(incidents(spark, data_dir), POSITION_COLUMNS)
