"""Model persistence as JSON Lines, one line per centroid, also readable with ``spark.read.json``."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.operators.features import CENTROID_COLUMNS
from incident_atlas.sources.folders import Folder


def save_model(
    spark: SparkSession,
    centroids: Centroids,
    path: str,
    centroid_columns: Sequence[str] = CENTROID_COLUMNS,
) -> None:
    """Save centroids to a new directory."""
    Folder(spark, path).publish_records(centroids.rows(centroid_columns))


def load_model(
    spark: SparkSession, path: str, centroid_columns: Sequence[str] = CENTROID_COLUMNS
) -> Centroids:
    """Load the centroids written by ``save_model`` without loss of precision."""
    return Centroids.from_rows(Folder(spark, path).read_records(), centroid_columns)
