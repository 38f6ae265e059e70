"""Supervised learning queries on cluster labels and positions, each evaluated on held-out incidents."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.learning import areas, labels, rules
from incident_atlas.queries import inputs


def predict_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incident's cluster using a model trained on the stored labels."""
    return labels.predict_labels(
        inputs.incidents(spark, data_dir), inputs.read_labels(spark, data_dir)
    )


def impute_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute communities for geolocated incidents, training on the positions of those with a known community."""
    return areas.impute_areas(inputs.incidents(spark, data_dir))


def explain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to three classification rules on hour, category and community for each stored cluster."""
    return rules.explain_clusters(inputs.read_labelled_incidents(spark, data_dir))
