"""Queries that assign incidents to supplied centroids or join them to stored labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_atlas.clustering import assignment
from incident_atlas.functions import vectors
from incident_atlas.functions.sql import literal
from incident_atlas.operators import labels, means
from incident_atlas.operators.features import (
    ATTRIBUTES,
    CENTROID_COLUMNS,
    FEATURES,
    featurize,
)
from incident_atlas.queries import inputs
from incident_atlas.sources.tables import read_centroid_set


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's squared distance to the first base centroid; null if any feature is null."""
    centroid = [
        literal(coordinate)
        for coordinate in read_centroid_set(spark, data_dir).points[0]
    ]
    distance = vectors.squared_distance(FEATURES, centroid).alias("distance")
    return featurize(inputs.incidents(spark, data_dir)).select("incident_id", distance)


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's nearest base centroid and squared distance; cluster 0 if any feature is null."""
    incidents_df = featurize(inputs.incidents(spark, data_dir))
    assigned_df = assignment.assign_nearest(
        incidents_df, FEATURES, read_centroid_set(spark, data_dir)
    )
    return assigned_df.select("incident_id", "cluster_id", "distance")


def assign_many_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's two nearest centroids in the ``fine`` set, to help identify borderline assignments."""
    fine_centroids = read_centroid_set(spark, data_dir, "fine")
    assigned_df = assignment.assign_two_nearest(
        inputs.encoded(spark, data_dir), FEATURES, fine_centroids
    )
    return assigned_df.select(
        "incident_id", "cluster_id", "distance", "second_id", "second_distance"
    )


def nearest_incidents(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the ``count`` nearest incidents for each base centroid."""
    points_df = inputs.encoded(spark, data_dir).select(
        "incident_id", *ATTRIBUTES, *FEATURES
    )
    nearest_df = assignment.find_nearest_rows(
        points_df, FEATURES, read_centroid_set(spark, data_dir), "incident_id", count
    )
    return nearest_df.select(
        "cluster_id", "near_rank", "incident_id", *ATTRIBUTES, "distance"
    )


def label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incidents to their stored labels; ``cluster_id`` is null for unlabelled incidents."""
    joined_df = labels.label_records(
        inputs.incidents(spark, data_dir), inputs.read_labels(spark, data_dir)
    )
    return joined_df.select("incident_id", *ATTRIBUTES, "cluster_id")


def attach_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled incident to its base centroid on ``cluster_id``."""
    joined_df = assignment.attach_centroid(
        inputs.read_labelled_incidents(spark, data_dir),
        read_centroid_set(spark, data_dir),
        CENTROID_COLUMNS,
    )
    return joined_df.select("incident_id", "cluster_id", *CENTROID_COLUMNS)


def record_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled incident with its features, its label's base centroid and the squared distance to it."""
    joined_df = assignment.attach_centroid(
        inputs.read_labelled_incidents(spark, data_dir),
        read_centroid_set(spark, data_dir),
        CENTROID_COLUMNS,
    )
    distance = vectors.squared_distance(FEATURES, CENTROID_COLUMNS).alias("distance")
    return featurize(joined_df).select(
        "incident_id", *ATTRIBUTES, *FEATURES, "cluster_id", *CENTROID_COLUMNS, distance
    )


def cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and feature sums of each stored cluster. Unlike means, these are additive across datasets."""
    return means.compute_cluster_sums(inputs.read_labelled_incidents(spark, data_dir))


def centroid_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute centroids from the stored labels."""
    return means.compute_centroid_means(cluster_sums(spark, data_dir))


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from each stored cluster's mean to the base centroid with the same id, plus the total."""
    base_centroids_df = read_centroid_set(spark, data_dir).to_frame(
        spark, CENTROID_COLUMNS
    )
    shifts_df = means.compute_centroid_shift(
        base_centroids_df, centroid_means(spark, data_dir)
    )
    return shifts_df.selectExpr("*", "sum(shift) OVER () AS total_shift")


def number_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop base centroids with no assigned incidents and renumber the rest by descending cluster size."""
    base_centroids = read_centroid_set(spark, data_dir)
    assigned_df = assignment.assign_nearest(
        inputs.encoded(spark, data_dir), FEATURES, base_centroids
    )
    sizes_df = assigned_df.groupBy("cluster_id").count().toDF("cluster_id", "n")
    non_empty_df = assignment.attach_centroid(
        sizes_df, base_centroids, CENTROID_COLUMNS
    ).withColumnRenamed("cluster_id", "old_id")
    return means.assign_centroid_ids(non_empty_df, F.desc("n"), "old_id").select(
        "cluster_id", "old_id", "n", *CENTROID_COLUMNS
    )
