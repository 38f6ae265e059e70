"""Quality diagnostics for the feature encoding and the clusters."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.lloyd import fit_lloyd
from incident_atlas.diagnostics import agreement, drift, encoding, separation, stability
from incident_atlas.operators import sketches
from incident_atlas.operators.features import (
    ATTRIBUTES,
    FEATURES,
    filter_complete,
    featurize,
)
from incident_atlas.operators.frames import checkpoint_dataframe
from incident_atlas.queries import inputs
from incident_atlas.sources.tables import read_centroid_set


def encoding_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions, where distinct times or categories share an encoded value."""
    return encoding.encoding_collisions(inputs.incidents(spark, data_dir))


def feature_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each unscaled feature dominates the distance and reproduces the base labels on its own."""
    return encoding.feature_dominance(
        inputs.encoded(spark, data_dir), FEATURES, read_centroid_set(spark, data_dir)
    )


def cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each base cluster's dispersion and find the cluster it overlaps most."""
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        return separation.cluster_spread(points, read_centroid_set(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score of each base cluster."""
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        return separation.silhouette(points, read_centroid_set(spark, data_dir))


def cluster_outliers(
    spark: SparkSession, data_dir: str, *, percent: int = 99
) -> DataFrame:
    """Return incidents whose centroid distance exceeds an exact percentile (default 99th) of their base cluster."""
    base_centroids = read_centroid_set(spark, data_dir)
    cutoffs = separation.distance_cutoffs(
        inputs.read_encoded_points(spark, data_dir), base_centroids, percent
    )
    outliers = separation.find_outliers(
        inputs.encoded(spark, data_dir), FEATURES, base_centroids, cutoffs
    )
    return outliers.select(
        "incident_id", "cluster_id", *ATTRIBUTES, "distance", "cutoff"
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of centroid distance for each base cluster in a single scan."""
    assigned = assign_nearest(
        inputs.encoded(spark, data_dir), FEATURES, read_centroid_set(spark, data_dir)
    )
    return sketches.estimate_distance_quantiles(assigned)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the base clusters and the stored labels, independent of cluster numbering."""
    members = featurize(
        filter_complete(inputs.read_labelled_incidents(spark, data_dir))
    ).withColumnRenamed("cluster_id", "stored_id")
    assigned = assign_nearest(members, FEATURES, read_centroid_set(spark, data_dir))
    return agreement.label_agreement(assigned, "cluster_id", "stored_id")


def model_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between the first and last Lloyd iterations, starting from the base centroids."""
    base_centroids = read_centroid_set(spark, data_dir)
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        return checkpoint_dataframe(
            agreement.count_cluster_transitions(
                points, base_centroids, fit_lloyd(points, base_centroids).last.before
            )
        )


def cluster_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base cluster's share of incidents and centroid drift by month."""
    return drift.monthly_drift(
        inputs.incidents(spark, data_dir), read_centroid_set(spark, data_dir)
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cluster stability of a randomly initialized fit over 20 resamples with different initializations."""
    return stability.cluster_stability(inputs.incidents(spark, data_dir))
