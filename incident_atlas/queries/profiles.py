"""Profiling queries for clusters and communities."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.operators import profiles, sketches
from incident_atlas.operators.features import (
    ATTRIBUTES,
    FEATURES,
    filter_complete,
    featurize,
)
from incident_atlas.operators.parsing import parse_incidents
from incident_atlas.operators.sampling import sample_members
from incident_atlas.queries import inputs
from incident_atlas.sources.tables import read_centroid_set


def profile_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, category and community with the lowest encoded value in each stored cluster."""
    return profiles.profile_lowest(
        filter_complete(inputs.read_labelled_incidents(spark, data_dir)), "incident_id"
    )


def profile_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, category and community whose encoded values are nearest each stored cluster's mean."""
    return profiles.profile_nearest(
        filter_complete(inputs.read_labelled_incidents(spark, data_dir)), "incident_id"
    )


def profile_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's most frequent time, category and community, with their counts."""
    return profiles.profile_mode(
        inputs.read_labelled_incidents(spark, data_dir)
    ).selectExpr(
        "cluster_id",
        "n",
        "time_of_day",
        "n_time_of_day AS n_time",
        "category",
        "n_category",
        "area",
        "n_area",
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's five most frequent times, categories and communities, with their lift."""
    return profiles.get_top_values(inputs.read_labelled_incidents(spark, data_dir))


def profile_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored cluster's incidents by weekday and hour."""
    return profiles.count_by_hour_of_week(
        inputs.read_labelled_incidents(spark, data_dir)
    )


def community_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by incident count in the raw lines, with their most frequent category, time and base cluster."""
    incidents = featurize(parse_incidents(inputs.lines(spark, data_dir)))
    return profiles.rank_communities(
        assign_nearest(incidents, FEATURES, read_centroid_set(spark, data_dir))
    )


def approx_cluster_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct times, categories and records in each stored cluster."""
    return sketches.estimate_distinct_counts(
        inputs.read_labelled_incidents(spark, data_dir)
    )


def approx_frequent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (category, community) pairs with at least 0.5% support in a stored cluster."""
    return sketches.find_frequent_pairs(inputs.read_labelled_incidents(spark, data_dir))


def sample_cluster_members(
    spark: SparkSession, data_dir: str, *, count: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of each stored cluster for manual review, along with the cluster size."""
    sampled = sample_members(
        inputs.incidents(spark, data_dir),
        inputs.read_labels(spark, data_dir),
        count,
        seed,
    )
    return sampled.select(
        "cluster_id", "draw_no", "incident_id", *ATTRIBUTES, "n_cluster"
    )
