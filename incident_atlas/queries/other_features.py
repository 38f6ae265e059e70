"""Clustering queries on spatial, temporal, categorical and embedding features instead of the hashed features."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering import shortcuts
from incident_atlas.clustering.assignment import attach_centroid
from incident_atlas.clustering.centroids import MAX_COORDINATES, Centroids
from incident_atlas.clustering.density import find_hot_spots
from incident_atlas.clustering.hierarchy import assign_hierarchical_clusters
from incident_atlas.clustering.kmodes import kmodes
from incident_atlas.clustering.lloyd import (
    Points,
    draw_start,
    kmeans,
    fit_lloyd,
    filter_finite_rows,
)
from incident_atlas.clustering.mixture import fit_mixture
from incident_atlas.clustering.per_group import kmeans_per_group
from incident_atlas.clustering.variants import filter_most_common_length
from incident_atlas.functions.clock import hour_of_day
from incident_atlas.operators.features import (
    CYCLIC_TIME_COLUMNS,
    SPATIAL_CENTROID_COLUMNS,
    POSITION_COLUMNS,
    add_cyclic_time_features,
)
from incident_atlas.operators.frames import (
    cached,
    collect_bounded,
    create_small_dataframe,
)
from incident_atlas.queries import inputs
from incident_atlas.sources.tables import read_table


def kmeans_own_features(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Run k-means on the given numeric columns (position by default) and return each incident's cluster and centroid.

    Centroids are initialized from the example incidents. Incidents with invalid features get cluster 0 and no centroid.
    """
    incidents = inputs.incidents(spark, data_dir)
    centroid_columns = [f"c_{name.removesuffix('_km')}" for name in features]
    fit = kmeans(
        incidents,
        features,
        Centroids.from_frame(inputs.examples(spark, data_dir), features),
    )
    labelled = attach_centroid(
        fit.label(incidents, features), fit.centroids, centroid_columns, "left"
    )
    return labelled.select("incident_id", "cluster_id", *centroid_columns)


def kmeans_time_and_place(
    spark: SparkSession, data_dir: str, *, clock_radius_km: float = 5.0
) -> DataFrame:
    """Run k-means on position and cyclic time of day, and return each cluster with its typical hour."""
    features = (*POSITION_COLUMNS, *CYCLIC_TIME_COLUMNS)
    initial_centroids = Centroids.from_frame(
        add_cyclic_time_features(inputs.examples(spark, data_dir), clock_radius_km),
        features,
    )
    fit = kmeans(
        add_cyclic_time_features(inputs.incidents(spark, data_dir), clock_radius_km),
        features,
        initial_centroids,
    )
    rows = fit.rows((*SPATIAL_CENTROID_COLUMNS, "c_cos", "c_sin"))
    for row in rows:
        row["typical_hour"] = (
            math.atan2(row["c_sin"], row["c_cos"]) * 12 / math.pi + 24
        ) % 24
    schema = """cluster_id BIGINT, n BIGINT, c_east DOUBLE, c_north DOUBLE, c_cos DOUBLE, c_sin DOUBLE,
                typical_hour DOUBLE, passes INT"""
    return create_small_dataframe(spark, rows, schema)


def kmeans_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten randomly initialized k-means clusters to the finite embeddings of the most common length."""
    with cached(
        filter_finite_rows(
            read_table(spark, data_dir, "embeddings"), "embedding"
        ).select("vec_id", "embedding")
    ) as valid_embeddings:
        vectors = filter_most_common_length(valid_embeddings, "embedding")
        initial_centroids, initial_vec_ids = draw_start(vectors, "embedding", "vec_id")
        fit = fit_lloyd(Points(vectors, "embedding"), initial_centroids)
    input_stats = {
        "n_dims": initial_centroids.points.shape[1],
        "n_used": fit.last.sizes.sum(),
    }
    rows = (
        row | input_stats | {"start_vec_id": vec_id}
        for row, vec_id in zip(fit.rows("centroid"), initial_vec_ids)
    )
    schema = """cluster_id BIGINT, start_vec_id BIGINT, n BIGINT, centroid ARRAY<DOUBLE>, passes INT,
                n_dims INT, n_used BIGINT"""
    return create_small_dataframe(spark, rows, schema)


def kmeans_per_community(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Run k-means on incident positions separately for each community."""
    return kmeans_per_group(
        inputs.incidents(spark, data_dir), "area", POSITION_COLUMNS, "incident_id", k
    ).selectExpr(
        "area",
        "local_id",
        "start_key AS start_incident_id",
        "n",
        "centroid[0] AS c_east",
        "centroid[1] AS c_north",
        "passes",
        "n_group AS n_area",
    )


def kmodes_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-modes on hour, category and community, so centres are modes rather than means of encoded values."""
    attributes = ("hour_of_day", "category", "area")
    incidents, examples = (
        read_input(spark, data_dir).withColumn(
            "hour_of_day", hour_of_day("time_of_day")
        )
        for read_input in (inputs.incidents, inputs.examples)
    )
    max_centres = MAX_COORDINATES // len(attributes)
    initial_centres = collect_bounded(
        examples.select("cluster_id", *attributes), max_centres, "example incidents"
    )
    clusters, iterations = kmodes(
        incidents, attributes, {centre[0]: centre[1:] for centre in initial_centres}
    )
    rows = (
        {
            "cluster_id": cluster_id,
            "n": cluster.n,
            "cost": cluster.cost,
            "passes": iterations,
        }
        | dict(zip(attributes, cluster.centre))
        for cluster_id, cluster in clusters.items()
    )
    schema = "cluster_id BIGINT, n BIGINT, hour_of_day INT, category STRING, area INT, cost BIGINT, passes INT"
    return create_small_dataframe(spark, rows, schema)


def density_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of grid cells with at least three times the mean density of non-empty cells."""
    return find_hot_spots(inputs.incidents(spark, data_dir))


def kmeans_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of at most 1,000 weighted points from the incident positions."""
    with inputs.read_spatial_points(spark, data_dir).cached() as points:
        coreset = shortcuts.build_coreset(points)
    rows = (
        {
            "point_no": point_no,
            "east_km": east,
            "north_km": north,
            "point_weight": weight,
        }
        for point_no, ((east, north), weight) in enumerate(coreset, start=1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "point_no INT, east_km DOUBLE, north_km DOUBLE, point_weight DOUBLE",
    )


def kmeans_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate k-means on a summary of the positions, then compute exact cluster sizes and costs."""
    with inputs.read_spatial_points(spark, data_dir).cached() as points:
        scored = shortcuts.approximate_kmeans(
            points,
            Centroids.from_frame(inputs.examples(spark, data_dir), POSITION_COLUMNS),
        )
    schema = "cluster_id BIGINT, c_east DOUBLE, c_north DOUBLE, n BIGINT, cost DOUBLE, n_total BIGINT"
    return create_small_dataframe(
        spark, scored.scores(SPATIAL_CENTROID_COLUMNS), schema
    )


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a binary tree of ten spatial clusters and return each geolocated incident's path and leaf centroid."""
    assigned = assign_hierarchical_clusters(
        inputs.incidents(spark, data_dir), POSITION_COLUMNS, SPATIAL_CENTROID_COLUMNS
    )
    return assigned.select("incident_id", "tree_path", *SPATIAL_CENTROID_COLUMNS)


def mixture_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-component Gaussian mixture to the positions and return each component's parameters and size."""
    with inputs.read_spatial_points(spark, data_dir).cached() as points:
        fit = fit_mixture(points)
    components = zip(
        fit.mixture.weights, fit.mixture.means, fit.mixture.covariances, fit.sizes
    )
    rows = (
        {
            "component_no": component_no,
            "mix_weight": weight,
            **dict(zip(SPATIAL_CENTROID_COLUMNS, mean)),
            "var_east": covariance[0, 0],
            "var_north": covariance[1, 1],
            "cov_east_north": covariance[1, 0],
            "n": size,
            "n_total": fit.sizes.sum(),
            "log_likelihood": fit.log_likelihood,
        }
        for component_no, (weight, mean, covariance, size) in enumerate(
            components, start=1
        )
    )
    schema = """component_no INT, mix_weight DOUBLE, c_east DOUBLE, c_north DOUBLE, var_east DOUBLE,
                var_north DOUBLE, cov_east_north DOUBLE, n BIGINT, n_total BIGINT, log_likelihood DOUBLE"""
    return create_small_dataframe(spark, rows, schema)
