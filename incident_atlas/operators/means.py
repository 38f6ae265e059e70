"""DataFrame operations for centroids: per-cluster sums and means, centroid shift and id assignment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.functions.vectors import squared_distance
from incident_atlas.operators.features import (
    CENTROID_COLUMNS,
    FEATURES,
    SUM_COLUMNS,
    filter_complete,
    featurize,
)
from incident_atlas.operators.profiles import value_counts


def compute_cluster_sums(members: DataFrame) -> DataFrame:
    """Compute each cluster's size ``n`` and feature sums over the members that have all three attributes.

    Each feature depends on a single attribute, so values are counted first and only distinct values are encoded.
    """
    sum_exprs = (
        f"sum(n * {feature}) AS {name}" for feature, name in zip(FEATURES, SUM_COLUMNS)
    )
    return (
        featurize(value_counts(filter_complete(members)))
        .groupBy("cluster_id")
        .agg(*exprs("sum(n) FILTER (WHERE attribute_name = 'area') AS n", *sum_exprs))
    )


def compute_centroid_means(sums: DataFrame) -> DataFrame:
    """Add centroid columns to the output of ``compute_cluster_sums`` by dividing each sum by the cluster size."""
    return sums.selectExpr(
        "*",
        *(
            f"{sum_col} / n AS {name}"
            for sum_col, name in zip(SUM_COLUMNS, CENTROID_COLUMNS)
        ),
    )


def compute_centroid_shift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the squared distance between the old and new centroid for each ``cluster_id`` in both DataFrames."""
    shift = squared_distance(
        [f"old.{name}" for name in CENTROID_COLUMNS],
        [f"new.{name}" for name in CENTROID_COLUMNS],
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), "cluster_id")
        .select("cluster_id", shift.alias("shift"))
    )


def assign_centroid_ids(centroids: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Assign sequential ids from 1 to a small set of centroids, sorted by ``order_cols``, which must have no ties."""
    return centroids.withColumn(
        "cluster_id", F.row_number().over(Window.orderBy(*order_cols)).cast("long")
    )
