"""Measure data drift over time against a fixed model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest, attach_centroid
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.sql import exprs
from incident_atlas.functions.vectors import squared_distance_sql
from incident_atlas.operators.features import (
    CENTROID_COLUMNS,
    FEATURES,
    filter_complete,
    featurize,
)


def monthly_drift(incidents_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute each cluster's size, share, mean and drift by month of occurrence.

    Drift is the mean's squared distance from the model centroid and from the previous calendar month's mean.
    Window functions run on one aggregated row per month and cluster, never on individual incidents.
    """
    model_cols = [f"model_{axis}" for axis in CENTROID_COLUMNS]
    features_df = featurize(
        filter_complete(incidents_df).filter("occurred_on IS NOT NULL")
    )
    monthly_df = (
        assign_nearest(features_df, FEATURES, centroids)
        .groupBy(F.expr("trunc(occurred_on, 'month') AS month_start"), "cluster_id")
        .agg(
            *exprs(
                "count(*) AS n",
                *(
                    f"avg({feature}) AS {axis}"
                    for feature, axis in zip(FEATURES, CENTROID_COLUMNS)
                ),
            )
        )
    )
    prev_row = F.lag(F.struct("month_start", *CENTROID_COLUMNS)).over(
        Window.partitionBy("cluster_id").orderBy("month_start")
    )
    shift_sql = squared_distance_sql(
        CENTROID_COLUMNS, [f"earlier.{axis}" for axis in CENTROID_COLUMNS]
    )
    return (
        attach_centroid(monthly_df, centroids, model_cols)
        .withColumn("earlier", prev_row)
        .selectExpr(
            "month_start",
            "cluster_id",
            "n",
            "n / sum(n) OVER (PARTITION BY month_start) AS share_of_month",
            *CENTROID_COLUMNS,
            f"{squared_distance_sql(CENTROID_COLUMNS, model_cols)} AS shift_from_model",
            f"if(add_months(earlier.month_start, 1) = month_start, {shift_sql}, NULL) AS shift_from_previous",
        )
    )
