"""Measure encoding collisions and how much an unscaled feature dominates the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.encoders import byte_sum, hash_code
from incident_atlas.functions.sql import exprs, literal, quoted


def encoding_collisions(incidents_df: DataFrame) -> DataFrame:
    """Return each code shared by multiple times or multiple categories, with counts of the affected incidents."""
    code = F.when(F.expr("attribute_name = 'category'"), byte_sum("text")).otherwise(
        hash_code("text")
    )
    return (
        incidents_df.unpivot([], ["time_of_day", "category"], "attribute_name", "text")
        .filter("text IS NOT NULL")
        .groupBy("attribute_name", "text")
        .agg(F.expr("count(*) AS n"))
        .groupBy("attribute_name", code.alias("code"))
        .agg(
            *exprs(
                "count(*) AS n_values",
                "sum(n) AS n_rows",
                "min_by(text, struct(-n, text)) AS top_value",
                "sum(n) - max(n) AS n_other",
            )
        )
        .filter("n_values > 1")
    )


def feature_dominance(
    df: DataFrame, features: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Compute each feature's range, variance, share of total variance and influence on cluster assignment.

    ``n_same_label`` counts the rows assigned to the same centroid by that feature alone as by all features.
    Features must be finite. Runs in a single scan.
    """
    assigned_df = assign_nearest(df.select(*map(quoted, features)), features, centroids)
    assigned_df = assigned_df.withColumnRenamed("cluster_id", "_overall")
    total_variance = " + ".join(f"var_pop({quoted(name)})" for name in features)
    metric_exprs = []
    for axis, name in enumerate(features):
        axis_centroids = centroids.moved_to(centroids.points[:, [axis]])
        assigned_df = assign_nearest(
            assigned_df, [name], axis_centroids
        ).withColumnRenamed("cluster_id", f"_alone{axis}")
        value = f"double({quoted(name)})"
        metric_exprs.append(f"""struct({literal(name)} AS feature_name,
                       count(*) AS n,
                       min({value}) AS min_value,
                       max({value}) AS max_value,
                       avg({value}) AS mean_value,
                       var_pop({value}) AS variance_value,
                       try_divide(var_pop({value}), {total_variance}) AS variance_share,
                       count_if(_alone{axis} = _overall) AS n_same_label)""")
    return assigned_df.selectExpr(
        f"array({', '.join(metric_exprs)}) AS features"
    ).selectExpr("inline(features)")
