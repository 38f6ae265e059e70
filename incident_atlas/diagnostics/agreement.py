"""Compare two labellings of the same rows using their contingency table."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Points
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.frames import create_small_dataframe


def label_agreement(df: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """Return one row with the predicted clusters' purity, adjusted Rand index and normalized mutual information.

    A metric is null if its denominator is 0. Both columns may have any cardinality.
    """
    grouping_names = {0: "joint", 1: "model", 2: "truth"}
    counts_df = df.groupingSets(
        [[prediction_col, label_col], [prediction_col], [label_col]],
        prediction_col,
        label_col,
    ).agg(*exprs("grouping_id() AS table_no", "count(*) AS n"))
    totals_df = (
        counts_df.groupBy("table_no", prediction_col)
        .agg(
            *exprs(
                "count(*) AS cells",
                "sum(n) AS n",
                "max(n) AS largest",
                "sum(CAST(n AS DECIMAL(18)) * CAST(n - 1 AS DECIMAL(18))) AS pairs",
                "sum(n * ln(n)) AS log_mass",
            )
        )
        .groupBy("table_no")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("cells", "n", "largest", "pairs", "log_mass")
                )
            )
        )
    )
    totals = {grouping_names[row.table_no]: row for row in totals_df.collect()}
    metrics = _compute_agreement_metrics(**totals) if totals else {"n": 0}
    schema = "n BIGINT, purity DOUBLE, adjusted_rand DOUBLE, normalized_mi DOUBLE"
    return create_small_dataframe(df.sparkSession, [metrics], schema)


def _compute_agreement_metrics(joint: Row, model: Row, truth: Row) -> dict:
    """Compute the metrics. Products of pair counts can overflow fixed-width types, so they use Python integers."""
    n = joint.n
    total_pairs = n * (n - 1)
    joint_pairs = int(joint.pairs)
    model_pairs = int(model.pairs)
    truth_pairs = int(truth.pairs)
    denominator = (
        model_pairs + truth_pairs
    ) * total_pairs - 2 * model_pairs * truth_pairs

    def entropy(totals: Row) -> float:
        return math.log(n) - totals.log_mass / n if totals.cells > 1 else 0.0

    entropy_sum = entropy(model) + entropy(truth)
    return {
        "n": n,
        "purity": joint.largest / n,
        "adjusted_rand": (
            2 * (joint_pairs * total_pairs - model_pairs * truth_pairs) / denominator
            if denominator
            else None
        ),
        "normalized_mi": (
            2 * max(entropy_sum - entropy(joint), 0.0) / entropy_sum
            if entropy_sum
            else None
        ),
    }


def count_cluster_transitions(
    points: Points, old_centroids: Centroids, new_centroids: Centroids
) -> DataFrame:
    """Count the points moving from each old cluster to each new one, with their share of each of the two."""
    assigned_df = assign_nearest(
        points.frame, points.features, old_centroids
    ).withColumnRenamed("cluster_id", "from_id")
    reassigned_df = assign_nearest(
        assigned_df, points.features, new_centroids
    ).withColumnRenamed("cluster_id", "to_id")
    transitions_df = reassigned_df.groupBy("from_id", "to_id").agg(
        F.expr(f"sum({points.weight_sql}) AS n")
    )
    return transitions_df.selectExpr(
        "*",
        "n / sum(n) OVER (PARTITION BY from_id) AS share_of_from",
        "n / sum(n) OVER (PARTITION BY to_id) AS share_of_to",
    )
