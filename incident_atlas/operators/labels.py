"""Join incidents to separately stored cluster labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_records(
    incidents: DataFrame, labels: DataFrame, join_key: str = "incident_id"
) -> DataFrame:
    """Left join incidents to their stored labels. ``cluster_id`` is null for unlabelled incidents."""
    return incidents.join(_deduplicate_labels(labels, join_key), join_key, "left")


def get_cluster_members(
    incidents: DataFrame, labels: DataFrame, join_key: str = "incident_id"
) -> DataFrame:
    """Return only the incidents that have a stored label, with ``cluster_id`` added."""
    return incidents.join(_deduplicate_labels(labels, join_key), join_key)


def _deduplicate_labels(labels: DataFrame, join_key: str) -> DataFrame:
    """Return the lowest non-null ``cluster_id`` per join key.

    Duplicates are combined map-side before the shuffle, and the join reuses that shuffle's partitioning.
    Labels scale with the incidents but compress so well that Spark would broadcast millions without the merge hint.
    """
    deduped_df = (
        labels.filter("cluster_id IS NOT NULL")
        .groupBy(join_key)
        .agg(F.expr("min(cluster_id) AS cluster_id"))
    )
    return deduped_df.hint("merge")
