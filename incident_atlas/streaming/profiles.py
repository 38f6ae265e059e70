"""Streaming job that maintains each cluster's size, mean and attribute modes as raw lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.operators.features import (
    ATTRIBUTES,
    CENTROID_COLUMNS,
    FEATURES,
    featurize,
)
from incident_atlas.operators.parsing import parse_incidents
from incident_atlas.operators.profiles import compute_modes, value_counts
from incident_atlas.sources.folders import VersionedFolder
from incident_atlas.streaming.job import StreamJob

# "everything" is a constant attribute, so its single group gives the count and mean of the whole cluster.
_COUNTED_ATTRIBUTES = ("everything", *ATTRIBUTES)
_SCHEMA = """cluster_id BIGINT, n BIGINT, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE,
             time_of_day STRING, category STRING, area INT"""


class ClusterProfiles(StreamJob):
    """Publishes exact cluster profiles after each micro-batch, at a cost that depends only on that batch.

    The state store holds one count per cluster and value, partitioned by value. Counts never decrease, so the mode
    is either the last published mode or a value updated in this batch; the other counts are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, centroids: Centroids) -> None:
        super().__init__(spark, folder)
        self.centroids = centroids
        self.versions = VersionedFolder(self.folder / "profiles")

    def read(self) -> DataFrame:
        """Return the latest profiles, one row per non-empty cluster."""
        return self.versions.latest_records(_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labelled_df = assign_nearest(
            featurize(parse_incidents(stream_df)), FEATURES, self.centroids
        )
        mean_exprs = [
            f"avg({feature}) AS {column}"
            for feature, column in zip(FEATURES, CENTROID_COLUMNS)
        ]
        counts_df = value_counts(
            labelled_df.selectExpr("*", "0 AS everything"),
            attributes=_COUNTED_ATTRIBUTES,
            extra=mean_exprs,
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        mean_exprs = [
            f"max({column}) FILTER (WHERE attribute_name = 'everything') AS {column}"
            for column in CENTROID_COLUMNS
        ]
        updates = (
            compute_modes(batch_df, attributes=_COUNTED_ATTRIBUTES, extra=mean_exprs)
            .drop("everything", "n_everything")
            .collect()
        )
        if self.versions[batch_id + 1].exists():
            return
        profiles = (
            {p["cluster_id"]: p for p in self.versions[batch_id].read_records()}
            if batch_id
            else {}
        )
        for update in updates:
            profiles[update.cluster_id] = _merge_profile(
                profiles.get(update.cluster_id), update.asDict()
            )
        self.versions[batch_id + 1].publish_records(profiles.values())


def _merge_profile(published: dict | None, update: dict) -> dict:
    for attribute in ATTRIBUTES if published else ():
        mode_profile = min(
            published,
            update,
            key=lambda profile: (-profile[f"n_{attribute}"], profile[attribute]),
        )
        update |= {key: mode_profile[key] for key in (attribute, f"n_{attribute}")}
    return update
