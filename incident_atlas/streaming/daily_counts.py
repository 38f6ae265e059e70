"""Running counts per calendar day. State size grows with the number of days, not with input volume."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import FEATURES, featurize
from incident_atlas.operators.parsing import LINE_COUNTS, classify_lines, line_counts
from incident_atlas.sources.upserts import UpsertTable
from incident_atlas.streaming.job import StreamJob


class RunningCounts(StreamJob):
    """A streaming aggregation that upserts only the rows changed by each micro-batch.

    Counts never decrease, so the row with the highest count for a key is the latest.
    """

    # Map-side aggregation sends only one row per task and day to the state store.
    partition_share = 1 / 32
    table: UpsertTable

    def read(self) -> DataFrame:
        """Return the latest counts for each day."""
        return self.table.read()

    @abstractmethod
    def _counts(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._counts(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.table.versions[version].exists():
            # A replayed batch must still be evaluated to advance the state.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updates_df, version)
        if version % self.compact_every == 0:
            self.table.compact()


class DailyLineCounts(RunningCounts):
    """Counts total, filtered, malformed and valid lines by received date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "received_on DATE, " + ", ".join(
            f"{name} BIGINT" for name in LINE_COUNTS
        )
        self.table = UpsertTable(
            self.folder / "counts", schema, ["received_on"], ["n_read"]
        )

    def _counts(self, stream_df: DataFrame) -> DataFrame:
        return (
            classify_lines(stream_df)
            .groupBy(F.expr("date(received_at) AS received_on"))
            .agg(*line_counts())
        )


class DailyClusterCounts(RunningCounts):
    """Counts incidents by cluster and occurrence date, and how many arrived more than ``late_days`` days later."""

    def __init__(
        self, spark: SparkSession, folder: str, centroids: Centroids, late_days: int = 7
    ) -> None:
        super().__init__(spark, folder)
        self.centroids = centroids
        self.late_days = late_days
        schema = "occurred_on DATE, cluster_id BIGINT, n BIGINT, n_late BIGINT"
        self.table = UpsertTable(
            self.folder / "counts", schema, ["occurred_on", "cluster_id"], ["n"]
        )

    def _counts(self, stream_df: DataFrame) -> DataFrame:
        late_count_expr = f"count_if(datediff(date(received_at), occurred_on) > {self.late_days}) AS n_late"
        labelled_df = assign_nearest(
            featurize(stream_df.filter("occurred_on IS NOT NULL")),
            FEATURES,
            self.centroids,
        )
        return labelled_df.groupBy("occurred_on", "cluster_id").agg(
            *exprs("count(*) AS n", late_count_expr)
        )
