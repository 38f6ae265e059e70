"""Streaming job that cleans, encodes and labels raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.operators.features import ATTRIBUTES, FEATURES, featurize
from incident_atlas.operators.parsing import classify_lines, kept, filter_rejected
from incident_atlas.sources.folders import read_parquet
from incident_atlas.streaming.job import StreamJob

_SCHEMA = """row_id BIGINT, time_of_day STRING, category STRING, area INT, cluster_id BIGINT,
             reason STRING, line STRING, line_status STRING"""


class LineLabeller(StreamJob):
    """Appends each line exactly once to a table partitioned by ``line_status``.

    Labelled and quarantined lines are committed together by Spark's file sink, with no state and no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, centroids: Centroids) -> None:
        super().__init__(spark, folder)
        self.centroids = centroids
        self._table = self.folder / "lines"

    def read(self) -> DataFrame:
        """Return the parsed valid lines with the ``cluster_id`` of their nearest centroid."""
        return kept(self._lines()).select("row_id", *ATTRIBUTES, "cluster_id")

    def quarantine(self) -> DataFrame:
        """Return the filtered and malformed lines with their rejection reason and raw text."""
        return filter_rejected(self._lines()).select(
            "row_id", "line_status", "reason", "line"
        )

    def _lines(self) -> DataFrame:
        return read_parquet(
            self.spark, _SCHEMA, [self._table] if self._table.exists() else []
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = assign_nearest(
            featurize(classify_lines(stream_df)), FEATURES, self.centroids
        ).selectExpr(
            "row_id",
            *ATTRIBUTES,
            "cluster_id",
            "reason",
            "nvl2(reason, line, NULL) AS line",
            "line_status"
        )
        return (
            lines_df.writeStream.format("parquet")
            .partitionBy("line_status")
            .option("path", self._table.path)
        )
