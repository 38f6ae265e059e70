"""Streaming k-means that updates the model once per calendar period without reprocessing earlier incidents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Points, one_pass
from incident_atlas.functions.sql import literal
from incident_atlas.operators.features import (
    CENTROID_COLUMNS,
    FEATURES,
    SUM_COLUMNS,
    filter_complete,
    featurize,
)
from incident_atlas.operators.frames import cached, create_small_dataframe
from incident_atlas.sources.folders import VersionedFolder
from incident_atlas.streaming.job import StreamJob

_PREVIOUS_CENTROID_COLUMNS = ("before_time", "before_category", "before_area")
_SCHEMA = "cluster_id BIGINT, n BIGINT, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE"


@dataclass(frozen=True, eq=False)
class _Model:
    """Cumulative cluster sizes and feature sums, with the centroids from ``before`` the latest ``delivery``."""

    before: Centroids
    sizes: np.ndarray
    sums: np.ndarray
    delivery: str = ""
    batch_id: int = -1

    @classmethod
    def untrained(cls, start: Centroids) -> "_Model":
        return cls(
            start, np.zeros(len(start), dtype=np.int64), np.zeros_like(start.points)
        )

    @classmethod
    def from_rows(cls, rows: list[dict]) -> "_Model":
        sizes = np.array([row["n"] for row in rows])
        sums = np.array([[row[name] for name in SUM_COLUMNS] for row in rows])
        return cls(
            Centroids.from_rows(rows, _PREVIOUS_CENTROID_COLUMNS),
            sizes,
            sums,
            rows[0]["delivery"],
            rows[0]["batch_id"],
        )

    @property
    def centroids(self) -> Centroids:
        return self.before.moved_to_means(self.sizes, self.sums)

    def after(self, points: Points, delivery: str, batch_id: int) -> "_Model":
        """Return the updated model, assigning points to the current centroids for a new delivery and to ``before`` otherwise."""
        assignment_centroids = (
            self.centroids if delivery > self.delivery else self.before
        )
        iteration = one_pass(points, assignment_centroids)
        return _Model(
            assignment_centroids,
            self.sizes + iteration.sizes,
            self.sums + iteration.sums,
            max(delivery, self.delivery),
            batch_id,
        )

    def rows(self) -> list[dict]:
        progress = {"delivery": self.delivery, "batch_id": self.batch_id}
        clusters = zip(
            self.centroids.rows(CENTROID_COLUMNS),
            self.before.rows(_PREVIOUS_CENTROID_COLUMNS),
            self.sizes.tolist(),
            self.sums.tolist(),
        )
        return [
            current | previous | {"n": n} | dict(zip(SUM_COLUMNS, sums)) | progress
            for current, previous, n, sums in clusters
        ]


class StreamingKMeans(StreamJob):
    """Maintains each centroid as the running mean of its assigned incidents. Initial centroids have zero weight.

    A delivery is one calendar ``period`` of ``received_at``. A batch may contain several deliveries, and a delivery may
    span batches, without changing the result. Late incidents from an earlier period count towards the current delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Centroids,
        period: str = "quarter",
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        self.versions = VersionedFolder(self.folder / "model")
        self._untrained = _Model.untrained(start)

    def read(self) -> DataFrame:
        """Return the model as of the latest delivery."""
        return create_small_dataframe(
            self.spark, self._stored(self.versions.latest()).rows(), _SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        delivery_expr = (
            f"string(trunc(date(received_at), {literal(self.period)})) AS delivery"
        )
        return (
            featurize(filter_complete(stream_df))
            .selectExpr(delivery_expr, *FEATURES)
            .writeStream.foreachBatch(self._learn)
        )

    def _learn(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rewind past any versions written by a failed attempt at this batch; the replay reproduces them.
        version = self.versions.latest()
        while (model := self._stored(version)).batch_id >= batch_id:
            version -= 1

        with cached(batch_df):
            for (delivery,) in sorted(batch_df.select("delivery").distinct().collect()):
                points = Points(
                    batch_df.filter(f"delivery = {literal(delivery)}"), FEATURES
                )
                version, model = version + 1, model.after(points, delivery, batch_id)
                if not self.versions[version].exists():
                    self.versions[version].publish_records(model.rows())

    def _stored(self, version: int) -> _Model:
        return (
            _Model.from_rows(self.versions[version].read_records())
            if version
            else self._untrained
        )
