"""Incrementally maintain exact cluster sizes and means as corrections insert, update and delete incidents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import UNASSIGNED, Centroids
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import (
    ATTRIBUTES,
    CENTROID_COLUMNS,
    FEATURES,
    SUM_COLUMNS,
    featurize,
)
from incident_atlas.sources.folders import VersionedFolder, read_parquet
from incident_atlas.sources.models import load_model, save_model
from incident_atlas.streaming.job import StreamJob

# Bucket this many consecutive IDs under one state key to amortize the per-key overhead.
IDS_PER_KEY = 512

# Per-incident state, stored as integers. The three columns after incident_id determine which entry is the latest.
_ENTRY_COLUMNS = [
    "incident_id",
    "is_change",
    "changed_micros",
    "change_id",
    "cluster_id",
    *FEATURES,
]
_ENTRY_SCHEMA = ", ".join(f"{name} BIGINT" for name in _ENTRY_COLUMNS)
_TOTAL_COLUMNS = ("n", *SUM_COLUMNS)
_SCHEMA = "cluster_id BIGINT, n BIGINT, c_time DOUBLE, c_category DOUBLE, c_area DOUBLE"


class CorrectedCentroids(StreamJob):
    """Keeps each incident's latest entry in the state store and applies each batch's deltas to the cluster totals.

    The archive is read once, to seed the state in the first batch, so later batches process only their changes.
    Features are summed as integers, so repeated inserts and deletes accumulate no floating-point error.
    """

    # The state is as large as the archive, so keep it on disk in RocksDB and checkpoint only the changelog.
    stream_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.origin = self.folder / "origin"
        self.versions = VersionedFolder(self.folder / "centroids")

    @property
    def centroids(self) -> Centroids:
        """The model used to label the archive and all changes."""
        return load_model(self.spark, (self.origin / "model").path)

    def initialize(self, incidents_df: DataFrame, centroids: Centroids) -> None:
        """Write the labelled archive and its totals if they do not exist. Must be called before the first start."""
        if not self.origin.exists():
            with self.origin.publishing() as staging_dir:
                archive_df = incidents_df.selectExpr(
                    "*", "0 AS is_change", "0 AS changed_micros", "0 AS change_id"
                )
                _build_entries(archive_df, centroids).write.parquet(
                    (staging_dir / "archive").path
                )
                save_model(self.spark, centroids, (staging_dir / "model").path)
        if not self.versions[0].exists():
            archive_df = read_parquet(
                self.spark, _ENTRY_SCHEMA, [self.origin / "archive"]
            ).selectExpr("*", "1 AS sign")
            zero_totals = [dict.fromkeys(_TOTAL_COLUMNS, 0)] * len(self.centroids)
            self.versions[0].publish_records(self._adjusted(zero_totals, archive_df))

    def read(self) -> DataFrame:
        """Return each cluster's size and mean. Empty clusters fall back to their initial centroid."""
        return self.versions.latest_records(_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        changes_df = stream_df.selectExpr(
            "incident_id",
            "1 AS is_change",
            "CAST(changed_at - TIMESTAMP_NTZ '0001-01-01' AS DECIMAL(19, 6)) * 1000000 AS changed_micros",
            "change_id",
            *(
                f"if(change_kind = 'delete', NULL, {name}) AS {name}"
                for name in ATTRIBUTES
            ),
        )
        archive_df = self.spark.readStream.schema(_ENTRY_SCHEMA).parquet(
            (self.origin / "archive").path
        )
        deltas_df = (
            _build_entries(changes_df, self.centroids)
            .mapInPandas(_deduplicate_partition, _ENTRY_SCHEMA)
            .union(archive_df)
            .selectExpr("*", f"incident_id DIV {IDS_PER_KEY} AS key")
            .groupBy("key")
            .applyInPandasWithState(
                _upsert_state,
                f"{_ENTRY_SCHEMA}, sign BIGINT",
                "entries BINARY",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return deltas_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Publish the updated totals idempotently. A replayed batch must still be evaluated to advance the state."""
        clusters = self._adjusted(self.versions[batch_id].read_records(), deltas_df)
        if not self.versions[batch_id + 1].exists():
            self.versions[batch_id + 1].publish_records(clusters)

    def _adjusted(
        self, previous_totals: list[dict], deltas_df: DataFrame
    ) -> list[dict]:
        sum_exprs = (
            f"sum(CAST(sign * {feature} AS DECIMAL(18))) AS {name}"
            for feature, name in zip(FEATURES, SUM_COLUMNS)
        )
        cluster_deltas_df = (
            deltas_df.where(f"cluster_id != {UNASSIGNED}")
            .groupBy("cluster_id")
            .agg(*exprs("sum(sign) AS n", *sum_exprs))
        )
        deltas_by_cluster = {
            row.cluster_id: row.asDict() for row in cluster_deltas_df.collect()
        }
        clusters = self.centroids.rows(CENTROID_COLUMNS)
        for cluster, previous in zip(clusters, previous_totals, strict=True):
            delta = deltas_by_cluster.get(cluster["cluster_id"], {})
            cluster |= {
                name: previous[name] + int(delta.get(name, 0))
                for name in _TOTAL_COLUMNS
            }
            if cluster["n"]:
                cluster |= {
                    centroid_column: cluster[sum_column] / cluster["n"]
                    for centroid_column, sum_column in zip(
                        CENTROID_COLUMNS, SUM_COLUMNS
                    )
                }
        return clusters


def _build_entries(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Convert incidents to state entries. Deleted incidents and those missing a feature are left unassigned."""
    labelled_df = assign_nearest(featurize(df), FEATURES, centroids)
    return labelled_df.selectExpr(
        *(f"coalesce(bigint({name}), 0) AS {name}" for name in _ENTRY_COLUMNS)
    )


def _deduplicate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop superseded entries within each Arrow batch before the shuffle to limit skew from hot incident IDs."""
    for changes_pdf in batches:
        yield pd.DataFrame(
            _get_latest_entries(changes_pdf.to_numpy()), columns=_ENTRY_COLUMNS
        )


def _upsert_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert entries into the state and emit each changed incident's previous entry (sign -1) and current entry (+1)."""
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, len(_ENTRY_COLUMNS))
    changed_ids = np.empty(0, np.int64)
    for pdf in arrivals:
        entries = pdf.to_numpy()[:, : len(_ENTRY_COLUMNS)]
        is_change = entries[:, 1] == 1
        previous = np.vstack([previous, entries[~is_change]])
        current = _get_latest_entries(np.vstack([current, entries]))
        changed_ids = np.union1d(changed_ids, entries[is_change, 0])
    state.update((current.tobytes(),))
    deltas = np.column_stack(
        [
            np.vstack([previous, current]),
            np.repeat([-1, 1], [len(previous), len(current)]),
        ]
    )
    yield pd.DataFrame(
        deltas[np.isin(deltas[:, 0], changed_ids)], columns=[*_ENTRY_COLUMNS, "sign"]
    )


def _get_latest_entries(entries: np.ndarray) -> np.ndarray:
    latest_first = entries[np.lexsort(entries[:, 3:0:-1].T)[::-1]]
    return latest_first[np.unique(latest_first[:, 0], return_index=True)[1]]
