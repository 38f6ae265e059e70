"""A versioned, merge-on-read table of labelled incidents, updated from a change feed of corrections.

The archive is written once. Each batch adds a new version with only its latest change per incident, relabelled,
and reads merge those changes with the archive. Deletes are stored as tombstones, so a late-arriving older change
cannot restore a deleted incident. Batches can therefore be replayed or applied out of order.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import (
    ATTRIBUTES,
    FEATURES,
    POSITION_COLUMNS,
    featurize,
)
from incident_atlas.operators.joins import with_join_hint
from incident_atlas.sources.folders import Folder, read_parquet
from incident_atlas.sources.models import load_model, save_model
from incident_atlas.sources.tables import INCIDENT_VALUES_SCHEMA
from incident_atlas.sources.upserts import UpsertTable

_VALUE_COLUMNS = ("incident_id", *ATTRIBUTES, "occurred_on", *POSITION_COLUMNS)
# The latest change takes precedence. These columns are null in archive rows, which therefore sort first.
_ORDER_COLUMNS = ("changed_at", "last_change_id")
_SCHEMA = f"""incident_id BIGINT, {INCIDENT_VALUES_SCHEMA}, changed_at TIMESTAMP_NTZ, last_change_id BIGINT,
              is_deleted BOOLEAN, f_time DOUBLE, f_category DOUBLE, f_area DOUBLE, cluster_id BIGINT"""
_ID_RANGES = 32
_ID_BYTES = 24


@dataclass(frozen=True)
class LabelledTable:
    """A labelled incident table stored at ``path``. Version 0 is the archive; each merge creates a new version."""

    spark: SparkSession
    path: str

    @classmethod
    def create(
        cls, incidents: DataFrame, centroids: Centroids, path: str
    ) -> "LabelledTable":
        """Label and store the archive in a new folder, together with the model that later merges will use."""
        table = cls(incidents.sparkSession, path)
        archive_df = incidents.selectExpr(
            *_VALUE_COLUMNS,
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            "CAST(NULL AS BIGINT) AS last_change_id",
            "false AS is_deleted",
        )
        with table._root.publishing() as staging:
            _assign_clusters(
                archive_df.sortWithinPartitions("incident_id"), centroids
            ).write.parquet((staging / "archive").path)
            save_model(table.spark, centroids, (staging / "model").path)
        return table

    @cached_property
    def centroids(self) -> Centroids:
        """The model used to label the archive and all changes."""
        return load_model(self.spark, (self._root / "model").path)

    @property
    def version(self) -> int:
        """The current table version, equal to the number of merges applied."""
        return self._changes.versions.latest()

    def merge(self, changes: DataFrame) -> int:
        """Apply a batch of inserts, updates and deletes, and return the new version."""
        version = self.version + 1
        batch_df = changes.selectExpr(
            *_VALUE_COLUMNS,
            "changed_at",
            "change_id AS last_change_id",
            "change_kind = 'delete' AS is_deleted",
        )
        self._changes.upsert(
            _assign_clusters(self._changes.newest(batch_df), self.centroids), version
        )
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted incidents as of ``version``, which defaults to the latest."""
        change_log = self._changes.entries(version)
        changed_ids = with_join_hint(
            change_log.select("incident_id"), change_log.count() * _ID_BYTES
        )
        unchanged_df = self._archive().join(changed_ids, "incident_id", "anti")
        return unchanged_df.unionByName(
            self._changes.newest(change_log).filter("NOT is_deleted")
        ).drop("is_deleted")

    def revisions(self, version: int) -> DataFrame:
        """Return the row-level changes in ``version``, with ``sign`` -1 for removed rows and +1 for added rows."""
        batch_df = self._changes.added_in(version)
        existing_df = self._archive().unionByName(self._changes.entries(version - 1))
        latest_sql = f"max_by(struct({', '.join(batch_df.columns)}), struct({', '.join(_ORDER_COLUMNS)}))"
        return (
            _lookup_existing_rows(existing_df, batch_df)
            .selectExpr("*", "true AS is_old")
            .unionByName(batch_df.selectExpr("*", "false AS is_old"))
            .groupBy("incident_id")
            .agg(
                *exprs(
                    f"{latest_sql} FILTER (WHERE is_old) AS before",
                    f"{latest_sql} AS after",
                )
            )
            .filter("NOT before.last_change_id <=> after.last_change_id")
            .selectExpr("stack(2, -1, before, 1, after) AS (sign, entry)")
            .filter("NOT entry.is_deleted")
            .select("sign", "entry.*")
            .drop("is_deleted")
        )

    def compact(self) -> None:
        """Compact the existing change batches into one to keep reads fast after many small merges."""
        self._changes.compact()

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _changes(self) -> UpsertTable:
        return UpsertTable(
            self._root / "changes", _SCHEMA, ["incident_id"], _ORDER_COLUMNS
        )

    def _archive(self) -> DataFrame:
        return read_parquet(self.spark, _SCHEMA, [self._root / "archive"])


def _lookup_existing_rows(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the existing rows whose ``incident_id`` appears in the batch.

    A few range predicates covering the batch's ids are pushed down to Parquet to skip archive data outside them.
    """
    ids = batch_df.select("incident_id")
    min_id, max_id, n_ids = ids.selectExpr(
        "min(incident_id)", "max(incident_id)", "count(*)"
    ).first()
    if not n_ids:
        return existing_df.filter("false")
    id_bucket = F.expr(f"incident_id DIV {(max_id - min_id) // _ID_RANGES + 1}L")
    id_ranges = (
        ids.groupBy(id_bucket).agg(F.min("incident_id"), F.max("incident_id")).collect()
    )
    range_filter = " OR ".join(
        f"incident_id BETWEEN {lower}L AND {upper}L" for _, lower, upper in id_ranges
    )
    return existing_df.filter(range_filter).join(
        with_join_hint(ids, n_ids * _ID_BYTES), "incident_id", "semi"
    )


def _assign_clusters(df: DataFrame, centroids: Centroids) -> DataFrame:
    return assign_nearest(featurize(df), FEATURES, centroids).drop("distance")
