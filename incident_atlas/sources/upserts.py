"""A merge-on-read Parquet table in which each upsert writes only the changed rows as a new version."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.sources.folders import Folder, VersionedFolder, read_parquet


@dataclass(frozen=True)
class UpsertTable:
    """A table with a fixed ``schema``, deduplicated by ``key`` on read to keep the row with the highest ``order``."""

    root: Folder
    schema: str
    key: Sequence[str]
    order: Sequence[str]

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.root)

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key. Map-side aggregation prevents skew from hot keys."""
        latest_row = F.max_by(F.struct(*df.columns), F.struct(*self.order))
        return df.groupBy(*self.key).agg(latest_row.alias("winner")).select("winner.*")

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Publish ``updates_df`` as a new version, numbered from 1. A failed write leaves the table unchanged."""
        with self.versions[version].publishing() as staging_dir:
            updates_df.write.parquet(staging_dir.path)

    def added_in(self, version: int) -> DataFrame:
        """Read the rows written in the given version."""
        return self._read([self.versions[version]])

    def entries(self, version: int | None = None) -> DataFrame:
        """Read the stored rows up to ``version`` (default: latest), including superseded rows."""
        target_version = self.versions.latest() if version is None else version
        compacted_version = max(
            (number for number in self._folds.numbers() if number <= target_version),
            default=0,
        )
        delta_dirs = [
            self.versions[number]
            for number in self.versions.numbers()
            if compacted_version < number <= target_version
        ]
        return self._read(
            [self._folds[compacted_version], *delta_dirs]
            if compacted_version
            else delta_dirs
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self.newest(self.entries(version))

    def compact(self) -> None:
        """Compact all existing versions into a single snapshot that later reads use instead."""
        latest_version = self.versions.latest()
        if latest_version > self._folds.latest():
            with self._folds[latest_version].publishing() as staging_dir:
                self.read(latest_version).write.parquet(staging_dir.path)

    @property
    def _folds(self) -> VersionedFolder:
        return VersionedFolder(self.root, "through")

    def _read(self, folders: list[Folder]) -> DataFrame:
        return read_parquet(self.root.spark, self.schema, folders)
