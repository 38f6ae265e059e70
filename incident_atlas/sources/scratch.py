"""Intermediate tables on shared storage that truncate lineage, survive executor loss and give the planner size statistics."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.session import remove_scratch_folder, new_scratch_path, setting

# Upstream shuffle files are not reused once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back. The files are retained, so lazy results can depend on them."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "table"))


class ScratchTables:
    """Context manager for a job's temporary tables. Tables not already released are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._paths)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Eagerly write a DataFrame to a new scratch directory and read it back."""
        path = new_scratch_path(self._spark, "scratch")
        materialized_df = _write_and_read(df, path, partition_by)
        self._paths[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the directories of tables returned by ``store``."""
        for table in tables:
            remove_scratch_folder(self._spark, self._paths.pop(table))


def _write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with setting(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
