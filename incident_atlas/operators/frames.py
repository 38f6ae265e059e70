"""Helpers for caching, checkpointing, and moving small datasets between the driver and Spark."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from incident_atlas.session import remove_scratch_folder, setting, get_shared_folder

# Cached and checkpointed data is reused many times, so it benefits from smaller partitions than the AQE default.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "128k",
)
_ADAPTIVE_CACHE_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
    "true",
)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    with setting(frame.sparkSession, *_ADAPTIVE_CACHE_CONF), setting(
        frame.sparkSession, *_MIN_PARTITION_SIZE_CONF
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    with setting(frame.sparkSession, *_MIN_PARTITION_SIZE_CONF):
        return frame.checkpoint()


def release(*frames: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames from ``checkpoint_dataframe``. They must not be read afterwards."""
    for frame in frames:
        remove_scratch_folder(
            frame.sparkSession, frame._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )


@contextmanager
def pinned(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint and cache a DataFrame for iterative use, so executor loss never triggers a rescan of the source.

    The cache and checkpoint are removed on exit, so derived results must be materialized inside the block.
    """
    checkpointed_df = checkpoint_dataframe(frame)
    try:
        with cached(checkpointed_df):
            yield checkpointed_df
    finally:
        release(checkpointed_df)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate if there are more than ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per cluster. Keys not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
