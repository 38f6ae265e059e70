"""File source reader and base class shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from incident_atlas.session import setting
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs in ``folder``.

    A job restarted with the same folder resumes from its checkpoint. Outputs are keyed by batch ID, so a
    batch replayed after a failure is not counted twice.
    """

    # Fraction of the session's shuffle partitions to use. Each partition writes one state file per batch.
    partition_share = 1.0
    # Number of batches between compactions for jobs that write deltas. Compaction keeps reads cheap.
    compact_every = 50
    # Session config overrides applied when the query starts.
    stream_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"). By default, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        num_partitions = max(
            int(
                int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) * self.partition_share
            ),
            2,
        )
        with ExitStack() as stack:
            for key, value in {
                _SHUFFLE_PARTITIONS_KEY: num_partitions,
                **self.stream_settings,
            }.items():
                stack.enter_context(setting(self.spark, key, value))
            return writer.trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest published result."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""
