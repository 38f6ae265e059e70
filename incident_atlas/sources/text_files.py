"""Read input text files into DataFrames with one row per line."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.operators.frames import checkpoint_dataframe, create_small_dataframe
from incident_atlas.operators.joins import lookup
from incident_atlas.sources.delivery import Delivery

# Identify each split by two integers instead of its path to keep the join key small.
_SPLIT_KEYS = ["task", "split"]
_OFFSET_BYTES = 64
# Parsing text costs far more per byte than Spark's default assumes, which would overload tasks reading large files.
_OPEN_COST = "256k"
# Size of the ID range that monotonically_increasing_id reserves for each task.
_ROW_IDS_PER_TASK = 2**33
# Blocks per input: far more than a scan can have splits, but few enough that _ROW_IDS_PER_TASK IDs each fit in a BIGINT.
_BLOCKS = 2**29


@dataclass(frozen=True)
class LineNumbering:
    """Scanned ``lines`` and the ``offsets`` that assign each split a range of ``n`` line numbers."""

    lines: DataFrame
    offsets: DataFrame
    offset_bytes: int
    total: int | None = None

    @classmethod
    def counted(cls, spark: SparkSession, delivery: Delivery) -> Self:
        """Build consecutive numbering by eagerly scanning the files, so ``n`` and ``total`` are exact line counts."""
        lines_df = _scan_lines(spark, delivery)
        splits_df = lines_df.groupBy(*_SPLIT_KEYS, "file_path", "start").agg(
            *exprs("min(serial) AS first", "count(*) AS n")
        )
        observation = Observation()
        metrics = exprs(
            f"sum({_OFFSET_BYTES} + octet_length(file_name)) AS bytes",
            "sum(n) AS total",
        )
        offsets_df = checkpoint_dataframe(
            _compute_split_offsets(splits_df, delivery).observe(observation, *metrics)
        )
        return cls(
            lines_df,
            offsets_df,
            observation.get.get("bytes") or 0,
            observation.get.get("total") or 0,
        )

    @classmethod
    def spaced(cls, spark: SparkSession, delivery: Delivery) -> Self:
        """Build numbering with gaps from file sizes alone, reserving more IDs per file than it can have lines.

        Files are divided into blocks small enough that no two splits start in the same one. Each block reserves a full
        task's ID range, and a split uses the range of its first block, so only one offset per file is needed.
        """
        scan_df = _scan_lines(spark, delivery)
        observation = Observation()
        listing_df = delivery.load(spark, "binaryFile").select(
            "_metadata.file_path", "_metadata.file_size"
        )
        sizes_df = checkpoint_dataframe(
            listing_df.observe(observation, F.expr("sum(file_size) AS bytes"))
        )
        block_size = (observation.get.get("bytes") or 0) // _BLOCKS + 1
        key_exprs = ["0 AS task", "xxhash64(file_path) AS split", "file_path"]
        lines_df = scan_df.selectExpr(
            *key_exprs,
            f"(start DIV {block_size}) * {_ROW_IDS_PER_TASK} + serial % {_ROW_IDS_PER_TASK} AS serial",
            "line",
        )
        files_df = sizes_df.selectExpr(
            *key_exprs,
            "0 AS start",
            "0 AS first",
            f"(file_size DIV {block_size} + 1) * {_ROW_IDS_PER_TASK} AS n",
        )
        return cls(
            lines_df,
            _compute_split_offsets(files_df, delivery),
            sum(_OFFSET_BYTES + len(name.encode()) for name in delivery.names),
        )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the files matched by ``Delivery.find`` as one ``line`` per row, without line numbers."""
    return Delivery.find(spark, path).load(spark, "text").selectExpr("value AS line")


def read_lines(
    spark: SparkSession,
    files: str | list[str] | Delivery | LineNumbering,
    *,
    gaps: bool = False,
) -> DataFrame:
    """Read each ``line`` with its ``file_name``, per-file ``line_no`` and global ``line_index``.

    Paths are resolved by ``Delivery.find``. Numbering is zero-based, with files ordered by name. The first scan counts
    the lines in each split, and the second adds each split's offset as it reads.
    Callers that also need the counts can run the first scan themselves and pass the resulting ``LineNumbering``.
    Lines are neither sorted nor shuffled, and large files are read in parallel. A byte order mark at the start of a
    file is stripped.

    If only relative order matters, set ``gaps`` to skip the first scan. The numbers keep the same order, but their
    values depend on how the files are split.
    """
    if not isinstance(files, LineNumbering):
        delivery = files if isinstance(files, Delivery) else Delivery.find(spark, files)
        files = (
            LineNumbering.spaced(spark, delivery)
            if gaps
            else LineNumbering.counted(spark, delivery)
        )
    return lookup(
        files.lines,
        files.offsets,
        _SPLIT_KEYS,
        table_bytes=files.offset_bytes,
        spread_by="serial",
    ).selectExpr(
        "file_name",
        "serial + coalesce(in_file, raise_error(concat(file_path, ' changed while being read'))) AS line_no",
        "serial + in_all AS line_index",
        "line",
    )


def _scan_lines(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read each ``line`` with its file, its split and a ``serial`` ID that increases within each task."""
    scan_df = delivery.load(_with_fixed_splits(spark), "text").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "spark_partition_id() AS task",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    # Union with an empty DataFrame to rebind the scan to the caller's session.
    return create_small_dataframe(spark, [], scan_df.schema).union(scan_df)


def _compute_split_offsets(splits_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Return each split's ``file_name``, ``n`` and the offsets that convert ``serial`` to ``line_no`` and ``line_index``.

    The cumulative sums run in a single task, over no more rows than the driver already holds to schedule the scan.
    """
    named_splits_df = splits_df.coalesce(1).withColumn(
        "file_name", F.expr(delivery.name_sql("file_path"))
    )
    return named_splits_df.selectExpr(
        *_SPLIT_KEYS,
        "file_name",
        "n",
        "sum(n) OVER (PARTITION BY file_name, file_path ORDER BY start) - n - first AS in_file",
        "sum(n) OVER (ORDER BY file_name, file_path, start) - n - first AS in_all",
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with pinned split settings, so scans split files identically even if the executor count changes."""
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    defaults = {
        "minPartitionNum": spark.sparkContext.defaultParallelism,
        "openCostInBytes": _OPEN_COST,
    }
    for name, default in defaults.items():
        scan_session.conf.set(
            f"spark.sql.files.{name}",
            spark.conf.get(f"spark.sql.files.{name}", None) or default,
        )
    return scan_session
