"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Each archive is streamed by a single task, so memory usage scales with the largest record rather than the file size.
Tasks access storage through ``pyarrow.fs``, which supports mounted paths, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.batches import SLICE_BYTES, slice_batches
from incident_atlas.llm.skew import salted_join
from incident_atlas.llm.warc.records import (
    RECORD_SCHEMA,
    CorruptArchiveError,
    build_page_record,
    read_records,
)
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.scratch import ScratchTables


def write_archives(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in the new directory ``path``.

    The payload is the UTF-8 HTML, or empty if null. Among duplicate payloads of at least ``min_revisit_bytes``, the
    page with the highest ID becomes a response record and the others become revisit records that refer to it. Rows
    tied for that ID are all responses, null IDs sort lowest, and duplicate rows produce duplicate records. A null URL
    is written as ``about:blank``, and control characters in URLs are percent-encoded. Payloads are never truncated,
    other columns are ignored, and empty input produces an empty directory.

    The directory is published only once complete. Tasks write to hidden temporary files, and only the attempts that
    Spark accepted are committed, so failed or speculative attempts cannot duplicate or lose records.
    """
    spark = pages_df.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_df = (
        pages_df.selectExpr(
            "bigint(page_id)",
            "string(url)",
            "binary(coalesce(string(html), '')) AS payload",
        )
        .selectExpr("*", "unhex(sha2(payload, 256)) AS content")
        .selectExpr(
            "*", "unhex(md5(to_json(struct(page_id, url, content)))) AS record_id"
        )
    )
    with ScratchTables(spark) as scratch, Folder(
        spark, path
    ).publishing() as staging_dir:
        staging_dir.create()
        agg_exprs = exprs("count(*) AS size", "max((page_id, record_id)) AS original")
        duplicates_df = scratch.store(
            hashed_df.groupBy("content").agg(*agg_exprs).where("size > 1")
        )
        is_revisit = f"length(payload) >= {min_revisit_bytes} AND NOT page_id <=> original.page_id"
        records_df = salted_join(
            hashed_df, duplicates_df, "content", spread_by="record_id", how="left"
        ).selectExpr(
            "page_id",
            "url",
            "payload",
            "record_id",
            f"if({is_revisit}, original, NULL) AS original",
        )
        write_partition = partial(_write_attempt, folder=staging_dir.path, date=date)
        scratch.store(
            records_df.mapInArrow(write_partition, "attempt STRING, archive STRING")
        ).foreach(_commit_attempt)


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` into one ``RECORD_SCHEMA`` row per record, verifying digests.

    ``offset`` is the start of the record's gzip member in its ``archive``. A revisit has no ``payload``, but carries
    the original's size and digest. Corruption raises an error if ``strict`` is set, and is otherwise reported in the
    ``error`` column. Reading then continues after a bad record, but a broken gzip stream skips the rest of the file.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    return files_df.mapInArrow(
        partial(_read_archives, schema=to_arrow_schema(schema), strict=strict), schema
    )


def _write_attempt(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write an uncommitted file. A killed attempt just sees end of input, so it cannot tell if the file is complete."""
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    attempt_uri = f"{folder}/_attempt-{uuid.uuid4().hex}"
    fs, path = _resolve_file_system(attempt_uri)
    with fs.open_output_stream(path, compression=None) as stream:
        for batch in chain([first_batch], slices):
            stream.write(
                b"".join(
                    build_page_record(date=date, **page) for page in batch.to_pylist()
                )
            )
    archive_uri = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    yield pa.record_batch({"attempt": [attempt_uri], "archive": [archive_uri]})


def _commit_attempt(file: Row) -> None:
    (fs, attempt_path), (_, archive_path) = map(_resolve_file_system, file)
    if fs.get_file_info(archive_path).type == FileType.NotFound:
        fs.move(attempt_path, archive_path)


def _read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_uri in chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        fs, path = _resolve_file_system(archive_uri)
        with fs.open_input_stream(path, compression=None) as stream:
            for record in read_records(stream):
                if strict and "error" in record:
                    raise CorruptArchiveError(
                        f"{archive_uri} at byte {record['offset']}: {record['error']}"
                    )
                rows.append(record | {"archive": archive_uri})
                buffered_bytes += len(record.get("payload") or b"") + len(archive_uri)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow. Hadoop paths are unescaped and use their own S3 schemes."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))
