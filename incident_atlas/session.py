"""Spark session helpers for shared storage paths and temporary configuration overrides."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch data, which all executors must be able to access.

    On a cluster, set it with ``spark.checkpoint.dir``. It may be left unset only in local mode, which
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="incident-atlas-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, path: str | None, output_name: str
) -> str:
    """Log and return the output location: ``path`` if given, otherwise a new path in the shared directory."""
    path = path or new_scratch_path(spark, output_name)
    log.info("saving %s to %s", output_name, path)
    return path


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a checkpoint or scratch table that this process wrote to a unique path in the shared directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value and restore it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
