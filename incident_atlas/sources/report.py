"""Append-only run report, stored as JSON Lines with one partition per run."""

from collections.abc import Iterable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.operators.features import ATTRIBUTES
from incident_atlas.operators.parsing import LINE_COUNTS
from incident_atlas.sources.folders import Folder, VersionedFolder

# Sentinel cluster_id for run-level metrics.
RUN_LEVEL_CLUSTER_ID = 0


def append_run(
    spark: SparkSession,
    path: str,
    counts: Mapping[str, int],
    profiles: Iterable[Mapping],
    idempotency_token: str | None = None,
) -> None:
    """Append a run's line counts and cluster profiles, creating the report if it does not exist.

    A run with an ``idempotency_token`` is appended only once, even across restarts.
    """
    runs = VersionedFolder(Folder(spark, path), "run_no")
    marker = f"_token-{idempotency_token}"
    if idempotency_token and any(
        (runs[run_no] / marker).exists() for run_no in reversed(runs.numbers())
    ):
        return
    metrics = [(RUN_LEVEL_CLUSTER_ID, name, counts[name]) for name in LINE_COUNTS]
    metrics += [
        (profile["cluster_id"], name, profile[name])
        for profile in profiles
        for name in ATTRIBUTES
    ]
    records = [
        {"cluster_id": cluster_id, "metric": name, "metric_value": str(value)}
        for cluster_id, name, value in metrics
    ]
    while True:
        # Retry with the next run number if a concurrent job commits this one first.
        with suppress(FileExistsError):
            with runs.next().publishing() as staging_dir:
                staging_dir.write_records(records)
                if idempotency_token:
                    (staging_dir / marker).create()
            return


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report, with one row per ``run_no``, ``cluster_id`` and ``metric``."""
    report_df = spark.read.schema(
        "cluster_id BIGINT, metric STRING, metric_value STRING, run_no INT"
    ).json(path)
    return report_df.select("run_no", "cluster_id", "metric", "metric_value")
