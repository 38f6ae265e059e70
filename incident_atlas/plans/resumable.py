"""A checkpointed version of the clustering job that can resume after an interruption at any point.

``<out_dir>/_progress`` stores the job arguments, the input digest and aggregates, and every completed iteration. A
restart resumes from this checkpoint without reparsing the text, and publishes only the outputs that are still missing.
"""

import logging
import uuid
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import Fit, IterationResult, StopRule, one_pass
from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES, SUM_COLUMNS
from incident_atlas.operators.parsing import kept
from incident_atlas.plans import clustering_job as job
from incident_atlas.sources.delivery import Delivery
from incident_atlas.sources.folders import Folder, VersionedFolder
from incident_atlas.sources.report import append_run
from incident_atlas.sources.saved_runs import (
    CLUSTERS_FOLDER,
    RECORDS_FOLDER,
    TRACE_FOLDER,
    read_records,
    write_centroids,
    write_records,
    write_tallied_records,
    write_trace,
)

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "_progress"


def cluster_incidents_resumable(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    report_path: str,
    settings: job.JobSettings = job.JobSettings(),
    start: Centroids | None = None,
    *,
    pause_after: int | None = None,
) -> DataFrame | None:
    """Run or resume the job, with the same arguments, outputs and return value as ``cluster_incidents``.

    Set ``pause_after`` to fit a time window: the call returns None after running that many iterations. A restart
    must use the same paths, initial centroids and settings, and fails if an input file was added, removed or changed.
    """
    out = Folder(spark, out_dir)
    arguments = {
        "input": input_path,
        "report": report_path,
        "start": start and start.rows(CENTROID_COLUMNS),
        **asdict(settings),
    }
    job_token = _claim_output_folder(out, arguments)
    aggregates_df, counts = _load_or_create_aggregates(
        out / PROGRESS_FOLDER / "input", input_path, settings
    )
    start = start or job.sample_initial_centroids(aggregates_df, settings)
    passes = VersionedFolder(out / PROGRESS_FOLDER, "pass")
    fit = _restore_fit(passes, start, settings.stop)

    n_restored_passes = len(fit.passes)
    while not fit.finished:
        fit = fit.then(
            one_pass(
                job.to_points(aggregates_df), fit.centroids if fit.passes else start
            )
        )
        passes[len(fit.passes)].publish_records(
            fit.last.rows(CENTROID_COLUMNS, SUM_COLUMNS)
        )
        log.info(
            "stored pass %d: movement %.6g, cost %.6g",
            len(fit.passes),
            fit.last.shifts.sum(),
            fit.cost,
        )
        if len(fit.passes) - n_restored_passes == pause_after:
            return None

    labelled_df = fit.label(kept(aggregates_df), FEATURES)
    profiles = job.build_cluster_profiles(labelled_df, settings.profile)
    if not (out / CLUSTERS_FOLDER).exists():
        write_centroids(spark, fit.centroids, out_dir)
    if not (out / RECORDS_FOLDER).exists():
        if settings.keep_order:
            write_records(job.label_in_input_order(spark, input_path, fit), out_dir)
        else:
            write_tallied_records(labelled_df, out_dir, counts["n_kept"])
    if settings.trace and not (out / TRACE_FOLDER).exists():
        write_trace(spark, fit, out_dir)
    append_run(spark, report_path, counts, profiles, job_token)
    return job.summary(spark, fit, profiles, counts)


def with_saved_counts(summary_df: DataFrame, out_dir: str) -> DataFrame:
    """Add ``n_saved``, the number of records written for each cluster, to audit a completed run."""
    saved_counts_df = (
        read_records(summary_df.sparkSession, out_dir)
        .groupBy("cluster_id")
        .count()
        .toDF("cluster_id", "n_saved")
    )
    return summary_df.join(saved_counts_df, "cluster_id", "left").fillna({"n_saved": 0})


def _claim_output_folder(out: Folder, arguments: dict) -> str:
    """Claim the output folder for this job, or validate the existing claim, and return the job's unique token."""
    metadata_folder = out / PROGRESS_FOLDER / "job"
    if not metadata_folder.exists():
        job.require_no_outputs(out)
    input_digest = Delivery.find(out.spark, arguments["input"]).digest(out.spark)
    if not metadata_folder.exists():
        metadata_folder.publish_records(
            [{"token": uuid.uuid4().hex, "arguments": arguments, "files": input_digest}]
        )
    [metadata] = metadata_folder.read_records()
    if metadata["arguments"] != arguments:
        raise ValueError(f"{out.path} holds the progress of a job with other arguments")
    if metadata["files"] != input_digest:
        raise ValueError(
            f"the files of {arguments['input']} have changed since the job in {out.path} began"
        )
    return metadata["token"]


def _load_or_create_aggregates(
    folder: Folder, input_path: str, settings: job.JobSettings
) -> tuple[DataFrame, dict[str, int]]:
    spark = folder.spark
    if not folder.exists():
        with folder.publishing() as staging_folder:
            aggregates_df = job.read_tally(spark, input_path, settings)
            aggregates_df.write.parquet((staging_folder / "tally").path)
            staged_df = spark.read.schema(aggregates_df.schema).parquet(
                (staging_folder / "tally").path
            )
            counts = job.get_validated_counts(staged_df, input_path, settings)
            staging_folder.write_records(
                [{"schema": aggregates_df.schema.toDDL(), "counts": counts}]
            )
    [metadata] = folder.read_records()
    return (
        spark.read.schema(metadata["schema"]).parquet((folder / "tally").path),
        metadata["counts"],
    )


def _restore_fit(passes: VersionedFolder, start: Centroids, stop: StopRule) -> Fit:
    fit, previous_centroids = Fit((), stop), start
    for pass_no in passes.numbers():
        rows = passes[pass_no].read_records()
        sizes = np.array([row["n"] for row in rows])
        sums = np.array([[row[name] for name in SUM_COLUMNS] for row in rows])
        scatter = np.array([row["cost"] + row["n"] * row["shift"] for row in rows])
        fit = fit.then(
            IterationResult(
                previous_centroids,
                Centroids.from_rows(rows, CENTROID_COLUMNS),
                sizes,
                sums,
                scatter,
            )
        )
        previous_centroids = fit.centroids
    return fit
