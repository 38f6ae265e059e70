"""End-to-end clustering job: read, clean, encode and cluster incident text, then save and report the results.

The text is parsed once and aggregated into a count per distinct incident. That aggregate is reused for the line
counts, the random initialization, every iteration, the saved records and the profiles.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import DEFAULT_K, Fit, Points, StopRule, fit_lloyd
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.operators.features import (
    ATTRIBUTES,
    CENTROID_COLUMNS,
    FEATURES,
    featurize,
    count_distinct_incidents,
)
from incident_atlas.operators.frames import pinned, create_small_dataframe
from incident_atlas.operators.parsing import (
    classify_lines,
    kept,
    line_counts,
    parse_incidents,
    require_well_formed,
)
from incident_atlas.operators.profiles import (
    profile_lowest,
    profile_mode,
    profile_nearest,
)
from incident_atlas.operators.sampling import sample_weighted_rows, require_sample_size
from incident_atlas.sources.folders import Folder
from incident_atlas.sources.report import append_run
from incident_atlas.sources.saved_runs import (
    CLUSTERS_FOLDER,
    RECORDS_FOLDER,
    TRACE_FOLDER,
    read_trace,
    write_centroids,
    write_records,
    write_tallied_records,
    write_trace,
)
from incident_atlas.sources.text_files import read_lines, read_text

log = logging.getLogger(__name__)

PROFILES = ("mode", "lowest", "nearest")
INITIAL_CENTROID_COLUMNS = ("s_time", "s_category", "s_area")

_SUMMARY_SCHEMA = """cluster_id BIGINT, s_time DOUBLE, s_category DOUBLE, s_area DOUBLE, n BIGINT,
              c_time DOUBLE, c_category DOUBLE, c_area DOUBLE, passes INT,
              time_of_day STRING, category STRING, area INT,
              n_read BIGINT, n_filtered BIGINT, n_malformed BIGINT, n_kept BIGINT"""


@dataclass(frozen=True)
class JobSettings:
    """Configuration for the clustering job.

    ``profile`` selects the values reported per cluster: most frequent, lowest encoded or nearest to the mean.
    ``keep_order`` saves the records in input order, for consumers that identify records only by position. ``trace``
    also saves the sizes, sums and centroids of every iteration.
    """

    k: int = DEFAULT_K
    seed: int = DEFAULT_SEED
    stop: StopRule = StopRule()
    profile: str = "mode"
    drop_malformed: bool = False
    keep_order: bool = False
    trace: bool = False

    def __post_init__(self) -> None:
        if self.k < 1 or self.profile not in PROFILES:
            raise ValueError(
                f"k must be positive and profile one of {', '.join(PROFILES)}"
            )


# Assign each line to the nearest sampled centroid in a single iteration and report the lowest encoded values.
ONE_PASS = JobSettings(stop=StopRule(max_passes=1), profile="lowest")


def cluster_incidents(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    report_path: str,
    settings: JobSettings = JobSettings(),
    start: Centroids | None = None,
) -> DataFrame:
    """Run the clustering job, initializing from ``start`` if given or from ``k`` randomly sampled lines otherwise.

    Writes ``<out_dir>/clusters`` and ``<out_dir>/records``, which must not already exist, and appends to the report.
    Returns one row per cluster with its initial centroid, size, final centroid, profile and the run's line counts.
    """
    require_no_outputs(Folder(spark, out_dir))
    with pinned(read_tally(spark, input_path, settings)) as aggregated_df:
        counts = get_validated_counts(aggregated_df, input_path, settings)
        fit = fit_lloyd(
            to_points(aggregated_df),
            start or sample_initial_centroids(aggregated_df, settings),
            settings.stop,
        )
        labelled_df = fit.label(kept(aggregated_df), FEATURES)
        profiles = build_cluster_profiles(labelled_df, settings.profile)
        write_centroids(spark, fit.centroids, out_dir)
        if settings.keep_order:
            write_records(label_in_input_order(spark, input_path, fit), out_dir)
        else:
            write_tallied_records(labelled_df, out_dir, counts["n_kept"])
    if settings.trace:
        write_trace(spark, fit, out_dir)
    append_run(spark, report_path, counts, profiles)
    return summary(spark, fit, profiles, counts)


def trace_incident_run(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    report_path: str,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Run ``cluster_incidents`` with tracing enabled and return the table read back from ``<out_dir>/trace``."""
    cluster_incidents(
        spark, input_path, out_dir, report_path, replace(settings, trace=True)
    )
    return read_trace(spark, out_dir)


def require_no_outputs(out: Folder) -> None:
    """Fail fast if any output folder already exists."""
    for name in (CLUSTERS_FOLDER, RECORDS_FOLDER, TRACE_FOLDER):
        (out / name).require_absent()


def aggregate_lines(lines: DataFrame, order_col: str | None = None) -> DataFrame:
    """Parse raw lines and count them by distinct incident and ``line_status``, with one row per rejected status."""
    return count_distinct_incidents(
        classify_lines(lines), "line_status", first=order_col
    )


def read_tally(
    spark: SparkSession, input_path: str, settings: JobSettings
) -> DataFrame:
    """Read text files and apply ``aggregate_lines``. Lines are indexed only if the profile breaks ties by position."""
    if settings.profile == "mode":
        return aggregate_lines(read_text(spark, input_path))
    return aggregate_lines(read_lines(spark, input_path, gaps=True), "line_index")


def count_lines(aggregated_df: DataFrame) -> dict[str, int]:
    """Return the read, filtered, malformed and kept line counts from the output of ``aggregate_lines``."""
    return aggregated_df.agg(*line_counts("n")).first().asDict()


def get_validated_counts(
    aggregated_df: DataFrame, input_path: str, settings: JobSettings
) -> dict[str, int]:
    """Return the line counts, raising ``MalformedLineError`` on malformed lines unless ``drop_malformed`` is set.

    The input is rescanned only on failure, to locate the first malformed line.
    """
    counts = count_lines(aggregated_df)
    log.info("lines of %s: %s", input_path, counts)
    if counts["n_malformed"] and not settings.drop_malformed:
        require_well_formed(
            read_lines(aggregated_df.sparkSession, input_path), "line_index"
        )
    return counts


def to_points(aggregated_df: DataFrame) -> Points:
    """Convert the valid rows from ``aggregate_lines`` to weighted points for clustering."""
    return Points(kept(aggregated_df), FEATURES, "n")


def build_cluster_profiles(labelled_df: DataFrame, profile: str) -> list[dict]:
    """Build a profile for each non-empty cluster from labelled incident counts, sorted by cluster id."""
    if profile == "mode":
        profile_df = profile_mode(labelled_df, weight="n")
    else:
        profile_df = (profile_lowest if profile == "lowest" else profile_nearest)(
            labelled_df, "first_id", weight="n"
        )
    return [
        row.asDict()
        for row in sorted(profile_df.select("cluster_id", *ATTRIBUTES).collect())
    ]


def label_in_input_order(spark: SparkSession, input_path: str, fit: Fit) -> DataFrame:
    """Label all valid incidents in input order. Aggregation loses that order, so the text is reread and sorted."""
    incidents = parse_incidents(read_lines(spark, input_path).orderBy("line_index"))
    return fit.label(featurize(incidents), FEATURES)


def summary(
    spark: SparkSession, fit: Fit, profiles: list[dict], counts: dict[str, int]
) -> DataFrame:
    """Build the job's summary DataFrame, with one row per cluster."""
    profiles_by_id = {profile["cluster_id"]: profile for profile in profiles}
    rows = (
        initial_row
        | final_row
        | profiles_by_id.get(final_row["cluster_id"], {})
        | counts
        for initial_row, final_row in zip(
            fit.start.rows(INITIAL_CENTROID_COLUMNS), fit.rows(CENTROID_COLUMNS)
        )
    )
    return create_small_dataframe(spark, rows, _SUMMARY_SCHEMA)


def sample_initial_centroids(
    aggregated_df: DataFrame, settings: JobSettings
) -> Centroids:
    """Sample ``k`` initial centroids from ``aggregate_lines`` output, with every valid input line equally likely."""
    sample = sample_weighted_rows(
        kept(aggregated_df), ATTRIBUTES, settings.k, settings.seed
    )
    return Centroids.numbered(
        [
            [row[name] for name in FEATURES]
            for row in require_sample_size(sample, settings.k)
        ]
    )
