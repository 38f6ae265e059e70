"""k-means clustering queries on the three encoded features."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering import shortcuts, variants
from incident_atlas.clustering.lloyd import (
    DEFAULT_K,
    Fit,
    Points,
    sample_incidents,
    fit_lloyd,
    one_pass,
)
from incident_atlas.diagnostics import selection
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES, SUM_COLUMNS
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.operators.sampling import require_sample_size
from incident_atlas.queries import inputs
from incident_atlas.session import resolve_output_folder
from incident_atlas.sources.models import save_model
from incident_atlas.sources.tables import read_centroid_set, centroid_sets

_CLUSTER_SCHEMA = "cluster_id BIGINT, n BIGINT"
_CENTROID_SCHEMA = "c_time DOUBLE, c_category DOUBLE, c_area DOUBLE"
_SUMS_SCHEMA = "sum_time DOUBLE, sum_category DOUBLE, sum_area DOUBLE"


def sample_seeds(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible random sample of ``k`` encoded incidents as initial centroids and assign cluster ids."""
    seed_rows = require_sample_size(
        sample_incidents(inputs.incidents(spark, data_dir), k, seed), k
    )
    schema = "cluster_id BIGINT, incident_id BIGINT, f_time DOUBLE, f_category DOUBLE, f_area DOUBLE"
    return create_small_dataframe(
        spark,
        (
            row.asDict() | {"cluster_id": cluster_id}
            for cluster_id, row in enumerate(seed_rows, start=1)
        ),
        schema,
    )


def kmeans_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the base centroids and return cluster sizes, sums, updated centroids and shifts."""
    iteration = one_pass(
        Points(inputs.encoded(spark, data_dir), FEATURES),
        read_centroid_set(spark, data_dir),
    )
    rows = (
        row | {"total_shift": iteration.shifts.sum()}
        for row in iteration.rows(CENTROID_COLUMNS, SUM_COLUMNS)
    )
    return create_small_dataframe(
        spark,
        rows,
        f"{_CLUSTER_SCHEMA}, {_SUMS_SCHEMA}, {_CENTROID_SCHEMA}, shift DOUBLE, total_shift DOUBLE",
    )


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Lloyd's algorithm from the base centroids and return the final clusters."""
    schema = f"{_CLUSTER_SCHEMA}, {_CENTROID_SCHEMA}, cost DOUBLE, passes INT, converged BOOLEAN"
    return create_small_dataframe(
        spark, _fit_base_model(spark, data_dir).rows(CENTROID_COLUMNS), schema
    )


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the iteration history of Lloyd's algorithm; pass 0 holds the base centroids."""
    schema = f"pass_no INT, {_CLUSTER_SCHEMA}, {_SUMS_SCHEMA}, {_CENTROID_SCHEMA}, shift DOUBLE"
    return create_small_dataframe(
        spark,
        _fit_base_model(spark, data_dir).history(CENTROID_COLUMNS, SUM_COLUMNS),
        schema,
    )


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on features scaled to unit variance, so that the hashed time does not dominate the distance.

    Centroids are reported in original units and costs in standardized units.
    """
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        fit, scaler = variants.lloyd_standardized(
            points, read_centroid_set(spark, data_dir)
        )
    rows = (
        row | centroid
        for row, centroid in zip(
            fit.rows(CENTROID_COLUMNS),
            scaler.to_original(fit.centroids).rows(CENTROID_COLUMNS),
        )
    )
    return create_small_dataframe(
        spark, rows, f"{_CLUSTER_SCHEMA}, {_CENTROID_SCHEMA}, cost DOUBLE, passes INT"
    )


def kmeans_refill_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the base centroids, reseeding empty clusters with the incidents farthest from their centroids."""
    with Points.encoded(
        inputs.incidents(spark, data_dir), first="incident_id"
    ).pinned() as points:
        fit, reseed_counts = variants.lloyd_with_reseeding(
            points, read_centroid_set(spark, data_dir), "first_id"
        )
    rows = (
        row | {"n_refills": count}
        for row, count in zip(fit.rows(CENTROID_COLUMNS), reseed_counts)
    )
    return create_small_dataframe(
        spark, rows, f"{_CLUSTER_SCHEMA}, {_CENTROID_SCHEMA}, n_refills INT, passes INT"
    )


def kmeans_best_of_starts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compare the fits from all supplied initializations and save the lowest-cost model."""
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        fits = selection.fit_each(points, centroid_sets(spark, data_dir, "start"))
    save_model(
        spark,
        selection.select_best_fit(fits).centroids,
        resolve_output_folder(spark, model_path, "best-model"),
    )
    schema = "set_name STRING, k INT, n_empty INT, passes INT, converged BOOLEAN, cost DOUBLE, is_best BOOLEAN"
    return create_small_dataframe(
        spark, selection.compare_initializations(fits), schema
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost, explained variance and variance ratio for each supplied value of k."""
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        fits = selection.fit_each(points, centroid_sets(spark, data_dir, "sweep"))
        rows = selection.compare_k_values(fits, variants.Scale.of(points))
    schema = """set_name STRING, k INT, k_used INT, passes INT, cost DOUBLE,
                explained_share DOUBLE, variance_ratio DOUBLE"""
    return create_small_dataframe(spark, rows, schema)


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, *, models_path: str | None = None
) -> DataFrame:
    """Fit a model per quarter, warm-started from the previous one, and save it under ``quarter_start=<date>``."""
    models_path = resolve_output_folder(spark, models_path, "quarterly-models")
    dated_df = inputs.incidents(spark, data_dir).filter("occurred_on IS NOT NULL")
    points = Points.encoded(
        dated_df.selectExpr("*", "trunc(occurred_on, 'quarter') AS quarter"), "quarter"
    )
    rows = []
    for quarter, fit in variants.lloyd_by_period(
        points, "quarter", read_centroid_set(spark, data_dir)
    ):
        save_model(spark, fit.centroids, f"{models_path}/quarter_start={quarter}")
        shifts = fit.centroids.shifts_from(fit.start)
        rows += [
            row | {"quarter_start": quarter, "shift": shift}
            for row, shift in zip(fit.rows(CENTROID_COLUMNS), shifts)
        ]
    return create_small_dataframe(
        spark,
        rows,
        f"quarter_start DATE, {_CLUSTER_SCHEMA}, {_CENTROID_SCHEMA}, shift DOUBLE, passes INT",
    )


def kmeans_auto_start(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Fit ten clusters with automatic centroid initialization and save the model."""
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        result = shortcuts.auto_init_kmeans(points)
    save_model(
        spark, result.before, resolve_output_folder(spark, model_path, "learned-model")
    )
    schema = (
        f"cluster_id BIGINT, {_CENTROID_SCHEMA}, n BIGINT, cost DOUBLE, n_total BIGINT"
    )
    return create_small_dataframe(spark, result.scores(CENTROID_COLUMNS), schema)


def _fit_base_model(spark: SparkSession, data_dir: str) -> Fit:
    with inputs.read_encoded_points(spark, data_dir).pinned() as points:
        return fit_lloyd(points, read_centroid_set(spark, data_dir))
