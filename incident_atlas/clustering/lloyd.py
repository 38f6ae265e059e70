"""k-means using Lloyd's algorithm: each iteration runs one Spark aggregation and collects one row per cluster.

An iteration assigns every point to its nearest centroid and updates each centroid to the mean of its cluster.
Empty clusters keep their centroid. Assignments always come from the last iteration, so every final centroid is the
mean of the rows labelled with its id, and a single-iteration run labels rows by the initial centroids.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from incident_atlas.clustering.assignment import (
    Features,
    assign_nearest,
    validate_feature_dimensions,
    fits_sql_term_limit,
    vector_sql,
    with_nearest_centroid,
)
from incident_atlas.clustering.batches import (
    as_matrix,
    sum_over_batches,
    sum_by_index,
    find_two_nearest,
)
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs, quoted
from incident_atlas.functions.vectors import is_finite_vector
from incident_atlas.operators.features import (
    ATTRIBUTES,
    FEATURES,
    filter_complete,
    featurize,
    filter_finite,
    count_distinct_incidents,
)
from incident_atlas.operators.frames import cached, pinned, create_small_dataframe
from incident_atlas.operators.sampling import sample_rows, require_sample_size

log = logging.getLogger(__name__)

# Default number of clusters.
DEFAULT_K = 10


@dataclass(frozen=True)
class StopRule:
    """Stop when the total squared centroid shift is at most ``tolerance``, or after ``max_passes`` iterations."""

    tolerance: float = 0.1
    max_passes: int = 100

    def __post_init__(self) -> None:
        if self.max_passes < 1 or not self.tolerance >= 0:
            raise ValueError(
                "a run needs at least one pass and a tolerance that is not negative"
            )


@dataclass(frozen=True)
class Points:
    """Rows with finite ``features``.

    ``weight`` names an integer column holding the number of points each row represents. For
    ``fit_lloyd_multi_start`` it may be an array with one count per run.
    """

    frame: DataFrame
    features: Features
    weight: str | None = None

    @classmethod
    def of(cls, rows: DataFrame, features: Features) -> "Points":
        """Build points from the rows with finite features, selecting only the feature columns."""
        columns = [features] if isinstance(features, str) else features
        return cls(
            filter_finite_rows(rows, features).select(*map(quoted, columns)), features
        )

    @classmethod
    def encoded(
        cls, incidents: DataFrame, *keys: str, first: str | None = None
    ) -> "Points":
        """Build points from incidents with all three attributes, weighted by ``count_distinct_incidents``."""
        return cls(
            count_distinct_incidents(
                filter_complete(incidents), *keys, first=first
            ).drop(*ATTRIBUTES),
            FEATURES,
            "n",
        )

    @property
    def weight_sql(self) -> str:
        """SQL expression for a row's weight."""
        return quoted(self.weight) if self.weight else "1"

    @contextmanager
    def cached(self) -> Iterator["Points"]:
        """Cache the points within a ``with`` block. Use for points that are cheap to recompute."""
        with cached(self.frame):
            yield self

    @contextmanager
    def pinned(self) -> Iterator["Points"]:
        """Like ``cached``, but backed by a checkpoint. Use for points produced by a shuffle, such as an aggregation."""
        with pinned(self.frame) as df:
            yield replace(self, frame=df)


@dataclass(frozen=True, eq=False)
class IterationResult:
    """Per-cluster statistics for one iteration. ``scatter`` is the sum of squared distances to ``before``."""

    before: Centroids
    after: Centroids
    sizes: np.ndarray
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def shifts(self) -> np.ndarray:
        """Squared shift of each centroid."""
        return self.after.shifts_from(self.before)

    @property
    def costs(self) -> np.ndarray:
        """Per-cluster sum of squared distances to ``after``. Uses the parallel axis theorem to avoid another scan."""
        return np.maximum(self.scatter - self.sizes * self.shifts, 0.0)

    def rows(
        self, axes: Sequence[str] | str, sum_cols: Sequence[str] = ()
    ) -> list[dict]:
        """Return each updated centroid as ``axes``, with ``n``, ``shift``, ``cost`` and feature sums as ``sum_cols``."""
        metrics = zip(
            self.sizes.tolist(),
            self.shifts.tolist(),
            self.costs.tolist(),
            self.sums.tolist(),
        )
        return [
            centroid
            | {"n": n, "shift": shift, "cost": cost}
            | dict(zip(sum_cols, totals))
            for centroid, (n, shift, cost, totals) in zip(
                self.after.rows(axes), metrics
            )
        ]

    def scores(self, axes: Sequence[str]) -> list[dict]:
        """Return each centroid as it was before the update, with its ``n``, ``cost`` and ``n_total``."""
        return [
            centroid | {"n": n, "cost": cost, "n_total": int(self.sizes.sum())}
            for centroid, n, cost in zip(
                self.before.rows(axes), self.sizes.tolist(), self.scatter.tolist()
            )
        ]


@dataclass(frozen=True)
class Fit:
    """The iteration history of a k-means run."""

    passes: tuple[IterationResult, ...]
    stop: StopRule

    @property
    def last(self) -> IterationResult:
        return self.passes[-1]

    @property
    def start(self) -> Centroids:
        return self.passes[0].before

    @property
    def centroids(self) -> Centroids:
        return self.last.after

    @property
    def cost(self) -> float:
        """Sum of squared distances from every point to the final centroid of its cluster."""
        return float(self.last.costs.sum())

    @property
    def converged(self) -> bool:
        """Whether the total squared centroid shift in the last iteration is within the tolerance."""
        return bool(self.last.shifts.sum() <= self.stop.tolerance)

    @property
    def finished(self) -> bool:
        """Whether the run has converged or reached the iteration limit."""
        return bool(self.passes) and (
            self.converged or len(self.passes) >= self.stop.max_passes
        )

    def then(self, result: IterationResult) -> "Fit":
        """Return a copy of this fit with one more iteration appended."""
        return replace(self, passes=(*self.passes, result))

    def label(self, rows: DataFrame, features: Features) -> DataFrame:
        """Add a ``cluster_id`` column, using the centroids that the last iteration assigned points to."""
        return assign_nearest(rows, features, self.last.before).drop("distance")

    def rows(self, axes: Sequence[str] | str) -> list[dict]:
        """Return the last iteration's rows, each with the run's ``passes`` count and ``converged`` flag."""
        return [
            row | {"passes": len(self.passes), "converged": self.converged}
            for row in self.last.rows(axes)
        ]

    def history(self, axes: Sequence[str], sum_cols: Sequence[str]) -> list[dict]:
        """Return the rows of every iteration, numbered by ``pass_no``; 0 holds the initial centroids."""
        iterations = [
            self.start.rows(axes),
            *(result.rows(axes, sum_cols) for result in self.passes),
        ]
        return [
            row | {"pass_no": iteration}
            for iteration, clusters in enumerate(iterations)
            for row in clusters
        ]


def filter_finite_rows(rows: DataFrame, features: Features) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return (
        rows.filter(is_finite_vector(quoted(features)))
        if isinstance(features, str)
        else filter_finite(rows, features)
    )


def draw_start(
    rows: DataFrame,
    features: Features,
    key_col: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> tuple[Centroids, list]:
    """Deterministically sample ``k`` valid rows by unique ``key_col``; return centroids 1 to k and their keys."""
    candidates = filter_finite_rows(rows, features).select(
        quoted(key_col), F.expr(f"{vector_sql(features)} AS _vector")
    )
    keys, vectors = zip(
        *require_sample_size(sample_rows(candidates, key_col, k, seed), k)
    )
    return Centroids.numbered(vectors), list(keys)


def sample_incidents(
    incidents: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Return ``incident_id`` and features for up to ``count`` complete incidents. Only sampled rows are encoded."""
    candidates = filter_complete(incidents).select("incident_id", *ATTRIBUTES)
    sampled_rows = (
        row.asDict() for row in sample_rows(candidates, "incident_id", count, seed)
    )
    return (
        featurize(
            create_small_dataframe(
                incidents.sparkSession, sampled_rows, candidates.schema
            )
        )
        .drop(*ATTRIBUTES)
        .collect()
    )


def kmeans(
    rows: DataFrame, features: Features, start: Centroids, stop: StopRule = StopRule()
) -> Fit:
    """Cluster a DataFrame on numeric columns or one array column, ignoring rows with null or non-finite features."""
    with Points.of(rows, features).cached() as points:
        return fit_lloyd(points, start, stop)


def fit_lloyd(
    points: Points,
    start: Centroids,
    stop: StopRule = StopRule(),
    adjust: Callable[[IterationResult], IterationResult] | None = None,
) -> Fit:
    """Run Lloyd's algorithm from ``start``. ``adjust`` may modify each result before the next iteration uses it."""
    return fit_lloyd_multi_start(points, [start], stop, adjust)[0]


def fit_lloyd_multi_start(
    points: Points,
    starts: Sequence[Centroids],
    stop: StopRule = StopRule(),
    adjust: Callable[[IterationResult], IterationResult] | None = None,
) -> list[Fit]:
    """Run Lloyd's algorithm from several initializations. Runs share each scan of the points and stop independently."""
    fits = [Fit((), stop)] * len(starts)
    active_models = dict(enumerate(starts))
    while active_models:
        for run, result in _run_iteration(points, active_models).items():
            fit = fits[run] = fits[run].then(adjust(result) if adjust else result)
            log.info(
                "run %d, pass %d: movement %.6g, cost %.6g",
                run,
                len(fit.passes),
                fit.last.shifts.sum(),
                fit.cost,
            )
        active_models = {
            run: fits[run].centroids for run in active_models if not fits[run].finished
        }
    return fits


def one_pass(points: Points, centroids: Centroids) -> IterationResult:
    """Run a single iteration: assign every point, then update the centroids."""
    return _run_iteration(points, {0: centroids})[0]


def _run_iteration(
    points: Points, models: Mapping[int, Centroids]
) -> dict[int, IterationResult]:
    for model in models.values():
        validate_feature_dimensions(points.features, model)
    centroids = {run: model.points for run, model in models.items()}
    use_sql = fits_sql_term_limit(points.features, max(map(len, centroids.values())))
    totals = (
        _compute_totals_sql(points, centroids)
        if use_sql
        else _compute_totals_numpy(points, centroids)
    )
    return {
        run: _update_centroids(model, totals[run, : len(model)])
        for run, model in models.items()
    }


def _update_centroids(model: Centroids, totals: np.ndarray) -> IterationResult:
    sizes = totals[:, 0].astype(np.int64)
    scatter = totals[:, 1]
    sums = totals[:, 2:]
    return IterationResult(
        model, model.moved_to_means(sizes, sums), sizes, sums, scatter
    )


def _totals_shape(models: Mapping[int, np.ndarray]) -> tuple[int, int, int]:
    """Return the shape of the totals array, which holds size, scatter and feature sums per run and centroid index."""
    k, n_features = max(model.shape for model in models.values())
    return max(models) + 1, k, 2 + n_features


def _has_per_run_weights(points: Points) -> bool:
    return points.weight is not None and isinstance(
        points.frame.schema[points.weight].dataType, ArrayType
    )


def _compute_totals_sql(points: Points, models: Mapping[int, np.ndarray]) -> np.ndarray:
    weight = (
        f"{points.weight_sql}[_run]"
        if _has_per_run_weights(points)
        else points.weight_sql
    )
    metric_cols = ["_distance", *(f"_x{axis}" for axis in range(len(points.features)))]
    clusters = (
        with_nearest_centroid(
            points.frame,
            points.features,
            models,
            [points.weight_sql] if points.weight else [],
        )
        .groupBy("_run", "_slot")
        .agg(
            *exprs(
                f"sum({weight})",
                *(f"sum({weight} * {column})" for column in metric_cols),
            )
        )
    )
    totals = np.zeros(_totals_shape(models))
    for run, slot, *values in clusters.collect():
        totals[run, slot] = values
    return totals


def _compute_totals_numpy(
    points: Points, models: Mapping[int, np.ndarray]
) -> np.ndarray:
    n_runs, k, n_metrics = shape = _totals_shape(models)
    weight = points.weight_sql
    weights = (
        f"slice({weight}, 1, {n_runs})"
        if _has_per_run_weights(points)
        else f"array_repeat({weight}, {n_runs})"
    )

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch["vector"], n_metrics - 2)
        counts = as_matrix(batch["weights"], n_runs)
        totals = np.zeros(shape)
        for run, centroids in models.items():
            slots, distances = find_two_nearest(vectors, centroids)
            values = np.column_stack([np.ones(len(vectors)), distances[:, 0], vectors])
            totals[run] = sum_by_index(slots[:, 0], values * counts[:, [run]], k)
        return totals

    vectors_df = points.frame.selectExpr(
        f"{vector_sql(points.features)} AS vector", f"{weights} AS weights"
    )
    return sum_over_batches(vectors_df, compute_batch_totals, shape)
