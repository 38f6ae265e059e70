"""k-means variants: standardized features, empty-cluster reseeding and per-period fits."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import (
    Fit,
    IterationResult,
    Points,
    StopRule,
    fit_lloyd,
)
from incident_atlas.functions.sql import exprs, literal, quoted
from incident_atlas.sources.scratch import ScratchTables


@dataclass(frozen=True, eq=False)
class Scale:
    """Feature scaling statistics: the number of points and the population variance of each feature."""

    count: int
    variances: np.ndarray

    @classmethod
    def of(cls, points: Points) -> "Scale":
        """Compute the statistics with the two-pass variance algorithm to avoid catastrophic cancellation."""
        weight = points.weight_sql
        columns = [f"double({quoted(name)})" for name in points.features]
        # Use a constant feature's value as its mean so that its variance is exactly 0.
        means = (
            f"if(min({x}) = max({x}), min({x}), sum({weight} * {x}) / sum({weight}))"
            for x in columns
        )
        count, *means = points.frame.agg(*exprs(f"sum({weight})", *means)).first()
        if not count:
            return cls(0, np.zeros(len(columns)))
        sum_squares_exprs = (
            f"sum({weight} * pow({x} - {literal(mean)}, 2))"
            for x, mean in zip(columns, means)
        )
        return cls(
            count,
            np.array(points.frame.agg(*exprs(*sum_squares_exprs)).first()) / count,
        )

    @property
    def units(self) -> np.ndarray:
        """Each feature's standard deviation, or 1 for zero-variance features."""
        return np.where(self.variances > 0, np.sqrt(self.variances), 1.0)

    def standardize(self, points: Points) -> Points:
        """Scale each feature to unit variance.

        Features are not centred: centring does not affect distances, and loses precision when an outlier
        shifts the mean far from the other points.
        """
        scaled = {
            name: F.expr(f"{quoted(name)} / {literal(std)}")
            for name, std in zip(points.features, self.units)
        }
        return replace(points, frame=points.frame.withColumns(scaled))

    def to_standard(self, centroids: Centroids) -> Centroids:
        """Convert centroids from original to standardized units."""
        return centroids.moved_to(centroids.points / self.units)

    def to_original(self, centroids: Centroids) -> Centroids:
        """Convert centroids from standardized to original units."""
        return centroids.moved_to(centroids.points * self.units)


def lloyd_standardized(
    points: Points, initial_centroids: Centroids, stop: StopRule = StopRule()
) -> tuple[Fit, Scale]:
    """Fit k-means on standardized features. ``initial_centroids`` is in original units; the fit is standardized."""
    scale = Scale.of(points)
    return (
        fit_lloyd(
            scale.standardize(points), scale.to_standard(initial_centroids), stop
        ),
        scale,
    )


def reseed_empty_clusters(
    points: Points, iteration: IterationResult, tiebreaker: str
) -> IterationResult:
    """Reseed an iteration's empty clusters with the distinct points farthest from their centroids.

    Clusters are reseeded in ascending id order. Distance ties go to the lowest ``tiebreaker`` value.
    Points that coincide with their centroid are excluded.
    """
    empty_indices = np.flatnonzero(iteration.sizes == 0)
    if not len(empty_indices):
        return iteration
    feature_cols = [quoted(name) for name in points.features]
    farthest_points = (
        assign_nearest(points.frame, points.features, iteration.before)
        .filter("distance > 0")
        .groupBy(*feature_cols, "distance")
        .agg(F.expr(f"min({tiebreaker}) AS _first"))
        .orderBy(F.desc("distance"), "_first")
        .select(*feature_cols)
        .take(len(empty_indices))
    )
    new_centroids = iteration.after.points.copy()
    for idx, point in zip(empty_indices, farthest_points):
        new_centroids[idx] = point
    return replace(iteration, after=iteration.after.moved_to(new_centroids))


def lloyd_with_reseeding(
    points: Points,
    initial_centroids: Centroids,
    tiebreaker: str,
    stop: StopRule = StopRule(),
) -> tuple[Fit, np.ndarray]:
    """Fit k-means with ``reseed_empty_clusters`` after each iteration. Return the fit and per-cluster reseed counts."""
    fit = fit_lloyd(
        points,
        initial_centroids,
        stop,
        lambda iteration: reseed_empty_clusters(points, iteration, tiebreaker),
    )
    return fit, np.sum(
        [(iteration.sizes == 0) & (iteration.shifts > 0) for iteration in fit.passes],
        axis=0,
    )


def lloyd_by_period(
    points: Points,
    period_col: str,
    initial_centroids: Centroids,
    stop: StopRule = StopRule(),
) -> Iterator[tuple[date, Fit]]:
    """Fit k-means for each date in ``period_col``, oldest first, warm-starting from the previous fit.

    Cluster ids are stable across periods. The points are written partitioned by period and cached one period at a time,
    so an iteration launches no tasks for other periods.
    """
    with ScratchTables(points.frame.sparkSession) as scratch:
        df = scratch.store(
            points.frame.filter(F.isnotnull(period_col)), partition_by=[period_col]
        )
        for (period,) in sorted(df.select(period_col).distinct().collect()):
            with replace(
                points, frame=df.filter(F.col(period_col) == period).drop(period_col)
            ).cached() as period_points:
                fit = fit_lloyd(period_points, initial_centroids, stop)
            yield period, fit
            initial_centroids = fit.centroids


def filter_most_common_length(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose ``vector_col`` array has the most common length, preferring the shortest on ties."""
    length = F.size(quoted(vector_col))
    mode_row = (
        df.groupBy(length.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return df.filter(length == mode_row.length) if mode_row else df
