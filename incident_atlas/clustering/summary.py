"""Summarize all points as a few thousand weighted grid cells, for fits that do not need individual rows.

Spark bins the points into a grid over their bounding box and aggregates each cell. Cells that are too coarse are
subdivided over their own bounding boxes, so the resolution adapts to both outliers and dense regions. The cells stay
in Spark and are refined until they meet the error tolerance, with no limit on their number. Low-dimensional data needs
a few thousand. Above the summary size limit, the final cells are importance-sampled, which makes costs unbiased but
approximate: a sampled summary only proposes regions and initial centroids, and Spark fits the model on all points.
Cells aggregate only integers, minima and maxima, so they are independent of row order and partitioning.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.batches import as_matrix, squared_distances, sum_by_index
from incident_atlas.clustering.lloyd import Points, StopRule
from incident_atlas.functions.draws import DEFAULT_SEED, uniform_sql
from incident_atlas.functions.sql import array_literal, exprs, literal, quoted
from incident_atlas.operators.joins import lookup
from incident_atlas.sources.scratch import ScratchTables

# Cell budget per scan: a fixed count or a multiple of the current cell count, whichever is larger.
CELLS_PER_SCAN, GROWTH_PER_SCAN = 8192, 8
# Downsampling to this many cells changes a cost by about 0.5%.
SUMMARY_CELLS = 50_000
# Refinement stops once the bound on within-cell scatter is at most this fraction of the cost of 2 * k clusters.
HIDDEN_SHARE = 0.05
# A point's position along each side of its cell is quantized to 2^20 ticks.
_TICK_BITS = 20


@dataclass(frozen=True, eq=False)
class Summary:
    """The point count, mean and bounding box of each grid cell.

    If ``thinned`` is set, the summary holds only a sample of the cells and its weights are estimates.
    """

    weights: np.ndarray
    means: np.ndarray
    low: np.ndarray
    high: np.ndarray
    thinned: bool = False

    def __len__(self) -> int:
        return len(self.weights)

    def __getitem__(self, index: np.ndarray) -> "Summary":
        return Summary(
            self.weights[index],
            self.means[index],
            self.low[index],
            self.high[index],
            self.thinned,
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean of all points. A single point is returned exactly, without rounding error."""
        return (
            self.weights @ self.means / self.weights.sum()
            if len(self) > 1
            else self.means[0]
        )

    @property
    def scatter(self) -> np.ndarray:
        """The weighted sum of squared deviations of the cell means from the overall mean, per axis."""
        return self.weights @ np.square(self.means - self.mean)

    @property
    def hidden(self) -> np.ndarray:
        """An upper bound on the within-cell scatter (sum of squared deviations) of each cell."""
        return self.weights * np.square(self.high - self.low).sum(axis=1) / 4

    def tolerated(self, k: int) -> float:
        """Return the maximum total within-cell scatter allowed when fitting ``k`` clusters on the summary."""
        return HIDDEN_SHARE * sum(
            cluster.scatter.sum() for cluster in self.divided(2 * k)
        )

    def require_distinct(self, count: int) -> None:
        """Raise if there are fewer than ``count`` distinct points. With only a few points, each has its own cell."""
        if len(self) < count:
            raise ValueError(
                f"cannot form {count} clusters from {len(self)} distinct points"
            )

    def divided(self, max_clusters: int) -> list["Summary"]:
        """Split into up to ``max_clusters`` by bisecting the highest-scatter cluster on its highest-variance axis."""
        clusters = [self]
        heap = [(-self.scatter.sum(), 0)]
        while len(clusters) < max_clusters and heap[0][0] < 0:
            _, idx = heapq.heappop(heap)
            cluster = clusters[idx]
            axis = cluster.scatter.argmax()
            values = cluster.means[:, axis]
            upper_mask = (values > max(cluster.mean[axis], values.min())) | (
                values == values.max()
            )
            clusters[idx] = cluster[~upper_mask]
            clusters.append(cluster[upper_mask])
            for updated_idx in (idx, len(clusters) - 1):
                heapq.heappush(
                    heap, (-clusters[updated_idx].scatter.sum(), updated_idx)
                )
        return clusters

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each cell's nearest centroid."""
        return squared_distances(self.means, centroids).argmin(axis=1)

    def cost(self, centroids: np.ndarray) -> float:
        """Return the weighted sum of squared distances from each cell to its nearest centroid."""
        return float(
            self.weights @ squared_distances(self.means, centroids).min(axis=1)
        )

    def settle(self, centroids: np.ndarray, stop: StopRule) -> np.ndarray:
        """Run Lloyd's algorithm on the cells and return the final centroids."""
        moments = self.weights[:, None] * np.column_stack(
            [np.ones(len(self)), self.means]
        )
        for _ in range(stop.max_passes):
            totals = sum_by_index(self.nearest(centroids), moments, len(centroids))
            previous, sizes = centroids, totals[:, :1]
            centroids = np.divide(
                totals[:, 1:], sizes, out=previous.copy(), where=sizes > 0
            )
            if np.square(centroids - previous).sum() <= stop.tolerance:
                break
        return centroids

    def best_centres(self, k: int, seed: int, attempts: int = 8) -> np.ndarray:
        """Return the lowest-cost centroids from several k-means++ runs (Arthur and Vassilvitskii, 2007)."""
        self.require_distinct(k)
        rng = np.random.default_rng(seed)
        initializations = [self._spread_start(k, rng) for _ in range(attempts)]
        stop = StopRule(
            tolerance=1e-5 * min(map(self.cost, initializations)) / self.weights.sum()
        )
        return min(
            (self.settle(centroids, stop) for centroids in initializations),
            key=self.cost,
        )

    def _spread_start(
        self, k: int, rng: np.random.Generator, n_trials: int = 4
    ) -> np.ndarray:
        selected = []
        min_distances = np.full(len(self), np.inf)
        sample_weights = self.weights
        for _ in range(k):
            candidates = rng.choice(
                len(self),
                n_trials if selected else 1,
                p=sample_weights / sample_weights.sum(),
            )
            distances = np.minimum(
                min_distances[:, None],
                squared_distances(self.means, self.means[candidates]),
            )
            best_idx = (self.weights @ distances).argmin()
            selected.append(candidates[best_idx])
            min_distances = distances[:, best_idx]
            sample_weights = self.weights * min_distances
        return self.means[selected]


def summarize(points: Points, k: int) -> Summary:
    """Build a grid summary with enough resolution for ``k`` clusters, usually in two or three scans.

    Raises ``ValueError`` after the first scan if the squared distances between points overflow.
    """
    axes = range(len(points.features))
    points_df = points.frame.selectExpr(
        "0L AS cell",
        f"bigint({points.weight_sql}) AS weight",
        *(
            f"double({quoted(name)}) AS x{axis}"
            for axis, name in zip(axes, points.features)
        ),
    )
    with ScratchTables(points_df.sparkSession) as scratch:
        cells_df, prev_n_cells, summary = (
            scratch.store(_aggregate_cells(points_df, axes, "min(x{0})")),
            0,
            None,
        )
        while True:
            n_cells, error_bound, split_score = cells_df.selectExpr(
                "count(*)", "sum(hidden)", "sum(sqrt(hidden))"
            ).first()
            if n_cells and not np.isfinite(error_bound):
                raise ValueError(
                    f"{', '.join(points.features)} lie too far apart for their distances to be squared"
                )
            if n_cells <= SUMMARY_CELLS:
                summary = _collect_summary(cells_df, axes)
            else:
                summary = replace(
                    _collect_summary(
                        _sample_cells(cells_df, summary.divided(2 * k)), axes
                    ),
                    thinned=True,
                )
            if not n_cells or max(
                error_bound, summary.hidden.sum()
            ) <= summary.tolerated(k):
                return summary
            if n_cells == prev_n_cells:
                raise ValueError(
                    "the points lie too close together to be divided any further"
                )

            grids_df = _plan_grids(
                cells_df,
                max(CELLS_PER_SCAN, GROWTH_PER_SCAN * n_cells)
                / _round_total(split_score),
                axes,
            )
            points_df = _refine_cells(
                points_df, grids_df, 8 * n_cells * (2 + 3 * len(axes)), axes
            )
            mean_sql = f"min(low{{0}}) + min(side{{0}}) * (sum(weight * tick{{0}}) / sum(weight) + 0.5) / {2**_TICK_BITS}"
            cells_df, prev_n_cells = (
                scratch.store(_aggregate_cells(points_df, axes, mean_sql)),
                n_cells,
            )


def _aggregate_cells(df: DataFrame, axes: range, mean_sql: str) -> DataFrame:
    """Compute ``n``, ``hidden`` and the ``low, high, mean`` arrays per cell. ``{0}`` in ``mean_sql`` is the axis."""
    templates = {"low": "min(x{0})", "high": "max(x{0})", "mean": mean_sql}
    array_exprs = (
        f"array({', '.join(map(template.format, axes))}) AS {name}"
        for name, template in templates.items()
    )
    squared_diagonal_sql = " + ".join(
        f"pow(high[{axis}] - low[{axis}], 2)" for axis in axes
    )
    cells_df = df.groupBy("cell").agg(*exprs("sum(weight) AS n", *array_exprs))
    return cells_df.selectExpr("*", f"n * ({squared_diagonal_sql}) / 4 AS hidden")


def _plan_grids(cells_df: DataFrame, split_factor: float, axes: range) -> DataFrame:
    """Choose each cell's bins per axis (``parts``): more for larger error bounds, with roughly cubic subcells."""
    n_splits_sql = (
        f"least(int(log2(1 + {literal(split_factor)} * sqrt(hidden))), {_TICK_BITS})"
    )
    lengths_sql = "transform(parts, (count, i) -> (high[i] - low[i]) / count)"
    longest_axis_sql = f"array_position({lengths_sql}, array_max({lengths_sql})) - 1"
    split_sql = f"transform(parts, (count, axis) -> if(axis = {longest_axis_sql}, 2, 1) * count)"
    parts_sql = f"aggregate(array_repeat(0, {n_splits_sql}), array_repeat(1, {len(axes)}), (parts, _) -> {split_sql})"
    return cells_df.selectExpr("*", f"{parts_sql} AS parts").selectExpr(
        "cell",
        *(f"low[{a}] AS low{a}" for a in axes),
        *(
            f"if(high[{a}] > low[{a}], high[{a}] - low[{a}], 1) AS side{a}"
            for a in axes
        ),
        *(f"parts[{a}] AS parts{a}" for a in axes),
    )


def _refine_cells(
    df: DataFrame, grids_df: DataFrame, grid_bytes: int, axes: range
) -> DataFrame:
    """Reassign each row to a subcell of its current cell."""
    ticks = 2**_TICK_BITS
    coord_cols = [f"x{axis}" for axis in axes]
    bin_indices_sql = ", ".join(
        f"shiftright(tick{axis} * parts{axis}, {_TICK_BITS})" for axis in axes
    )
    df = df.selectExpr(
        "cell", "weight", *coord_cols, f"hash({', '.join(coord_cols)}) AS spread"
    )
    return (
        lookup(df, grids_df, ["cell"], table_bytes=grid_bytes, spread_by="spread")
        .selectExpr(
            "*",
            *(
                f"least(floor((x{a} - low{a}) / side{a} * {ticks}), {ticks - 1}) AS tick{a}"
                for a in axes
            ),
        )
        .withColumn("cell", F.expr(f"xxhash64(cell, {bin_indices_sql})"))
    )


def _sample_cells(cells_df: DataFrame, clusters: list[Summary]) -> DataFrame:
    """Importance-sample about ``SUMMARY_CELLS`` cells, weighting each by its inverse inclusion probability.

    The probability is based on a sensitivity bound: the cell's maximum share of any cost (Bachem, Lucic and Krause,
    2017). Half comes from the cell's cost under the approximate clustering ``clusters`` and half from its share of its
    cluster's weight, which preserves small, distant groups.
    """
    centroids_sql = ", ".join(array_literal(cluster.mean) for cluster in clusters)
    dist_sql = "aggregate(zip_with(mean, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, square) -> total + square)"
    nearest_sql = f"array_min(transform(array({centroids_sql}), (centre, part) -> struct(n * {dist_sql} AS cost, part AS part)))"
    assigned_df = cells_df.selectExpr("*", f"inline(array({nearest_sql}))")
    totals = (
        assigned_df.groupBy("part")
        .agg(*exprs("sum(n) AS n", "sum(cost) AS cost"))
        .collect()
    )
    sizes_sql = ", ".join(f"{row.part}, {literal(row.n)}" for row in totals)
    total_cost = _round_total(sum(row.cost for row in totals)) or 1.0
    sensitivity_sql = (
        f"cost / {literal(total_cost)} + n / map({sizes_sql})[part] / {len(totals)}"
    )
    scored_df = assigned_df.withColumn(
        "chance", F.expr(f"least(1, {SUMMARY_CELLS / 2}D * ({sensitivity_sql}))")
    )
    return scored_df.filter(f"{uniform_sql(DEFAULT_SEED, 'cell')} < chance").withColumn(
        "n", F.expr("n / chance")
    )


def _collect_summary(cells_df: DataFrame, axes: range) -> Summary:
    table = (
        cells_df.select("cell", "n", "mean", "low", "high").toArrow().sort_by("cell")
    )
    means, low, high = (
        as_matrix(table[name].combine_chunks(), len(axes))
        for name in ("mean", "low", "high")
    )
    return Summary(
        table["n"].to_numpy().astype(float), np.clip(means, low, high), low, high
    )


def _round_total(total: float) -> float:
    """Round a sum to four significant digits, since its trailing digits depend on summation order."""
    return float(f"{total:.4g}")
