"""Fit a separate small k-means model for every group of rows, processing all groups together.

Models are stored in a DataFrame with one row per group, so there may be any number of groups. Each iteration joins the
points to the unconverged models and aggregates map-side before the shuffle, so a group may be of any size.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from incident_atlas.clustering.assignment import with_min_distance
from incident_atlas.clustering.lloyd import StopRule
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs, literal, quoted
from incident_atlas.functions.vectors import squared_distance_sql
from incident_atlas.operators.features import filter_finite
from incident_atlas.operators.frames import cached, checkpoint_dataframe
from incident_atlas.operators.joins import lookup
from incident_atlas.operators.sampling import sample_per_group


@dataclass(frozen=True)
class _Columns:
    """Internal column names: a point is ``x0, x1, ...`` and the centroid at index 2 is ``c2_x0, c2_x1, ...``."""

    k: int
    width: int

    @property
    def point(self) -> list[str]:
        return [f"x{axis}" for axis in range(self.width)]

    @property
    def centres(self) -> list[list[str]]:
        return [[f"c{slot}_{x}" for x in self.point] for slot in range(self.k)]

    @property
    def model(self) -> dict[str, tuple[int, str]]:
        """Mapping from each centroid coordinate column to its centroid index and the matching point column."""
        return {f"c{slot}_{x}": (slot, x) for slot in range(self.k) for x in self.point}


def kmeans_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    key_col: str,
    k: int,
    *,
    seed: int = DEFAULT_SEED,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Run k-means for each value of the integer column ``group_col``. Groups stop independently.

    Each group is initialized from ``k`` of its rows, or all if it has fewer, sampled by the unique ``key_col``. Returns
    one row per group and ``local_id``, with the ``start_key``, the cluster size ``n``, the ``centroid`` as an array,
    and the group's iteration count ``passes`` and size ``n_group``.
    """
    columns = _Columns(k, len(features))
    coordinate_exprs = (
        f"double({quoted(name)}) AS {x}" for name, x in zip(features, columns.point)
    )
    renamed_df = filter_finite(df, features).selectExpr(
        f"{quoted(group_col)} AS group_id",
        f"{quoted(key_col)} AS key",
        *coordinate_exprs,
    )
    with cached(renamed_df.filter("group_id IS NOT NULL")) as points:
        initial_models = checkpoint_dataframe(_init_centroids(points, columns, seed))
        models = reduce(
            DataFrame.union, _iterate(points, initial_models, columns, stop)
        )

    stack_args = ", ".join(
        f"{slot + 1}, start_keys[{slot}], sizes[{slot}], array({', '.join(centroid_cols)})"
        for slot, centroid_cols in enumerate(columns.centres)
    )
    return (
        models.join(initial_models.select("group_id", "start_keys"), "group_id")
        .selectExpr(
            f"group_id AS {quoted(group_col)}",
            f"stack({k}, {stack_args}) AS (local_id, start_key, n, centroid)",
            "passes",
            "n_group",
        )
        .filter("start_key IS NOT NULL")
    )


def _init_centroids(points: DataFrame, columns: _Columns, seed: int) -> DataFrame:
    """Sample initial centroids, one row per group. Groups with too few rows are padded with centroids at infinity."""

    def sampled_value_sql(slot: int, column: str) -> str:
        return f"max({column}) FILTER (WHERE draw_no = {slot + 1})"

    keys_expr = f"array({', '.join(sampled_value_sql(slot, 'key') for slot in range(columns.k))}) AS start_keys"
    centroid_exprs = (
        f"coalesce({sampled_value_sql(*source)}, double('Infinity')) AS {name}"
        for name, source in columns.model.items()
    )
    sampled_df = sample_per_group(points, "group_id", "key", columns.k, seed)
    return sampled_df.groupBy("group_id").agg(
        *exprs(keys_expr, "0 AS passes", *centroid_exprs)
    )


def _iterate(
    points: DataFrame, active_models: DataFrame, columns: _Columns, stop: StopRule
) -> Iterator[DataFrame]:
    """Yield the finished models after each iteration. Their points are pruned once they dominate the scan."""
    n_active_models = active_models.count()
    n_scanned = None
    row_bytes = 8 * (len(columns.model) + 4)
    with ExitStack() as caches:
        should_prune = False
        for iteration in range(1, stop.max_passes + 1):
            models = active_models.select("group_id", "passes", *columns.model)
            join = partial(
                lookup,
                on=["group_id"],
                table_bytes=n_active_models * row_bytes,
                spread_by="key",
                how="inner",
            )
            if should_prune:
                points = caches.enter_context(
                    cached(join(points, active_models.select("group_id")))
                )
            updated_models = checkpoint_dataframe(
                _run_iteration(join(points, models), columns)
            )
            stop_condition = (
                f"shift <= {literal(stop.tolerance)}"
                if iteration < stop.max_passes
                else "true"
            )
            yield updated_models.filter(stop_condition)

            active_models = updated_models.filter(f"NOT ({stop_condition})")
            n_active_models, n_active_points, n_joined = updated_models.selectExpr(
                f"count_if(NOT ({stop_condition}))",
                f"sum(if({stop_condition}, 0, n_group))",
                "sum(n_group)",
            ).first()
            if not n_active_models:
                return
            n_scanned = n_joined if should_prune or iteration == 1 else n_scanned
            should_prune = 4 * n_active_points < n_scanned


def _run_iteration(joined_df: DataFrame, columns: _Columns) -> DataFrame:
    """Compute updated models, with ``sizes`` and total ``shift``, from points joined to their group's model.

    Averaging offsets rather than positions keeps a centroid exactly unchanged when all its points coincide with it.
    """
    distance_exprs = [
        squared_distance_sql(columns.point, centroid_cols)
        for centroid_cols in columns.centres
    ]
    sizes_expr = f"array({', '.join(f'count_if(_slot = {slot})' for slot in range(columns.k))}) AS sizes"
    deltas = {
        name: f"coalesce(avg({x} - {name}) FILTER (WHERE _slot = {slot}), 0)"
        for name, (slot, x) in columns.model.items()
    }
    shift_expr = (
        f"{' + '.join(f'pow({delta}, 2)' for delta in deltas.values())} AS shift"
    )
    centroid_exprs = (
        f"first({name}) + {delta} AS {name}" for name, delta in deltas.items()
    )
    assigned_df = with_min_distance(
        joined_df,
        distance_exprs,
        ["group_id", "passes", *columns.point, *columns.model],
    )
    progress_exprs = ("count(*) AS n_group", "first(passes) + 1 AS passes")
    return assigned_df.groupBy("group_id").agg(
        *exprs(*progress_exprs, sizes_expr, shift_expr, *centroid_exprs)
    )
