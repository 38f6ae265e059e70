"""Nearest-centroid assignment. The model is sent to each task to avoid shuffling the rows."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.clustering.batches import (
    as_matrix,
    squared_distances,
    find_two_nearest,
)
from incident_atlas.clustering.centroids import UNASSIGNED, Centroids
from incident_atlas.functions.sql import array_literal, literal, quoted
from incident_atlas.functions.vectors import is_finite_vector, squared_distance_sql

# The names of numeric columns, or the name of one array column.
Features = Sequence[str] | str

# Larger expressions disable whole-stage code generation, at which point NumPy is faster.
MAX_SQL_TERMS = 96


def fits_sql_term_limit(features: Features, k: int) -> bool:
    """Return whether a search over ``k`` centroids is small enough to run as a SQL expression."""
    return not isinstance(features, str) and k * (len(features) + 1) <= MAX_SQL_TERMS


def validate_feature_dimensions(features: Features, centroids: Centroids) -> None:
    """Require one feature column per centroid dimension. Array columns are skipped, as their length is per row."""
    n_dims = centroids.points.shape[1]
    if not isinstance(features, str) and len(features) != n_dims:
        raise ValueError(
            f"{len(features)} features do not match centroids with {n_dims} coordinates"
        )


def vector_sql(features: Features) -> str:
    """Return a SQL expression for the features as a single array."""
    if isinstance(features, str):
        return quoted(features)
    return f"array({', '.join(f'double({quoted(name)})' for name in features)})"


def with_min_distance(
    rows: DataFrame, distance_exprs: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, the minimum of ``distance_exprs`` as ``_distance``, and its index as ``_slot``.

    Indices are zero-based, and ties go to the lowest index.
    """
    aliases = [f"_d{i}" for i in range(len(distance_exprs))]
    min_expr = f"least({', '.join(aliases)})" if len(aliases) > 1 else aliases[0]
    return rows.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for sql, name in zip(distance_exprs, aliases))
    ).selectExpr(
        *keep_cols,
        f"{min_expr} AS _distance",
        f"int(array_position(array({', '.join(aliases)}), {min_expr})) - 1 AS _slot",
    )


def with_nearest_centroid(
    rows: DataFrame,
    features: Sequence[str],
    models: Mapping[int, np.ndarray],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``with_min_distance`` to each row for each of a small set of models, keyed by run id.

    Also returns the run id as ``_run`` and the features as ``_x0``, ``_x1``, ... (NaN for null). The models
    are passed as one constant array instead of separate literals in the expression, so the generated code is
    identical across iterations and is compiled only once.
    """
    k = max(map(len, models.values()))
    axes = range(len(features))
    point_cols = [f"_x{axis}" for axis in axes]
    centroid_cols = [[f"_c{i}_{axis}" for axis in axes] for i in range(k)]

    def build_model_struct(run_id: int, model: np.ndarray) -> str:
        # Pad smaller models with their last centroid. Ties go to the lowest index, so padding is never selected.
        padded = np.pad(model, ((0, k - len(model)), (0, 0)), mode="edge")
        return f"struct({run_id}, {', '.join(map(literal, padded.flat))})"

    exploded_df = rows.selectExpr(
        *keep_cols,
        *(
            f"coalesce(double({quoted(name)}), double('NaN')) AS {alias}"
            for name, alias in zip(features, point_cols)
        ),
        f"""inline(array({", ".join(build_model_struct(run_id, model) for run_id, model in models.items())}))
            AS (_run, {", ".join(name for cols in centroid_cols for name in cols)})""",
    )
    return with_min_distance(
        exploded_df,
        [squared_distance_sql(point_cols, cols) for cols in centroid_cols],
        [*keep_cols, "_run", *point_cols],
    )


def assign_nearest(
    rows: DataFrame, features: Features, centroids: Centroids
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and squared ``distance``, breaking ties by lowest id.

    Rows with a null, NaN or infinite feature get cluster 0 and a null distance. Supports streaming DataFrames.
    """
    validate_feature_dimensions(features, centroids)
    keep_cols = _quoted_columns_except(rows, "cluster_id", "distance")
    if not fits_sql_term_limit(features, len(centroids)):
        return assign_two_nearest(rows, features, centroids).select(
            *keep_cols, "cluster_id", "distance"
        )
    is_invalid = f"isnan({' + '.join(f'(_x{axis} - _x{axis})' for axis in range(len(features)))})"
    label = f"if({is_invalid}, {UNASSIGNED}, coalesce(get({array_literal(centroids.ids)}, _slot), {UNASSIGNED}))"
    # Use a generator so predicate pushdown cannot inline the whole search expression into downstream filters.
    return with_nearest_centroid(
        rows, features, {0: centroids.points}, keep_cols
    ).selectExpr(
        *keep_cols,
        f"inline(array(struct({label}, if({is_invalid}, NULL, _distance)))) AS (cluster_id, distance)",
    )


def assign_two_nearest(
    rows: DataFrame, features: Features, centroids: Centroids
) -> DataFrame:
    """Add the ``assign_nearest`` columns plus ``second_id`` and ``second_distance``, for a model of any size."""
    validate_feature_dimensions(features, centroids)
    ids = np.array(centroids.ids)
    centres = centroids.points
    n_dims = centres.shape[1]
    output_cols = ("cluster_id", "distance", "second_id", "second_distance")

    @F.arrow_udf(
        "cluster_id BIGINT, distance DOUBLE, second_id BIGINT, second_distance DOUBLE"
    )
    def assign_batch(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        indices = np.zeros((len(vectors), 2), dtype=np.int64)
        distances = np.zeros((len(vectors), 2))
        indices[is_valid], distances[is_valid] = find_two_nearest(
            as_matrix(vectors.drop_null(), n_dims), centres
        )
        second_is_null = ~is_valid | (len(ids) < 2)
        columns = [
            pa.array(np.where(is_valid, ids[indices[:, 0]], UNASSIGNED)),
            pa.array(distances[:, 0], mask=~is_valid),
            pa.array(ids[indices[:, 1]], mask=second_is_null),
            pa.array(distances[:, 1], mask=second_is_null),
        ]
        return pa.StructArray.from_arrays(columns, output_cols)

    valid_vector = F.when(
        is_finite_vector("_vector") & (F.size("_vector") == n_dims), F.col("_vector")
    )
    keep_cols = _quoted_columns_except(rows, *output_cols)
    return (
        rows.selectExpr(
            *keep_cols, f"explode(array({vector_sql(features)})) AS _vector"
        )
        .withColumn("_found", assign_batch(valid_vector))
        .selectExpr(*keep_cols, "inline(array(_found))")
    )


def attach_centroid(
    df: DataFrame, centroids: Centroids, coord_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join the centroids on ``cluster_id``, adding their coordinates as ``coord_cols``."""
    return df.join(
        F.broadcast(centroids.to_frame(df.sparkSession, coord_cols)), "cluster_id", how
    )


def find_nearest_rows(
    rows: DataFrame, features: Features, centroids: Centroids, key_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` nearest rows per centroid, ranked as ``near_rank``; ties go to the lowest ``key_col``.

    Features must be finite. Each task maintains a running top-N, so only ``top_n`` rows per task and centroid
    are shuffled.
    """
    validate_feature_dimensions(features, centroids)
    ids = np.array(centroids.ids)
    centres = centroids.points

    def select_top_n(distances: np.ndarray, keys: np.ndarray) -> np.ndarray:
        kth = min(top_n, len(keys)) - 1
        indices = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
        return indices[np.lexsort((keys[indices], distances[indices]))[:top_n]]

    def find_nearest_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates, top_indices = [], []
        for batch in batches:
            table = pa.concat_batches([*candidates, batch])
            points, keys = as_matrix(table["_vector"], centres.shape[1]), np.asarray(
                table[key_col]
            )
            top_indices = [
                select_top_n(squared_distances(points, centre[None])[:, 0], keys)
                for centre in centres
            ]
            candidates = [table.take(np.unique(np.concatenate(top_indices)))]
        for id_, centre, indices in zip(ids, centres, top_indices):
            result = (
                table.take(indices)
                .drop_columns("_vector")
                .append_column("cluster_id", np.full(len(indices), id_))
            )
            yield result.append_column(
                "distance", squared_distances(points[indices], centre[None])[:, 0]
            )

    keep_cols = _quoted_columns_except(rows, "cluster_id", "distance")
    schema = rows.selectExpr(*keep_cols, "0L AS cluster_id", "0D AS distance").schema
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy("distance", quoted(key_col))
    )
    return (
        rows.selectExpr(*keep_cols, f"{vector_sql(features)} AS _vector")
        .mapInArrow(find_nearest_in_partition, schema)
        .withColumn("near_rank", rank)
        .filter(f"near_rank <= {top_n}")
    )


def _quoted_columns_except(rows: DataFrame, *excluded_cols: str) -> list[str]:
    return [quoted(name) for name in rows.columns if name not in excluded_cols]
