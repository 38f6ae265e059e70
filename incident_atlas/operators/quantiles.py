"""Compute exact order statistics per group without sorting the group's rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.centroids import MAX_COORDINATES
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.frames import collect_bounded, create_small_dataframe

BUCKETS = 2**14

# A bracket is a group's search interval [low, high]. It spans n_rows rows, and rank is the target's position within it.
_BRACKET_SCHEMA = "group_id BIGINT, low DOUBLE, high DOUBLE, n_rows BIGINT, rank BIGINT"
_BUCKET_AGGREGATES = (
    "min(value) AS low",
    "max(value) AS high",
    "count(*) AS n_rows",
    "sum(weight) AS weight",
)


def find_values_at_rank(
    df: DataFrame,
    by: str,
    value: str,
    rank_fn: Callable[[int], int],
    *,
    weight: str = "1",
) -> dict[int, float]:
    """Return each group's ``value`` at rank ``rank_fn(n)``, from 1 to n, where n is the group's total weight.

    Group keys must be integers and values must be finite. Each iteration builds a histogram of the values in the
    group's bracket and narrows the bracket to the bucket containing the target rank. A bracket of identical values
    converges immediately, regardless of its size. ``df`` is scanned once per iteration, usually three or four times,
    so it should be cached.
    """
    values = df.selectExpr(
        f"bigint({by}) AS group_id", f"double({value}) AS value", f"{weight} AS weight"
    )
    # The groups are a model's clusters, so the broadcast brackets use the same size limit as the model.
    bounds = collect_bounded(
        values.groupBy("group_id").agg(*exprs(*_BUCKET_AGGREGATES)),
        MAX_COORDINATES,
        "groups",
    )
    brackets, results = [
        row.asDict() | {"rank": rank_fn(row.weight)} for row in bounds
    ], {}
    while brackets:
        results |= {
            bracket["group_id"]: bracket["low"]
            for bracket in brackets
            if bracket["low"] == bracket["high"]
        }
        brackets = _narrow_brackets(
            values,
            [bracket for bracket in brackets if bracket["group_id"] not in results],
        )
    return results


def _narrow_brackets(values: DataFrame, brackets: list[dict]) -> list[dict]:
    """Narrow each bracket to the histogram bucket that contains its target rank.

    The window runs over buckets, not rows. Brackets with at most ``BUCKETS`` rows use one bucket per distinct value.
    """
    if not brackets:
        return []
    bucket_sql = f"if(n_rows <= {BUCKETS}, value, floor((value - low) / (high - low) * {BUCKETS})) AS bucket"
    target_buckets = (
        values.join(
            F.broadcast(
                create_small_dataframe(values.sparkSession, brackets, _BRACKET_SCHEMA)
            ),
            "group_id",
        )
        .filter("value BETWEEN low AND high")
        .groupBy("group_id", "rank", F.expr(bucket_sql))
        .agg(*exprs(*_BUCKET_AGGREGATES))
        .withColumn(
            "rank",
            F.expr(
                "rank + weight - sum(weight) OVER (PARTITION BY group_id ORDER BY bucket)"
            ),
        )
        .filter("rank BETWEEN 1 AND weight")
    )
    return [row.asDict() for row in target_buckets.collect()]
