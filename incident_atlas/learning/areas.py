"""Impute missing community area numbers from coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import POSITION_COLUMNS, filter_located
from incident_atlas.operators.frames import cached, checkpoint_dataframe
from incident_atlas.operators.joins import lookup
from incident_atlas.operators.sampling import held_out

# A grid square's vote is used only if one area has a strict majority and at least this many incidents.
MIN_VOTES = 3

_SQUARE_KEY = ["square_east", "square_north"]
_SQUARE_BYTES = 40
# Maps any 32-bit area number to a positive centroid id, preserving order.
_ID_OFFSET = 2**31 + 1


def impute_areas(
    incidents: DataFrame, squares_per_km: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``area``, ``is_test``, ``predicted_area`` and ``filled_area`` for each incident with coordinates.

    Grid squares with enough data use a majority vote, which handles boundaries of any shape. The rest fall back
    to the area with the nearest centroid. ``filled_area`` is ``area`` if present, otherwise the prediction.
    """
    grid_exprs = (
        f"floor({axis} * {squares_per_km}) AS {name}"
        for axis, name in zip(POSITION_COLUMNS, _SQUARE_KEY)
    )
    located = filter_located(incidents).selectExpr(
        "incident_id", "area", *POSITION_COLUMNS, *grid_exprs
    )
    has_area = F.isnotnull("area")
    located = located.withColumn(
        "is_test",
        has_area & held_out("incident_id", seed, among=located.filter(has_area)),
    )

    counts = (
        located.filter("area IS NOT NULL AND NOT is_test")
        .groupBy(*_SQUARE_KEY, "area")
        .agg(
            *exprs(
                "count(*) AS n",
                *(f"sum({axis}) AS {axis}" for axis in POSITION_COLUMNS),
            )
        )
    )
    with cached(counts):
        if counts.isEmpty():
            raise ValueError(
                "there are no located incidents with a community to learn from"
            )
        means = counts.groupBy(F.expr(f"area + {_ID_OFFSET}L AS cluster_id")).agg(
            *exprs(*(f"sum({axis}) / sum(n) AS {axis}" for axis in POSITION_COLUMNS))
        )
        centroids = Centroids.from_frame(means, POSITION_COLUMNS)
        votes = checkpoint_dataframe(
            counts.groupBy(_SQUARE_KEY)
            .agg(
                *exprs(
                    "max_by(area, n) AS majority",
                    f"max(n) >= {MIN_VOTES} AND 2 * max(n) > sum(n) AS clear",
                )
            )
            .filter("clear")
        )

    joined = lookup(
        located,
        votes,
        _SQUARE_KEY,
        table_bytes=votes.count() * _SQUARE_BYTES,
        spread_by="incident_id",
    )
    fallback_predictions = assign_nearest(
        joined.filter("majority IS NULL"), POSITION_COLUMNS, centroids
    )
    columns = ("incident_id", "area", "is_test")
    return (
        joined.filter("majority IS NOT NULL")
        .selectExpr(*columns, "majority AS predicted_area")
        .union(
            fallback_predictions.selectExpr(
                *columns, f"int(cluster_id - {_ID_OFFSET}L)"
            )
        )
        .selectExpr("*", "coalesce(area, predicted_area) AS filled_area")
    )
