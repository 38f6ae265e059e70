"""Encode incidents as numeric features and aggregate duplicate incidents into weighted rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions import encoders
from incident_atlas.functions.clock import SECONDS_PER_DAY, seconds_of_day
from incident_atlas.functions.sql import prevent_pushdown, exprs, literal, quoted
from incident_atlas.functions.vectors import all_finite

# Column names for the three encoded dimensions and the two spatial dimensions, aligned by position.
ATTRIBUTES = ("time_of_day", "category", "area")
FEATURES = ("f_time", "f_category", "f_area")
SUM_COLUMNS = ("sum_time", "sum_category", "sum_area")
CENTROID_COLUMNS = ("c_time", "c_category", "c_area")
POSITION_COLUMNS = ("east_km", "north_km")
SPATIAL_CENTROID_COLUMNS = ("c_east", "c_north")
CYCLIC_TIME_COLUMNS = ("clock_cos", "clock_sin")


def featurize(incidents_df: DataFrame) -> DataFrame:
    """Add three feature columns: a hash of the time string, a byte sum of the category, and the community number.

    A null attribute makes only its own feature null.
    """
    time_cols = ["_time"]
    category_cols = ["_category0", "_category1", "_category2"]
    word_cols = {
        name: encoders.extract_word("time_of_day", index)
        for index, name in enumerate(time_cols)
    }
    word_cols |= {
        name: encoders.extract_word("category", index)
        for index, name in enumerate(category_cols)
    }
    time_fast_path = F.when(
        encoders.fits_words("time_of_day", len(time_cols)),
        encoders.hash_code_of_words(time_cols),
    )
    category_fast_path = F.when(
        encoders.fits_words("category", len(category_cols)),
        encoders.byte_sum_of_words(category_cols),
    )
    encoded_cols = (
        time_fast_path.otherwise(encoders.hash_code("time_of_day")),
        category_fast_path.otherwise(encoders.byte_sum("category")),
        F.expr("area"),
    )
    feature_cols = {
        name: col.cast("double") for name, col in zip(FEATURES, encoded_cols)
    }
    return (
        incidents_df.withColumns(word_cols).withColumns(feature_cols).drop(*word_cols)
    )


def filter_complete(incidents_df: DataFrame) -> DataFrame:
    """Return incidents whose three attributes, and therefore all three features, are non-null."""
    return incidents_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES)
    )


def filter_finite(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return rows in which none of ``feature_cols`` is null, NaN or infinite."""
    return df.filter(all_finite([quoted(name) for name in feature_cols]))


def filter_located(incidents_df: DataFrame) -> DataFrame:
    """Return incidents with finite map coordinates."""
    return filter_finite(incidents_df, POSITION_COLUMNS)


def count_distinct_incidents(
    incidents_df: DataFrame, *group_cols: str, first: str | None = None
) -> DataFrame:
    """Return one encoded row per distinct incident (and ``group_cols``), with its occurrence count ``n``.

    Times, categories and communities repeat heavily, so the result is far smaller than a large input. Each
    distinct incident is encoded once, and iterative jobs run over the result with ``n`` as the weight. If
    ``first`` names an ID column, its minimum is added as ``first_id`` for breaking ties by input order.
    """
    agg_exprs = ["count(*) AS n", *([f"min({first}) AS first_id"] if first else [])]
    return featurize(
        incidents_df.groupBy(*group_cols, *ATTRIBUTES).agg(*exprs(*agg_exprs))
    )


def add_cyclic_time_features(incidents_df: DataFrame, radius: float) -> DataFrame:
    """Add a cosine/sine encoding of the time of day, so 23:59 is close to midnight. Invalid times yield nulls.

    ``radius`` scales the encoding relative to other features: times 12 hours apart are at distance ``2 * radius``.
    """
    angle = f"{literal(2 * math.pi)} * _seconds / {SECONDS_PER_DAY}"
    cyclic_cols = {
        name: F.expr(f"{literal(radius)} * {fn}({angle})")
        for name, fn in zip(CYCLIC_TIME_COLUMNS, ("cos", "sin"))
    }
    seconds_df = incidents_df.withColumn(
        "_seconds", prevent_pushdown(seconds_of_day("time_of_day"))
    )
    return seconds_df.withColumns(cyclic_cols).drop("_seconds")
