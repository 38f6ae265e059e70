"""Distance calculations and finiteness checks for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the squared Euclidean distance, summing dimensions in the given order without weights or scaling."""
    return F.expr(squared_distance_sql(left, right))


def squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Return ``squared_distance`` as a SQL string, for use inside a larger expression."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def all_finite(values: Sequence[str]) -> Column:
    """Return true if no value is null, NaN or infinite; otherwise false or null."""
    return F.expr(" AND ".join(_is_finite_sql(value) for value in values))


def is_finite_vector(vector: str) -> Column:
    """Return true for a non-empty array of finite numbers; otherwise false or null.

    NaN sorts above every number, so checking the minimum and maximum covers all non-null elements. Nulls are
    detected by ``array_contains``, which returns null rather than false if the array contains one.
    """
    bounds_check = f"{_is_finite_sql(f'array_min({vector})')} AND {_is_finite_sql(f'array_max({vector})')}"
    return F.expr(f"{bounds_check} AND NOT array_contains({vector}, float('NaN'))")


def _is_finite_sql(value: str) -> str:
    return f"abs(double({value})) < double('Infinity')"
