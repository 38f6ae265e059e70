"""Helpers for writing Spark SQL expressions safely."""

import math
from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, so that ``agg`` can be used like ``selectExpr``."""
    return [F.expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal that round-trips exactly. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, Integral):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array_literal(values: Iterable[str | int | float]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def prevent_pushdown(column: Column) -> Column:
    """Wrap a column to block predicate pushdown without changing its value.

    Pushing a filter through a projection inlines the projected expression everywhere the filter references it.
    A filter cannot be pushed below the generator that produces its input, so an expensive expression runs only once.
    """
    return F.explode(F.array(column))
