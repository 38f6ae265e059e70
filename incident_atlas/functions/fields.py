"""Splitting and number parsing for delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_pieces(text: str, separator: str) -> Column:
    """Split on ``separator`` (a comma, space or colon), ignoring quotes and dropping trailing empty fields.

    An empty string yields one empty field. A string containing only separators yields an empty array.
    """
    trimmed = f"trim(TRAILING '{separator}' FROM {text})"
    return F.expr(
        f"""CASE WHEN NOT endswith({text}, '{separator}') THEN split({text}, '{separator}')
                 WHEN {trimmed} = '' THEN array()
                 ELSE split({trimmed}, '{separator}') END"""
    )


def parse_strict_int(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, or return null. Whitespace is not allowed."""
    return F.expr(
        f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS INT), NULL)"
    )
