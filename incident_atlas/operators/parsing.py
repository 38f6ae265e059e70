"""Parse raw lines of the form ``<date> hh:mm:ss AM|PM,<category>,<place>,<community>`` into typed incidents.

Each line is classified as *kept* (valid), *filtered* (not exactly four fields) or *malformed* (four fields, but one
cannot be parsed). Filtered lines are expected. Malformed lines suggest a corrupt export, so jobs can fail on them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.clock import to_24_hour
from incident_atlas.functions.fields import split_pieces, parse_strict_int
from incident_atlas.functions.sql import prevent_pushdown, exprs

# Timestamp, category, place and community.
FIELD_COUNT = 4
STATUSES = ("filtered", "malformed", "kept")
LINE_COUNTS = ("n_read", *(f"n_{status}" for status in STATUSES))


class MalformedLineError(ValueError):
    """Raised in strict mode when a line has four fields but cannot be parsed."""


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` on commas into a ``fields`` array column."""
    return lines.withColumn("fields", split_pieces("line", ","))


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Return the lines that have exactly four fields, with ``fields`` added."""
    return lines.withColumn(
        "fields", prevent_pushdown(split_pieces("line", ","))
    ).filter(f"size(fields) = {FIELD_COUNT}")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse each ``line`` of a batch or streaming DataFrame without a shuffle.

    Adds ``n_fields``, ``line_status`` and ``reason`` (null for valid lines), and the incident's
    ``time_of_day``, ``category`` and ``area`` (null for rejected lines).
    """
    reject_reason = F.expr(
        f"""CASE WHEN NOT size(fields) <=> {FIELD_COUNT} THEN 'field_count'
                 WHEN size(_stamp) < 3 OR size(_clock) < 3 OR _hour IS NULL THEN 'clock'
                 WHEN _area IS NULL THEN 'area'
                 WHEN fields[1] = '' THEN 'category' END"""
    )
    status_sql = "CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'field_count' THEN 'filtered' ELSE 'malformed' END"
    return (
        split_fields(lines)
        .withColumn("_stamp", split_pieces("get(fields, 0)", " "))
        .withColumn("_clock", split_pieces("get(_stamp, 1)", ":"))
        .withColumns(
            {
                "_hour": parse_strict_int("get(_clock, 0)"),
                "_area": parse_strict_int("get(fields, 3)"),
            }
        )
        .withColumn("reason", prevent_pushdown(reject_reason))
        .withColumns(
            {
                "n_fields": F.size("fields"),
                "line_status": F.expr(status_sql),
                "time_of_day": F.when(
                    F.isnull("reason"), to_24_hour("_clock", "_hour", "get(_stamp, 2)")
                ),
                "category": F.expr("if(reason IS NULL, fields[1], NULL)"),
                "area": F.expr("if(reason IS NULL, _area, NULL)"),
            }
        )
        .drop("fields", "_stamp", "_clock", "_hour", "_area")
    )


def kept(classified_df: DataFrame) -> DataFrame:
    """Return the classified lines that contain a valid incident."""
    return classified_df.filter("line_status = 'kept'")


def filter_rejected(classified_df: DataFrame) -> DataFrame:
    """Return the classified lines whose status is ``filtered`` or ``malformed``."""
    return classified_df.filter("line_status != 'kept'")


def parse_incidents(lines: DataFrame) -> DataFrame:
    """Parse each valid line into an incident. Input columns other than ``line`` are preserved."""
    return kept(classify_lines(lines)).drop("line", "n_fields", "line_status", "reason")


def line_counts(weight: str = "1") -> list[Column]:
    """Build aggregates for the total and per-status line counts, weighting each row by ``weight``."""
    return exprs(
        f"coalesce(sum({weight}), 0) AS n_read",
        *(
            f"coalesce(sum({weight}) FILTER (WHERE line_status = '{status}'), 0) AS n_{status}"
            for status in STATUSES
        ),
    )


def validate_files(
    lines: DataFrame, order_col: str = "row_id", *, strict: bool = False
) -> DataFrame:
    """Return each file's line counts, whether it passes strict validation, and its first malformed line.

    With ``strict``, a malformed line raises ``MalformedLineError`` instead.
    """
    if strict:
        require_well_formed(lines, order_col)
    first_bad = f"min(if(line_status = 'malformed', struct({order_col} AS position, reason, line), NULL)) AS first_bad"
    return (
        classify_lines(lines)
        .selectExpr(
            "file_name",
            order_col,
            "line_status",
            "reason",
            "if(line_status = 'malformed', line, NULL) AS line",
        )
        .groupBy("file_name")
        .agg(*line_counts(), F.expr(first_bad))
        .selectExpr(
            "file_name",
            *LINE_COUNTS,
            "n_malformed = 0 AS accepted",
            f"first_bad.position AS first_bad_{order_col}",
            "first_bad.reason AS first_bad_reason",
            "first_bad.line AS first_bad_line",
        )
    )


def require_well_formed(lines: DataFrame, order_col: str = "row_id") -> None:
    """Raise ``MalformedLineError`` if any line is malformed, reporting the first one by ``order_col``."""
    malformed_df = classify_lines(lines).filter("line_status = 'malformed'")
    first_bad = malformed_df.select(*lines.columns, "reason").orderBy(order_col).first()
    if first_bad is not None:
        location = ", ".join(
            f"{name} {first_bad[name]}" for name in lines.columns if name != "line"
        )
        raise MalformedLineError(
            f"unreadable {first_bad.reason} at {location}: {first_bad.line!r}"
        )
