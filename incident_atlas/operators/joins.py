"""Join helpers that broadcast based on measured size and handle key skew by salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import literal, quoted

BROADCAST_BYTES = 64 * 2**20
# A key is hot if it may account for at least 1/SALTS of all rows. One scan finds these keys, at most SALTS of them.
SALTS = 1024


def with_join_hint(table: DataFrame, table_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the threshold, or a sort-merge hint otherwise."""
    return F.broadcast(table) if table_bytes <= BROADCAST_BYTES else table.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    table_bytes: int,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per join key.

    The join keys must have the same types on both sides. ``table_bytes`` is the caller's size estimate, such as the
    row count times a fixed row width. A small table is broadcast. A large one uses a sort-merge join in which each
    hot key, including null, is salted with a hash of the ``spread_by`` column to distribute its rows across tasks.
    """
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(on), how)

    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    [hot_keys] = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], 1 / SALTS).first()
    )
    salt_count = f"if({key_hash} IN ({', '.join(['NULL', *map(literal, hot_keys)])}), {SALTS}, 1)"
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({quoted(spread_by)}), {salt_count}) AS _salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
