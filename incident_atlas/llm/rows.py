"""Join narrow decision rows back to their documents, so that text is shuffled only once, in the final step."""

from pyspark.sql import DataFrame

_JSON_TIMESTAMP_OPTIONS = """map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',
                      'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""
_METADATA_JSON_SQL = (
    f"to_json(struct(text IS NULL, * EXCEPT (text)), {_JSON_TIMESTAMP_OPTIONS})"
)
# 128-bit hash of all column values. Stable across scans, even when ids are null or duplicated.
ROW_KEY = f"unhex(left(sha2(concat({_METADATA_JSON_SQL}, coalesce(string(text), '')), 256), 32))"


def join_documents(decisions_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``decisions_df`` to ``docs`` on ``row_key``, adding the matching row as the struct column ``document``.

    Identical rows are deduplicated before the shuffle to avoid hot keys, and the join reuses that shuffle.
    """
    deduplicated_df = (
        docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS document")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY row_key ORDER BY row_key) AS repeat"
        )
        .filter("repeat = 1")
    )
    return deduplicated_df.drop("repeat").join(decisions_df, "row_key")


def select_kept_documents(decisions_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each row of ``decisions_df`` where ``kept`` is true."""
    return join_documents(decisions_df.filter("kept").select("row_key"), docs).select(
        "document.*"
    )
