"""Helpers for building small DataFrames and comparing results with each other and with DuckDB."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from incident_atlas.operators.frames import create_small_dataframe


def frame(spark: SparkSession, records: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, (dict(zip(struct_type.names, values)) for values in records), struct_type
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that tiny floating-point differences do not change the order."""

    def sort_key(row: tuple) -> list:
        return [repr(v) for v in row if not isinstance(v, float)] + [
            f"{v:.6g}" for v in row if isinstance(v, float)
        ]

    return sorted(records, key=sort_key)


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_close(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all part files in a Spark output directory."""
    return sorted(
        line.decode()
        for part in folder.glob("part-*")
        for line in part.read_bytes().splitlines()
    )


def snapshot_folder(folder: Path) -> dict[Path, tuple[bytes, int]]:
    """Map every file under a directory to its contents and modification time."""
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }
