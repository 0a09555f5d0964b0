"""Helpers for comparing a job's output with the result of its SQL definition in DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.definitions import render_definition
from martwright.sources.schemas import SCHEMAS
from tests.shop import sort_nulls_last


def query(source_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def compute_expected(name: str, source_dir: str | Path) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return query(source_dir, render_definition(name))


def assert_matches_expected(
    result_df: DataFrame, name: str, source_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the schema and rows of the named SQL definition."""
    assert_same_table(result_df.toArrow(), compute_expected(name, source_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and float rounding errors."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def base_type_name(data_type: pa.DataType) -> str:
        return str(data_type).partition("[")[0].removeprefix("large_")

    return [(field.name, base_type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return sort_nulls_last(
        zip(*[map(strip_timezone, column.to_pylist()) for column in table.columns])
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13)
    return found == wanted
