"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.schemas import INPUT_TABLES


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect(config={"threads": 4})
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    dtypes = [
        naive_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = _strip_timezones(table.select(columns) if columns else table)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _strip_timezones(actual).schema == _strip_timezones(expected).schema
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def sql_result(sql: str, data_dir: Path | str) -> pa.Table:
    """Run ``sql`` against the snapshot in DuckDB and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: Path | str
) -> None:
    """Assert that ``result`` matches the output of running ``sql`` against the snapshot."""
    assert_same_table(result, sql_result(sql, data_dir))
