"""Helpers for comparing DataFrames with DuckDB results computed from the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cambist import schemas


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and unordered rows match the SQL result, doubles to nine digits."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order; doubles are compared to nine digits and NaN equals NaN."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timezone-aware timestamps in UTC."""
    return sorted(_to_rows(df.select(*columns or df.columns).toArrow()), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type) and column.type.tz:
            naive_timestamps = column.cast(pa.timestamp("us")).to_pylist()
            return [value and value.replace(tzinfo=UTC) for value in naive_timestamps]
        return column.to_pylist()

    return list(zip(*map(to_python_values, table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares floats last, so rounding errors do not change the row order."""
    exact_keys = [
        (
            ""
            if isinstance(v, float)
            else v.isoformat() if isinstance(v, datetime) else _to_sortable_string(v)
        )
        for v in row
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _to_sortable_string(value: object) -> str:
    return f"{value + 2**63:020d}" if isinstance(value, int) else repr(value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
