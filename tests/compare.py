"""Helpers for comparing Spark results with DuckDB results and hand-computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps in UTC regardless of system zone."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in _as_arrow(df).columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"first difference:\n  found  {actual_row}\n  wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> int:
    """Assert that ``df`` matches the DuckDB query's schema and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = _as_arrow(df)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_rows(expected))
    return actual.num_rows


def _as_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors do not misalign matching rows."""
    exact_key = tuple(
        (value is None, 0 if isinstance(value, float) else value) for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
