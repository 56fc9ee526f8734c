"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "log_files",
    "log_lines",
    "delimited_lines",
    "page_views",
    "hourly_views",
    "view_corrections",
)


def run_duckdb(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
):
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(query, data_dir)
    actual_types = _column_types(actual)
    expected_types = _column_types(expected)
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_same_rows(actual, expected)


def list_data_files(folder: Path) -> list[Path]:
    """Recursively list the Spark part files under `folder`, sorted by path."""
    return sorted(folder.rglob("part-*"))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return float(f"{value:.6g}")
        return repr(value) if isinstance(value, (dict, list)) else value

    return [() if value is None else (to_sortable(value),) for value in row]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]
