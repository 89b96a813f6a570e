"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("bronze_events", "topic_records", "silver_windows", "producer_events")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared approximately."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert actual_table.column_names == expected_table.column_names
    assert list(map(_type_name, actual_table.schema.types)) == list(
        map(_type_name, expected_table.schema.types)
    )
    assert_rows(actual_table, to_tuples(expected_table))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the row order."""
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [(value is None, str(value)) for value in non_floats], floats
