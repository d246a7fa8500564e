"""Helpers for comparing results as multisets of rows, with NaN equality and a floating-point tolerance."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lanewise.sources.datasets import INPUT_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _normalise_value(value):
    """Make a value sortable and comparable by converting containers to tuples and null and NaN to sentinels."""
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_normalise_value, value)))
    if isinstance(value, datetime.datetime):
        return (1, value.astimezone(datetime.UTC))
    return (1, value)


def _values_match(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and (a == b or all(map(_values_match, a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    row_lists = [
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(_normalise_value, rows)) for rows in row_lists
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> int:
    """Assert that column names, column order and values match the query's output; return the row count."""
    expected = run_sql(query, data_dir)
    compared_columns = [
        name
        for name in result.schema.names
        if name != "timestamp" or name in expected.column_names
    ]
    assert compared_columns == expected.column_names
    assert_same_rows(collect_rows(result, *compared_columns), collect_rows(expected))
    return expected.num_rows


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: str | Path) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))
