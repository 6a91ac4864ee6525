"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def plain(value):
    """Recursively convert Rows, dicts and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            map(plain, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(left, right):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an entire table as a list of dicts for brute-force checks."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
