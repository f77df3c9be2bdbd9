"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from weftworks.cross_check import build_duckdb_sql


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named cross-check query in DuckDB and return its rows as dicts."""
    with connect(data_dir) as connection:
        return connection.sql(build_duckdb_sql(query_name)).to_arrow_table().to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(build_duckdb_sql(query_name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(left, right)
    )
