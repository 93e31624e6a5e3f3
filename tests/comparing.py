"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forecourt import crosscheck

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def stated(folder: str, query_name: str) -> list[dict]:
    """Run the named DuckDB reference query and return its rows as dicts."""
    with connect(folder) as connection:
        result = connection.sql(crosscheck.build_query(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(map(_is_close, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_same_values(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and numeric type differences."""

    def cast_numbers_to_float(rows: Iterable[tuple]) -> list[list]:
        return [
            [float(value) if type(value) in (int, Decimal) else value for value in row]
            for row in rows
        ]

    assert_same_rows(cast_numbers_to_float(actual), cast_numbers_to_float(expected))


def assert_matches_statement(result: DataFrame, folder: str, query_name: str) -> None:
    """Assert that `result` has the same columns, types and rows as the named DuckDB reference query."""
    with connect(folder) as connection:
        expected = connection.sql(crosscheck.build_query(query_name))
        types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} against {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
