"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class QueryResult(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list


def collect(df: DataFrame) -> QueryResult:
    return QueryResult(df.dtypes, df.collect())


def run_sql(sql: str, folder: str) -> QueryResult:
    """Run a SQL query in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return QueryResult(list(zip(relation.columns, types)), relation.fetchall())


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: Iterable | DataFrame, expected: Iterable | DataFrame
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    counts = f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right} ({counts})"
    assert len(actual) == len(expected), counts


def assert_matches_sql(result: QueryResult, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert (
        result.columns == expected.columns
    ), f"{result.columns} are not {expected.columns}"
    assert_same_rows(result.rows, expected.rows)
