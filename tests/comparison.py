"""Helpers for comparing results with each other and with DuckDB queries on the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.definitions import with_common_ctes
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.tables import TableArea

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the common CTEs and return its rows as tuples."""
    return connect(data_dir).sql(with_common_ctes(query)).fetchall()


def fetch_records(data_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the common CTEs and return its rows as dicts."""
    relation = connect(data_dir).sql(with_common_ctes(query))
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def snapshot(area: TableArea) -> dict[str, list[tuple]]:
    """Collect the rows of every published table in ``area``, keyed by table name."""
    return {name: rows(table) for name, table in area.tables().items()}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as sorted tuples with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point noise cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal ignoring order, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    relation = connect(data_dir).sql(query)
    types = [str(dtype).lower() for dtype in relation.types]
    schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, types)
    ]
    assert result_df.dtypes == schema, f"{result_df.dtypes} != {schema}"
    assert_same_rows(result_df.collect(), relation.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
