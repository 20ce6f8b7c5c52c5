"""Helpers for checking Spark results against expected rows, DuckDB queries and statistical bounds."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from leadtime.ml.encoder import FeatureEncoder

# DuckDB's name for each Spark type that a job returns.
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<bigint>": "BIGINT[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would otherwise infer that isnan() is always false.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert [(name, SQL_TYPES[dtype]) for name, dtype in result.dtypes] == list(
            zip(expected.columns, map(str, expected.types))
        )
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} differs from {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact, rounded


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def get_fitted_values(encoder: FeatureEncoder) -> tuple:
    return sorted(encoder.levels.collect()), encoder.block_sizes, encoder.deviations


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each explicit hash repartition in the physical plan."""
    return list(
        map(
            int,
            re.findall(
                r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
                get_physical_plan(df),
            ),
        )
    )


def is_within_five_sigma(count: int, trials: int, probability: float) -> bool:
    """Return whether ``count`` is within five standard deviations of the binomial mean."""
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def compute_f05_score(counts: Row) -> float:
    """Compute the F0.5 score from a row of confusion counts."""
    return (
        5 * counts.tp / (5 * counts.tp + counts.fn + 4 * counts.fp)
        if counts.tp
        else 0.0
    )
