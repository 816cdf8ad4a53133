"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
        scan = f"read_parquet('{file_pattern}', hive_partitioning = false)"
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
    return connection


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as the query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a canonical order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, tolerating floating-point error caused by summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (0,) if isinstance(value, float) else (1, value is None, value) for value in row
    ]
    return non_float_key, [round(value, 5) for value in row if isinstance(value, float)]
