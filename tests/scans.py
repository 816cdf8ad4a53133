"""Helpers for checking what a query reads at runtime, rather than relying on its query plan."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame


def get_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Run a single-scan query with no shuffle and return the scan's file and output row counts."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block neither reads nor overwrites them."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in contents.items():
        assert file.read_bytes() == b"not Parquet"
        file.write_bytes(content)
