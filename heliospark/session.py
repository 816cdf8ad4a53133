"""Spark session builders and helpers for concurrent actions and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings or the session time zone.
RECOMMENDED_SETTINGS = {
    # Split join partitions skewed by high-volume sites, even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress about 10x in Parquet; base broadcast decisions on the uncompressed size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Small loads still produce one file per day, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The default codegen cache (100 entries) is too small to retain all classes between runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, file listing needs no Spark job and checkpoint files only need a simple rename.
_LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("heliospark")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Call ``build_session`` with local-mode settings for the given number of ``cores``."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        {**_LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def build_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session based on ``spark``'s settings that scans at most one file per task."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    settings = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": max_partition_bytes
    }
    new_session = spark.newSession()
    for name, value in settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before returning or raising, so a failed job leaves no writes running.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
