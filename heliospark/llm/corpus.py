"""Shared Spark helpers for reading text, running Arrow kernels and saving intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, pmod, xxhash64
from pyspark.sql.types import DataType

from heliospark.folders import ScratchSpace

BROADCAST_ROWS_SETTING = "spark.heliospark.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchSpace):
    """Scratch space that cleans up each step's shuffle files as soon as its result is saved."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._settings = spark.conf
        self._cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)

    def __enter__(self) -> Workspace:
        self._settings.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._settings.set(_SHUFFLE_CLEANUP_SETTING, self._cleanup)
        self.close()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB, unless the session already configures a limit.

    The kernels allocate several 64-bit values per input byte, so Spark's default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 << 20))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null ID."""
    use_small_batches(docs.sparkSession)
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return df.where(col("doc_id").isNotNull())


def batch_function(
    spark: SparkSession,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: DataType | str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds a kernel once per task and applies it to each batch."""
    use_small_batches(spark)

    @arrow_udf(return_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield kernel(batch)

    return run_kernel


def join_by_size(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Use a broadcast join if ``lookup`` is within the row limit, otherwise a sort-merge join.

    ``lookup`` should already be materialized and have only a few numeric columns.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return df.join(
        lookup.hint("broadcast" if lookup.count() <= limit else "merge"), key, how
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized IDs on ``doc_id``, preserving column order."""
    return join_by_size(docs, excluded_ids, "doc_id", "left_anti").select(docs["*"])


def compute_num_groups(
    spark: SparkSession, total_size: int | None, group_size: int
) -> int:
    """Return the group count for a target ``group_size``, at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((total_size or 0) / group_size), num_partitions)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys into ``[0, num_buckets)``, so that retries assign rows to the same buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds == fold``; false for a null ID."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
