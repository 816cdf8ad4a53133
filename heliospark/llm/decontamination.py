"""Detect documents that contain benchmark items, either verbatim or with minor edits.

The benchmark items are the query set and are indexed in fixed-size blocks. Each index is sent to
every task and documents are searched map-side, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat

from heliospark.folders import materialize
from heliospark.llm.corpus import batch_function, text_bytes
from heliospark.llm.edit_search import ItemIndex, MatchTolerance

_BLOCK_BYTES = 2 << 20
_MATCHES_SCHEMA = "array<struct<item_id: long, edits: long, end_word: long>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add or replace a ``matches`` column listing the benchmark items found in each document.

    Each match has the benchmark ``item_id``, the minimum word-level edit distance (``edits``) to
    a passage of the document, and the ``end_word`` of that passage. Matching ignores case and
    ASCII punctuation. Every match is verified, and verbatim matches are never missed.

    Documents and items that are null or have no words never match. Duplicate items count once.
    Rows are searched independently, regardless of their other columns, and either input may be
    empty. ``block_bytes`` limits the amount of item text per index.
    """
    df = docs.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block_idx, matches in enumerate(
        _iter_match_columns(benchmark, tolerance, block_bytes)
    ):
        # Materialize between blocks so that each task holds only one index at a time.
        df = materialize(df) if block_idx else df
        df = df.withColumn("matches", concat("matches", matches))
    return df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which ``find_benchmark_items`` finds a match, preserving all columns."""
    for block_idx, matches in enumerate(
        _iter_match_columns(benchmark, tolerance, block_bytes)
    ):
        docs = (materialize(docs) if block_idx else docs).where(F.size(matches) == 0)
    return docs


def _iter_match_columns(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that finds its items in ``text``."""
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        index = ItemIndex(*zip(*block), tolerance)
        search_udf = batch_function(
            benchmark.sparkSession, lambda index=index: index.search, _MATCHES_SCHEMA
        )
        yield search_udf(text_bytes())


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    block, size = [], 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(item.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    if block:
        yield block
