"""Count text keys, such as tokens or n-grams, and sum their weights from a lookup table.

Lookup tables grow with the corpus and stay distributed. Only the head, a bounded set of the most
frequent keys, is broadcast. The tail is looked up with a join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length

from heliospark.llm.arrays import lengths_to_offsets
from heliospark.llm.corpus import batch_function, use_small_batches
from heliospark.llm.text_keys import NgramKeys, TokenKeys
from heliospark.llm.texts import TextBatch

_ROWS_PER_BATCH = 1 << 16


def count_keys(texts: DataFrame, reader: TokenKeys | NgramKeys) -> DataFrame:
    """Count each ``key`` in ``text``, overall (``seen``) and in training rows (``learned``)."""

    def iter_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[TextBatch, bool]]:
        for batch in batches:
            for is_train in (True, False):
                selected = batch["text"].filter(pc.equal(batch["trains"], is_train))
                yield from (
                    (chunk, is_train)
                    for _, chunk in TextBatch.of(selected.to_pylist()).slices()
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in reader.tally(iter_slices(batches)):
            yield from pa.table(counts).to_batches(_ROWS_PER_BATCH)

    use_small_batches(texts.sparkSession)
    counts = texts.select("text", "trains").mapInArrow(
        count_partition, f"key {reader.kind}, seen long, learned long"
    )
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("seen", "learned"))
    )


@dataclass(frozen=True)
class WeightTable:
    """A saved lookup ``table`` with a ``seen`` count and weight columns ``names`` per ``key``."""

    keys: TokenKeys | NgramKeys
    table: DataFrame
    names: tuple[str, ...]
    head_size: int

    def head(self) -> pa.Table:
        """Collect at most ``head_size`` keys and their weights, most frequent first."""
        histogram = self.table.groupBy(length(F.bin("seen"))).count().collect()
        histogram.sort(reverse=True)
        n_head_bins = np.count_nonzero(
            lengths_to_offsets([n for _, n in histogram])[1:] <= self.head_size
        )
        min_count = (
            1 << histogram[n_head_bins][0] if n_head_bins < len(histogram) else 0
        )
        head = self.table.where(col("seen") >= min_count)
        head = head.select(
            "key", "seen", *(col(name).cast("double") for name in self.names)
        )
        by_frequency = head.toArrow().sort_by([("seen", "descending")])
        return by_frequency.drop_columns("seen").combine_chunks()

    def terms(self, df: DataFrame, row_key: str, sums_col: str) -> DataFrame:
        """Return the head sums and tail key weights, ready to be summed by ``row_key``.

        ``sums_col`` names a struct field produced by ``sum_frequent_key_weights``.
        """
        head_terms = df.select(row_key, *(f"{sums_col}.{name}" for name in self.names))
        tail_keys = df.select(row_key, explode(f"{sums_col}.rest").alias("key"))
        tail_terms = tail_keys.join(self.table.hint("merge"), "key").select(
            row_key, *self.names
        )
        return head_terms.unionByName(tail_terms)

    @property
    def summed_type(self) -> str:
        sum_fields = "".join(f"{name}: double, " for name in self.names)
        return f"struct<{sum_fields}rest: array<{self.keys.kind}>>"


def sum_frequent_key_weights(text: Column, tables: Mapping[str, WeightTable]) -> Column:
    """Sum the weights of each text's frequent keys using a broadcast lookup.

    Returns a struct with one field per table, holding the sums and the unmatched keys (``rest``).
    """
    spark = next(iter(tables.values())).table.sparkSession
    broadcast_heads = spark.sparkContext.broadcast(
        [weights.head() for weights in tables.values()]
    )
    readers = [weights.keys for weights in tables.values()]
    fields = list(tables)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        kernels = list(map(_build_sum_kernel, readers, broadcast_heads.value))

        def sum_batch(texts: pa.Array) -> pa.Array:
            chunks = [chunk for _, chunk in TextBatch.of(texts.to_pylist()).slices()]
            sums = [pa.concat_arrays(list(map(kernel, chunks))) for kernel in kernels]
            return pa.StructArray.from_arrays(sums, fields)

        return sum_batch

    fields_ddl = ", ".join(
        f"{field}: {weights.summed_type}" for field, weights in tables.items()
    )
    return batch_function(spark, init_task, f"struct<{fields_ddl}>")(text)


def _build_sum_kernel(
    reader: TokenKeys | NgramKeys, head: pa.Table
) -> Callable[[TextBatch], pa.Array]:
    find_indices = reader.index(head["key"])
    names = head.column_names[1:]
    # Keys missing from the head get index -1, which selects the appended zero weight.
    weights = [np.append(head[name].to_numpy(), 0.0) for name in names]

    def sum_weights(texts: TextBatch) -> pa.Array:
        keys, offsets = reader.read(texts)
        indices = find_indices(keys)
        sums = [
            np.add.reduceat(column.take(indices), offsets[:-1]) for column in weights
        ]
        unmatched = np.flatnonzero(indices < 0)
        tail_offsets = np.searchsorted(unmatched, offsets).astype(np.int32)
        tail_keys = pa.ListArray.from_arrays(tail_offsets, reader.pick(keys, unmatched))
        return pa.StructArray.from_arrays([*sums, tail_keys], [*names, "rest"])

    return sum_weights
