"""Shard rows along a Hilbert curve so that filters on any clustering column can skip most files.

Each column is bucketed into cells with roughly equal row counts. Rows are then sorted by the
Hilbert index of their cell and split into contiguous shards. Only built-in expressions are used.
There is no single-partition sort, and ties are broken per row, so skewed values spread evenly too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    getbit,
    grouping,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from heliospark.folders import materialize
from heliospark.functions.values import zero_if_null
from heliospark.llm.corpus import join_by_size

_ADDED_COLUMNS = ("shard", "slot")


def assign_hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], shards: int, *, bits: int = 8
) -> DataFrame:
    """Add or replace ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless row index per shard).

    Shard sizes differ by at most one row. Each of the ``dimensions`` is a numeric, string or date
    column, bucketed into ``2 ** bits`` cells with nulls first. Rows within a cell are ordered by
    ``doc_id``, nulls first, and duplicate rows get separate slots. Empty input returns no rows.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("there must be a shard, and 1 to 63 bits over all dimensions")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    data_columns = [
        df[i] for i, name in enumerate(df.columns) if name.lower() not in _ADDED_COLUMNS
    ]
    points = materialize(
        df.select(
            struct(*data_columns).alias("row"),
            "doc_id",
            monotonically_increasing_id().alias("copy"),
            *(col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
        )
    )
    num_rows = points.count()
    boundaries = _compute_cell_boundaries(points, axes, num_rows, 1 << bits)
    cells = points.withColumns(
        {axis: _cell_index(axis, boundaries[axis]) for axis in axes}
    )
    indexed = compute_hilbert_index(cells, axes, bits).select(
        "row", "doc_id", "copy", "curve"
    )
    ranked = _with_row_offsets(
        indexed.withColumn("rows", lit(1)), ["curve", "doc_id", "copy"]
    )

    shard = _integer_divide(col("before") * shards, max(num_rows, 1))
    slot = col("before") - _integer_divide(shard * num_rows + shards - 1, shards)
    return ranked.select("row.*", shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with a contiguous slot range per file."""
    sorted_df = sharded_df.repartitionByRange(*_ADDED_COLUMNS).sortWithinPartitions(
        *_ADDED_COLUMNS
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension ``min_``/``max_`` statistics for pruning."""
    bounds = (
        agg_func(dimension).alias(f"{agg_func.__name__}_{dimension}")
        for dimension in dimensions
        for agg_func in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def compute_hilbert_index(
    cells: DataFrame, axes: Sequence[str], bits: int
) -> DataFrame:
    """Replace the ``bits``-bit coordinate columns in ``axes`` with their Hilbert index, ``curve``.

    Based on Skilling, "Programming the Hilbert curve", 2004. Each step is a separate projection,
    since nesting them would double the size of the expression at every step.
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            rotated = {
                axis: col(axis).bitwiseXOR(when(is_bit_set, 0).otherwise(swap_mask))
            }
            rotated[axes[0]] = first_axis.bitwiseXOR(
                when(is_bit_set, low_mask).otherwise(swap_mask)
            )
            cells = cells.withColumns(rotated)

    interleaved_bits = [
        getbit(axis, lit(level)) for level in range(bits) for axis in reversed(axes)
    ]
    gray_code = sum(
        shiftleft(bit.cast("long"), i) for i, bit in enumerate(interleaved_bits)
    )
    cells = cells.withColumn("curve", gray_code).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        cells = cells.withColumn(
            "curve", col("curve").bitwiseXOR(shiftright("curve", shift))
        )
    return cells


def _compute_cell_boundaries(
    points: DataFrame, axes: list[str], num_rows: int, num_cells: int
) -> dict[str, list]:
    """Return ``(cell, minimum value)`` for each axis's non-empty cells, at most ``num_cells`` each.

    A value is assigned to a cell by the quantile of its middle rank among all rows.
    """
    counts = points.groupingSets([[axis] for axis in axes], *axes).agg(
        sum(i * (1 - grouping(axis)) for i, axis in enumerate(axes)).alias("number"),
        count("*").alias("rows"),
    )
    ranked = _with_row_offsets(counts, ["number", *axes])
    mid_rank = (
        col("before")
        - col("number").cast("long") * num_rows
        + _integer_divide(col("rows"), 2)
    )
    boundaries = ranked.groupBy(
        "number", _integer_divide(mid_rank * num_cells, max(num_rows, 1)).alias("cell")
    ).agg(*(F.min(axis).alias(axis) for axis in axes))
    boundary_rows = sorted(boundaries.collect(), key=lambda row: row.cell)
    return {
        axis: [(r.cell, r[axis]) for r in boundary_rows if r[axis] is not None]
        for axis in axes
    }


def _cell_index(axis: str, boundaries: list) -> Column:
    """Binary-search for the last cell whose lower bound is at most the value. Nulls map to cell 0."""

    def binary_search(candidates: list) -> Column:
        if len(candidates) == 1:
            return lit(candidates[0][0])
        lower = candidates[: len(candidates) // 2]
        upper = candidates[len(candidates) // 2 :]
        return when(col(axis) >= upper[0][1], binary_search(upper)).otherwise(
            binary_search(lower)
        )

    # A constant cell index would be inlined into every Hilbert step and hang query planning.
    return zero_if_null(
        when(col(axis).isNotNull(), binary_search([(0, None), *boundaries]))
    ).cast("long")


def _with_row_offsets(counts: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``rows``. The ordering must have no ties.

    The range partitions are materialized because their bounds are sampled, and the totals must be
    computed on the same partitioning they are joined back to.
    """
    partitioned = counts.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("range").agg(F.sum("rows")).collect()
    offsets, offset = [], 0
    for partition_id, num_rows in sorted(totals):
        offsets.append(
            struct(
                lit(partition_id).alias("range"), lit(offset).cast("long").alias("base")
            )
        )
        offset += num_rows
    offsets_array = array(*offsets).cast("array<struct<range: int, base: long>>")
    offsets_df = counts.sparkSession.range(1).select(inline(offsets_array))
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_offset = col("base") + F.sum("rows").over(running_window) - col("rows")
    return join_by_size(partitioned, offsets_df, "range", "inner").withColumn(
        "before", row_offset
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
