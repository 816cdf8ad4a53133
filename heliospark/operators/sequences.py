"""Skew-tolerant lag, lead and running aggregates over ordered groups.

A window function sorts each group in a single task. That is fine when the calendar bounds the
group size, but a continuously polled site can have any number of loads. Such skewed groups are
split into consecutive blocks: each block is sorted independently, and one summary row per block
propagates the result across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from heliospark.functions.times import MINUTE, slot_index
from heliospark.functions.values import magnitude_bucket

SKEW_THRESHOLD_SETTING = "spark.heliospark.busySiteTimes"
_DEFAULT_SKEW_THRESHOLD = 250_000
_MAX_LISTED_SITES = 1000
_BLOCK_COLUMN = "_block"


class MergeableAggregate(NamedTuple):
    """An aggregate defined by a function over rows and one that merges two partial results."""

    column: Column | str
    over_rows: Callable[[Column | str], Column]
    of_two: Callable[[Column, Column], Column]


def max_aggregate(column: Column | str) -> MergeableAggregate:
    return MergeableAggregate(column, F.max, greatest)


def min_aggregate(column: Column | str) -> MergeableAggregate:
    return MergeableAggregate(column, F.min, least)


def total(column: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        column, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def detect_skewed_sites(
    rows: DataFrame, time_column: str | None = None, most_rows: int | None = None
) -> Column | None:
    """Return a predicate matching sites with too many distinct timestamps to sort in one task.

    The threshold is the session's ``spark.heliospark.busySiteTimes``. Returns None if no site is
    skewed. If there are too many skewed sites to list, the predicate matches all sites.

    Args:
        time_column: The timestamp column, or None if timestamps are unique within each site.
        most_rows: A known upper bound on rows per site. The count is skipped if this is within
            the threshold.
    """
    threshold = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )
    if most_rows is not None and most_rows <= threshold:
        return None
    timestamp_count = (
        approx_count_distinct(time_column, 0.2) if time_column else count("*")
    )
    site_counts = rows.groupBy("site_id").agg(timestamp_count.alias("times"))
    skewed_sites = (
        site_counts.where(col("times") > threshold)
        .limit(_MAX_LISTED_SITES + 1)
        .collect()
    )
    if len(skewed_sites) > _MAX_LISTED_SITES:
        return lit(True)
    return (
        col("site_id").isin([site.site_id for site in skewed_sites])
        if skewed_sites
        else None
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by a column that is unique within each group.

    Attributes:
        is_split: Predicate matching all rows of the groups to split into blocks, or None if no
            group is split.
        block: The block index, which must be non-decreasing in the order column.
    """

    keys: Sequence[str]
    order: str
    is_split: Column | None = None
    block: Column | None = None

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_column: str, is_skewed: Column | None
    ) -> OrderedGroups:
        """Order by time, splitting groups flagged by ``detect_skewed_sites`` into minute blocks."""
        return cls(keys, time_column, is_skewed, slot_index(col(time_column), MINUTE))

    @classmethod
    def by_value(cls, keys: Sequence[str], value_column: str) -> OrderedGroups:
        """Order by a numeric column, splitting every group into narrow value ranges."""
        return cls(keys, value_column, lit(True), magnitude_bucket(col(value_column)))

    def within(self, *keys: str) -> OrderedGroups:
        """Return the same ordering with additional grouping keys."""
        return replace(self, keys=[*self.keys, *keys])

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``; null on the first row."""
        return self._with_adjacent(rows, "previous", struct(*columns), lag, max_by)

    def with_next(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the following row's ``columns``; null on the last row."""
        return self._with_adjacent(rows, "next", struct(*columns), lead, min_by)

    def fold_before(
        self, rows: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add running aggregates over the group's preceding rows; null on the first row."""
        return self._with_folds(rows, aggregates, last_row=-1)

    def fold_through(
        self, rows: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add running aggregates over the group's rows up to and including the current row."""
        return self._with_folds(rows, aggregates, last_row=Window.currentRow)

    def _with_adjacent(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        within_block = offset_fn(value).over(self._inside_blocks())
        if self.is_split is None:
            return rows.withColumn(name, within_block)
        boundaries = self._per_block(rows, boundary_fn(value, self.order).alias(name))
        carry_df = boundaries.withColumn(
            name, offset_fn(name).over(self._across_blocks())
        )
        return (
            self._attach(rows, carry_df)
            .withColumn(name, coalesce(within_block, name))
            .drop(_BLOCK_COLUMN)
        )

    def _with_folds(
        self, rows: DataFrame, aggregates: dict[str, MergeableAggregate], last_row: int
    ) -> DataFrame:
        frame = self._inside_blocks().rowsBetween(Window.unboundedPreceding, last_row)
        within_block = {
            name: agg.over_rows(agg.column).over(frame)
            for name, agg in aggregates.items()
        }
        if self.is_split is None:
            return rows.withColumns(within_block)
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_df = self._per_block(
            rows,
            *(
                agg.over_rows(agg.column).alias(carry_name)
                for carry_name, agg in carry_aggs.items()
            ),
        ).withColumns(
            {
                name: agg.over_rows(name).over(preceding_blocks)
                for name, agg in carry_aggs.items()
            }
        )
        merged_columns = {
            name: agg.of_two(within_block[name], col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            self._attach(rows, carry_df)
            .withColumns(merged_columns)
            .drop(_BLOCK_COLUMN, *carry_aggs)
        )

    def _inside_blocks(self) -> WindowSpec:
        keys = self.keys if self.is_split is None else [*self.keys, _BLOCK_COLUMN]
        return Window.partitionBy(*keys).orderBy(self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)

    def _per_block(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        blocks = rows.where(self.is_split).groupBy(
            *self.keys, self.block.alias(_BLOCK_COLUMN)
        )
        return blocks.agg(*aggregates)

    def _attach(self, rows: DataFrame, carry_df: DataFrame) -> DataFrame:
        rows_with_block = rows.withColumn(
            _BLOCK_COLUMN, when(self.is_split, self.block)
        )
        return rows_with_block.join(carry_df, [*self.keys, _BLOCK_COLUMN], "left")
