"""Repartitioning based on row counts.

Spark sizes tasks by compressed bytes. A reading takes one or two bytes on disk and ten in a
shuffle, but a hundred in a sort or hash table, so tasks sized that way grow to gigabytes. The
counts only affect partitioning, never results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from heliospark.functions.times import DAY, UNIX_EPOCH, day_of
from heliospark.tables import Table

TASK_ROWS_SETTING = "spark.heliospark.rowsPerTask"
_DEFAULT_TASK_ROWS = 1_000_000
# Above this many shuffle partitions, Spark sorts each map task's entire output in memory. Tasks
# may exceed their target size by a bounded factor to avoid that.
_UNBUFFERED_TASKS = 200
_MAX_GROWTH = 10
# Days this far apart map to the same tasks, which keeps the query plan small for any date range.
_MAX_DAY_SLOTS = 4096
# A day with less than this fraction of a task's target rows is too small for dedicated tasks.
_MIN_SHARE = 0.05
# A day partition is compacted once it has this many files for each task its row count requires.
_MAX_FILES_PER_TASK = 4
# Each site-day is broadcast as a single hash, so this caps the broadcast at about 100 MB.
_MAX_BROADCAST_SITE_DAYS = 2_000_000
_TASK_COLUMN = "_task"


@dataclass(frozen=True)
class GroupSizes:
    """Row counts for a table and for its ``largest`` group."""

    rows: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> GroupSizes:
        total, largest = (
            df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        return cls(total or 0, largest or 0)

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` by ``keys``, deriving the partition count from the measured row count.

        ``keys`` must be the measured grouping keys or finer-grained ones. Small tables are returned
        unchanged. So are tables with a group too large for one task, since Spark partially
        aggregates such a group before a shuffle and splits it in a skew join.
        """
        if not self._is_dealt(df):
            return df
        num_tasks = math.ceil(self.rows / _get_rows_per_task(df))
        num_tasks = min(
            num_tasks, max(_UNBUFFERED_TASKS, math.ceil(num_tasks / _MAX_GROWTH))
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(num_tasks, num_cores), *keys)

    def join(self, df: DataFrame, summary: DataFrame, *keys: str) -> DataFrame:
        """Join the measured ``df`` to a materialized ``summary`` with one row per key.

        If repartitioning applies, both sides are co-partitioned for a shuffle hash join. Each task
        then holds only its own partition of the summary and streams ``df`` without sorting.
        """
        if self._is_dealt(df):
            sizes = replace(self, rows=max(self.rows, summary.count()))
            df = sizes.deal(df, *keys)
            summary = sizes.deal(summary, *keys).hint("shuffle_hash")
        return df.join(summary, list(keys))

    def _is_dealt(self, df: DataFrame) -> bool:
        return self.largest <= _get_rows_per_task(df) < self.rows


@dataclass(frozen=True)
class DaySizes:
    """Per-day row counts for a date-partitioned table.

    Attributes:
        rows: Row count by epoch day; rows with a null date are counted under None.
        sites: Upper bound on the number of sites with rows on each day.
        largest: Maximum row count for a single site on each day.
        task_rows: Target number of rows per task.
    """

    table: Table
    rows: Counter[int | None]
    sites: Counter[int | None]
    largest: Counter[int | None]
    task_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, table: Table, weight_column: str | None = None
    ) -> DaySizes:
        """Count the rows of ``df`` per day, optionally weighted by ``weight_column``."""
        groups = df.groupBy(_epoch_day(table).alias("_day"), _get_key_columns(table)[0])
        sizes = groups.agg(F.sum(weight_column or lit(1)).alias("_size"))
        day_stats = (
            sizes.groupBy("_day")
            .agg(F.sum("_size"), count("*"), F.max("_size"))
            .collect()
        )
        counts = (
            Counter({row[0]: row[index] for row in day_stats}) for index in (1, 2, 3)
        )
        return cls(table, *counts, _get_rows_per_task(df))

    def __add__(self, other: DaySizes) -> DaySizes:
        row_counts = self.rows + other.rows
        site_counts = self.sites + other.sites
        return replace(
            self,
            rows=row_counts,
            sites=site_counts,
            largest=self.largest | other.largest,
        )

    @property
    def is_crowded(self) -> bool:
        """Whether any single site-day exceeds the target rows per task."""
        return max(self.largest.values(), default=0) > self.task_rows

    def days(self) -> list[date]:
        return [_epoch_day_to_date(day) for day in self.rows if day is not None]

    def quiet_days(
        self, incoming: DaySizes, count_files: Callable[[date], int]
    ) -> list[date]:
        """Return large stored days with well-sized files where most sites get no ``incoming`` rows.

        The result is capped so that the affected site-days are few enough to broadcast.
        """
        selected_days = []
        broadcast_budget = _MAX_BROADCAST_SITE_DAYS
        for num_affected_sites, day in sorted(
            (incoming.sites[day], day) for day in self.rows
        ):
            num_tasks = self.rows[day] / self.task_rows
            if num_tasks < _MIN_SHARE or num_affected_sites > min(
                self.sites[day] / 2, broadcast_budget
            ):
                continue
            max_files = _MAX_FILES_PER_TASK * math.ceil(num_tasks)
            if (
                num_tasks / _MAX_GROWTH
                <= count_files(_epoch_day_to_date(day))
                < max_files
            ):
                selected_days.append(_epoch_day_to_date(day))
                broadcast_budget -= num_affected_sites
        return selected_days

    def touched_by(self, incoming: DaySizes, days: Collection[date]) -> DaySizes:
        """Return upper bounds on row counts with ``days`` filtered to the sites in ``incoming``."""
        row_counts = self.rows.copy()
        for day in row_counts:
            if _epoch_day_to_date(day) in days:
                row_counts[day] = min(
                    row_counts[day], incoming.sites[day] * self.largest[day]
                )
        return replace(self, rows=row_counts)

    @property
    def dealt_table(self) -> Table:
        """The keyed table's definition with the task column that ``deal`` adds.

        Grouping or joining the output of ``deal`` by this table's key needs no shuffle.
        """
        table = self.table
        return replace(
            table,
            columns={**table.columns, _TASK_COLUMN: "int"},
            key=(*table.key, _TASK_COLUMN),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, packing small days together and splitting large days by site.

        Rows with equal keys end up in the same partition.
        """
        epoch_days = [day for day in self.rows if day is not None] or [0]
        sizes = [0] * min(max(epoch_days) - min(epoch_days) + 1, _MAX_DAY_SLOTS)
        for day, size in self.rows.items():
            sizes[(day or 0) % len(sizes)] += size
        rows_per_task = _get_rows_per_task(df)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        for growth_factor in range(1, _MAX_GROWTH + 1):
            task_offsets, task_counts = _assign_days_to_tasks(
                sizes, growth_factor * rows_per_task, num_cores
            )
            if (num_tasks := task_offsets[-1] + task_counts[-1]) <= _UNBUFFERED_TASKS:
                break

        slot = pmod(coalesce(_epoch_day(self.table), lit(0)), lit(len(sizes)))
        hash_columns = _get_key_columns(self.table)[: None if self.is_crowded else 1]
        task_id = _array_literal(task_offsets)[slot] + pmod(
            xxhash64(*hash_columns), _array_literal(task_counts)[slot]
        )
        assigned_df = self.table.conform(df).withColumn(
            _TASK_COLUMN, task_id.cast("int")
        )
        return assigned_df.repartitionById(num_tasks, col(_TASK_COLUMN))


def site_day_hash(table: Table) -> Column:
    """Return a 64-bit hash of each row's site and day. Collisions are rare but possible."""
    return xxhash64(_get_key_columns(table)[0], _epoch_day(table))


def _assign_days_to_tasks(
    sizes: Sequence[int], max_rows: int, num_cores: int
) -> tuple[list[int], list[int]]:
    """Return each day's first task ID and task count. Small loads still spread across all cores."""
    target_rows = min(max_rows, sum(sizes) / num_cores)
    task_offsets = []
    task_counts = []
    task_id = 0
    assigned_rows = 0
    for size in sizes:
        if assigned_rows and size and assigned_rows + size > target_rows:
            task_id, assigned_rows = task_id + 1, 0
        task_offsets.append(task_id)
        task_counts.append(max(math.ceil(size / max_rows), 1))
        task_id = task_id + task_counts[-1] - 1
        assigned_rows = assigned_rows + size
    return task_offsets, task_counts


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _epoch_day(table: Table) -> Column:
    return unix_date(day_of(table.dated_by))


def _epoch_day_to_date(epoch_day: int) -> date:
    return UNIX_EPOCH.date() + epoch_day * DAY


def _get_key_columns(table: Table) -> list[str]:
    """Return the key columns, or all columns if there is no key. The site column comes first."""
    return list(table.key or table.columns)


def _array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
