"""Partitioned Parquet tables, written so that an interrupted job loses no existing rows.

Keyed tables are partitioned by day. Append-only tables are laid out as
``loaded_by=<day>/batch=<name>/partition_day=<day>``, where ``loaded_by`` is an upper bound on the
rows' load dates. Queries for recent loads can therefore skip listing and opening older partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_sub, least, lit, next_day

from heliospark.folders import Location, ScratchSpace
from heliospark.functions.times import day_of, time_literal
from heliospark.operators.merge import merge, get_latest_per_key
from heliospark.operators.shares import DaySizes, site_day_hash
from heliospark.operators.spans import Span
from heliospark.overwrites import (
    PARTITION_DAY,
    IncompleteTableError,
    PendingOverwrite,
    require_complete_table,
)
from heliospark.session import build_file_per_task_session
from heliospark.tables import Table

BATCH = "batch"
LOADED_BY = "loaded_by"
BASE_BATCH = "base"

# Spark's partition overwrite modes: dynamic replaces only the partitions written, static all of them.
_DYNAMIC_OVERWRITE = "dynamic"
_STATIC_OVERWRITE = "static"


class ParquetStore:
    """A folder with one ``<name>.parquet`` folder per table, partitioned by day.

    Only one job may write to a store at a time. The first access to a table completes any
    interrupted overwrite. A ``read_only`` store never writes, and raises for such a table instead.
    """

    def __init__(self, spark: SparkSession, root: str, read_only: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self._read_only = read_only

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._to_read(table).exists()

    def read(self, table: Table, days: Span | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days``. A missing table reads as empty."""
        rows = self.scan(table)
        if days is not None:
            rows = rows.where(days.holds(PARTITION_DAY))
        return rows.drop(*_get_partition_columns(table))

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read only the partitions for ``days``, which need not be contiguous."""
        return (
            self.scan(table)
            .where(day_partition_filter(days))
            .drop(*_get_partition_columns(table))
        )

    def loaded_between(self, table: Table, stamps: Span) -> DataFrame:
        """Read the rows of an append-only table whose load timestamps fall within ``stamps``."""
        rows = self.scan(table, loaded_since=stamps.days().first or date.max)
        if table.dated_by == table.stamp:
            rows = rows.where(stamps.days().holds(PARTITION_DAY))
        return rows.where(stamps.holds(table.stamp)).drop(
            *_get_partition_columns(table)
        )

    def scan(self, table: Table, loaded_since: date | None = None) -> DataFrame:
        """Read the table with its partition columns, skipping partitions loaded before ``loaded_since``."""
        folder = self._to_read(table)
        if loaded_since:
            days = [
                day
                for day in folder.partition_values(LOADED_BY)
                if day >= str(loaded_since)
            ]
            locations = [folder / f"{LOADED_BY}={day}" for day in days]
        else:
            locations = [folder] if folder.exists() else []
        partitioned_table = Table(
            table.name, {**table.columns, **_get_partition_columns(table)}
        )
        return self._read_parts(partitioned_table, folder, locations)

    def batches(self, table: Table) -> list[str]:
        """Return the sorted batch names of an append-only table."""
        folders = _list_batch_folders(self._to_read(table), "*")
        return sorted({folder.name.removeprefix(f"{BATCH}=") for folder in folders})

    def read_batch(self, table: Table, batch: str) -> DataFrame:
        """Read the rows added by a single ``append`` call."""
        folder = self._to_read(table)
        return self._read_parts(table, folder, _list_batch_folders(folder, batch))

    def replace(
        self, table: Table, rows: DataFrame, sizes: DaySizes | None = None
    ) -> None:
        """Overwrite a table that can be rebuilt. ``rows`` must not be read from that table."""
        _overwrite(
            self._to_write(table),
            table,
            _repartition_by_day(table, rows, sizes),
            _STATIC_OVERWRITE,
        )

    def replace_days(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the day partitions of a keyed table that appear in ``rows``.

        ``rows`` may be read from the same table. Spark writes them once to a staging folder, then
        commits them with one rename per partition.
        """
        self._swap_days(table, _repartition_by_day(table, rows))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        stamps: Span | None = None,
        sizes: DaySizes | None = None,
    ) -> None:
        """Atomically append ``rows`` to an append-only table.

        The rows are staged, then committed as ``batch=<batch>`` with a single rename. If that
        folder exists, the call is a retry of a completed write and is a no-op. ``stamps`` must
        cover the load timestamps in ``rows``; if omitted, it is computed from the staged files.
        Given per-day ``sizes``, tasks are bounded by row count instead of compressed bytes.
        """
        folder = self._to_write(table)
        batch = batch or uuid.uuid4().hex
        if _list_batch_folders(folder, batch):
            return
        with self._scratch() as scratch:
            staging_dir = scratch.new_location()
            sorted_df = _sort_for_write(table, _repartition_by_day(table, rows, sizes))
            sorted_df.write.partitionBy(PARTITION_DAY).parquet(staging_dir.path)
            if staging_dir.partition_values(PARTITION_DAY):
                stamps = stamps or Span.of(
                    self._read_parts(table, staging_dir, [staging_dir]), table.stamp
                )
                staging_dir.rename_to(
                    folder / f"{LOADED_BY}={stamps.days().last}" / f"{BATCH}={batch}"
                )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` into a keyed table, reading and writing only the affected partitions.

        ``rows`` is evaluated up to three times, starting with a count. Incoming and existing rows
        are shuffled once, to tasks of bounded row count that deduplicate, merge and write them.
        In a large partition with few updated sites, the other sites are copied without a shuffle.
        """
        rows = table.conform(rows)
        table_exists = self.has(table)
        if table.dated_by not in table.key:
            incoming_df = get_latest_per_key(rows, table)
            self.rewrite(
                table,
                (
                    merge(self.read(table), incoming_df, table)
                    if table_exists
                    else incoming_df
                ),
            )
            return
        sizes = DaySizes.of(rows, table)
        if not table_exists:
            incoming_df = get_latest_per_key(sizes.deal(rows), sizes.dealt_table)
            _overwrite(
                self._to_write(table),
                table,
                table.conform(incoming_df),
                _STATIC_OVERWRITE,
            )
        elif sizes.days():
            self._swap_days(table, self._merged_days(table, rows, sizes))

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a whole table from a staged copy of ``rows``, which may be read from that table.

        The copy is deleted once applied. If the job is interrupted first, it is kept for recovery.
        """
        folder = self._to_write(table)
        if not folder.exists():
            self.replace(table, rows)
            return
        with ExitStack() as cleanup_on_error:
            scratch = cleanup_on_error.enter_context(self._scratch())
            copy_dir = scratch.new_location()
            _repartition_by_day(table, rows).write.parquet(copy_dir.path)
            cleanup_on_error.pop_all()
        self._finish(table, PendingOverwrite.begin(folder, copy_dir))
        scratch.close()

    def _merged_days(
        self, table: Table, rows: DataFrame, incoming_sizes: DaySizes
    ) -> DataFrame:
        """Return the full contents of the affected day partitions after upserting ``rows``."""
        folder = self._to_read(table)
        day_folders = {
            day: folder / f"{PARTITION_DAY}={day}" for day in incoming_sizes.days()
        }
        existing_df = self.scan(table).where(day_partition_filter(day_folders))
        existing_sizes = DaySizes.of(existing_df, table)
        sparse_update_days = existing_sizes.quiet_days(
            incoming_sizes, lambda day: len(day_folders[day].matches("*.parquet"))
        )
        if not sparse_update_days:
            return _merge_rows(existing_df, rows, incoming_sizes + existing_sizes)

        join_key = site_day_hash(table)
        sparse_updates_df = rows.withColumn(
            PARTITION_DAY, day_of(table.dated_by)
        ).where(day_partition_filter(sparse_update_days))
        updated_keys_df = broadcast(
            sparse_updates_df.select(join_key.alias("_touched")).distinct()
        )
        is_updated = join_key == col("_touched")
        target_df = existing_df.where(day_partition_filter(sparse_update_days)).join(
            updated_keys_df, is_updated, "left_semi"
        )
        target_df = target_df.union(
            existing_df.where(~day_partition_filter(sparse_update_days))
        )
        merged_df = _merge_rows(
            target_df,
            rows,
            incoming_sizes
            + existing_sizes.touched_by(incoming_sizes, sparse_update_days),
        )

        # Each file was written by a task of bounded size, so copying one file per task is bounded too.
        reader = ParquetStore(
            build_file_per_task_session(self.spark), self.root.path, read_only=True
        )
        per_file_df = reader._read_parts(
            table, folder, [day_folders[day] for day in sparse_update_days]
        )
        return merged_df.union(
            per_file_df.join(updated_keys_df, is_updated, "left_anti")
        )

    def _swap_days(self, table: Table, gathered: DataFrame) -> None:
        overwrite = PendingOverwrite.begin(self._to_write(table))
        _overwrite(overwrite.folder, table, gathered, _DYNAMIC_OVERWRITE)
        overwrite.end()

    def _to_read(self, table: Table) -> Location:
        folder = self.root / f"{table.name}.parquet"
        if self._read_only:
            require_complete_table(folder)
        elif overwrite := PendingOverwrite.pending(folder):
            self._finish(table, overwrite)
        return folder

    def _to_write(self, table: Table) -> Location:
        if self._read_only:
            raise PermissionError(f"{self.root.path} is open for reading only")
        return self._to_read(table)

    def _finish(self, table: Table, overwrite: PendingOverwrite) -> None:
        folder = overwrite.folder
        if overwrite.copy:
            copy_dir = self.root / overwrite.copy
            _overwrite(
                folder,
                table,
                self._read_parts(table, copy_dir, [copy_dir]),
                _STATIC_OVERWRITE,
            )
        for staging_dir in overwrite.staged():
            staged_df = self._read_parts(
                table, staging_dir, staging_dir.matches(f"{PARTITION_DAY}=*")
            )
            _overwrite(folder, table, staged_df, _DYNAMIC_OVERWRITE)
        if missing := overwrite.missing_days():
            raise IncompleteTableError(
                f"a failed rename cost {folder.path} the days {missing}"
            )
        overwrite.end()

    def _read_parts(
        self, table: Table, folder: Location, locations: list[Location]
    ) -> DataFrame:
        if not locations:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option("basePath", folder.path)
        return table.conform(reader.parquet(*(location.path for location in locations)))

    def _scratch(self) -> ScratchSpace:
        return ScratchSpace(self.spark, inside=self.root / "_incoming")


def day_partition_filter(days: Collection[date]) -> Column:
    """Return a partition filter that prunes a ``scan`` to ``days``."""
    return col(PARTITION_DAY).cast("string").isin(*map(str, days))


def _list_batch_folders(folder: Location, batch: str) -> list[Location]:
    return folder.matches(f"{LOADED_BY}=*/{BATCH}={batch}")


def _get_partition_columns(table: Table) -> dict[str, str]:
    load_columns = {LOADED_BY: "date", BATCH: "string"} if table.stamp else {}
    return load_columns | ({PARTITION_DAY: "date"} if table.dated_by else {})


def _merge_rows(existing_df: DataFrame, rows: DataFrame, sizes: DaySizes) -> DataFrame:
    repartitioned_table = sizes.dealt_table
    merged_df = merge(
        sizes.deal(existing_df),
        get_latest_per_key(sizes.deal(rows), repartitioned_table),
        repartitioned_table,
    )
    return sizes.table.conform(merged_df)


def _overwrite(folder: Location, table: Table, gathered: DataFrame, scope: str) -> None:
    if table.stamp:
        # A full overwrite creates one load partition per week.
        week_end = next_day(date_sub(day_of(table.stamp), 1), "Sunday")
        load_columns = {
            LOADED_BY: least(week_end, time_literal(date.max)),
            BATCH: lit(BASE_BATCH),
        }
        gathered = gathered.withColumns(load_columns)
    writer = _sort_for_write(table, gathered).write.partitionBy(
        *_get_partition_columns(table)
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(folder.path, "parquet", "overwrite", partitionOverwriteMode=scope)


def _repartition_by_day(
    table: Table, rows: DataFrame, sizes: DaySizes | None = None
) -> DataFrame:
    """Repartition by day, splitting large days and coalescing small ones.

    Skewed days use the rebalance hint, which can split even identical rows across tasks.
    """
    if not table.dated_by:
        return table.conform(rows)
    if sizes and not sizes.is_crowded:
        return table.conform(sizes.deal(rows))
    dated_df = table.conform(rows).withColumn(PARTITION_DAY, day_of(table.dated_by))
    return dated_df.hint("rebalance", PARTITION_DAY).drop(PARTITION_DAY)


def _sort_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Sort by site and time within each day, for better compression and data skipping by site."""
    if not table.dated_by:
        return rows
    dated_df = rows.withColumn(PARTITION_DAY, day_of(table.dated_by))
    partition_columns = [
        name for name in _get_partition_columns(table) if name in dated_df.columns
    ]
    return dated_df.sortWithinPartitions(
        *partition_columns, *(table.key or [rows.columns[0], table.dated_by])
    )
