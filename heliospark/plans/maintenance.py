"""Table maintenance jobs. Run them between scheduled runs, not during one."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from heliospark.feeds import Feed
from heliospark.folders import ScratchSpace, materialize
from heliospark.functions.times import SECOND
from heliospark.operators import production_log
from heliospark.operators.conform import conform_readings, fit_fallback_widths
from heliospark.operators.pulls import get_unambiguous_lines
from heliospark.operators.snapshots import filter_uniquely_keyed_snapshots
from heliospark.operators.spans import Span
from heliospark.sources.parquet_store import BASE_BATCH, ParquetStore
from heliospark.sources.stores import Store, Stores
from heliospark.tables import FIVE_DAY_FALLBACK, SOLAR_PRODUCTION, Table


def compact_batches(store: ParquetStore, table: Table) -> None:
    """Compact an append-only table's small batch directories into one, preserving all rows."""
    if set(store.batches(table)) - {BASE_BATCH}:
        store.rewrite(table, store.read(table))


def compact_log(warehouse: ParquetStore) -> None:
    """Rewrite the production log as one batch, dropping unchanged versions."""
    warehouse.rewrite(
        SOLAR_PRODUCTION, production_log.compact(warehouse.read(SOLAR_PRODUCTION))
    )


def backfill_log(warehouse: ParquetStore, values_df: DataFrame) -> DataFrame:
    """Append and return the current-state rows that the log's lookback window missed.

    They are timestamped one second after the log's last load, which makes them the current
    versions and still lets the next load supersede them.
    """
    log_df = warehouse.read(SOLAR_PRODUCTION)
    last_load_time = Span.of(log_df, "time_inserted").last or datetime.now(UTC).replace(
        tzinfo=None
    )
    missed_df = materialize(
        production_log.find_missed_readings(values_df, log_df, last_load_time + SECOND)
    )
    warehouse.append(SOLAR_PRODUCTION, missed_df)
    return missed_df


def salvage_readings(
    stores: Stores, feed: Feed, target: Table, pull_dates: Span | None = None
) -> None:
    """Upsert the valid rows of quarantined pulls, optionally limited to ``pull_dates``.

    A duplicate timestamp, as when daylight saving time ends, causes every pull whose window
    includes it to be rejected. This loads their remaining rows without overwriting newer pulls.
    """
    valid_df = get_unambiguous_lines(stores.warehouse.read(feed.quarantine, pull_dates))
    with ScratchSpace(stores.spark) as scratch:
        readings_df = scratch.save(
            conform_readings(valid_df, target.dated_by, target.measure)
        )
        stores.home_of(target).upsert(target, readings_df)


def seed_five_day_fallback(fallback: Store, history: DataFrame) -> None:
    """Seed the fallback's keyed five-day table from the snapshots in the warehouse history."""
    snapshots_df = filter_uniquely_keyed_snapshots(history, "the_date")
    fallback.upsert(FIVE_DAY_FALLBACK, fit_fallback_widths(snapshots_df))
