"""Full and incremental refreshes of the combined weather table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from heliospark.folders import ScratchSpace
from heliospark.functions.times import day_of
from heliospark.functions.values import all_not_null
from heliospark.operators.joins import join_aggregate
from heliospark.operators.snapshots import filter_new_snapshots
from heliospark.operators.spans import collect_distinct_days
from heliospark.operators.weather import (
    Histories,
    combine_weather,
    continue_refreshes,
    replay_refreshes,
)
from heliospark.sources.parquet_store import BATCH, ParquetStore, day_partition_filter
from heliospark.sources.stores import append_unseen
from heliospark.tables import COMBINED_WEATHER, DAILY_HISTORY, FIVE_DAY_HISTORY, Table

# Per-site refresh watermark. It only limits what the next refresh reads, so losing it is harmless.
LAST_REFRESHES = Table(
    "combined_weather_refreshes",
    {"site_id": "bigint", "last_refresh": "timestamp_ntz"},
    key=("site_id",),
    version=("last_refresh",),
)

_INACTIVITY_THRESHOLD = timedelta(weeks=1)
_MAX_LISTED_SITES = 10_000


def read_histories(
    warehouse: ParquetStore, loaded_since: date | None = None
) -> Histories:
    tables = FIVE_DAY_HISTORY, DAILY_HISTORY
    return Histories(*(warehouse.scan(table, loaded_since) for table in tables))


def refresh(warehouse: ParquetStore, histories: Histories) -> None:
    """Refresh all sites once from the full ``histories``."""
    combined_df = combine_weather(histories)
    new_df = filter_new_snapshots(
        combined_df, warehouse.read(COMBINED_WEATHER), COMBINED_WEATHER.load_key
    )
    warehouse.append(COMBINED_WEATHER, new_df)


def rebuild(warehouse: ParquetStore, histories: Histories | None = None) -> None:
    """Overwrite the table by replaying a refresh after every load in the histories."""
    warehouse.rewrite(
        COMBINED_WEATHER, replay_refreshes(histories or read_histories(warehouse))
    )


def refresh_after_load(warehouse: ParquetStore, pulls: DataFrame) -> None:
    """Refresh the sites in ``pulls`` once, or all sites if this is the first refresh."""
    sites = _get_refresh_bounds(pulls)
    combined_df = combine_weather(read_incremental_histories(warehouse, sites))
    if warehouse.has(LAST_REFRESHES):
        combined_df = join_aggregate(combined_df, sites, ["site_id"], "left_semi")
    _append_combined_weather(warehouse, combined_df)
    warehouse.upsert(LAST_REFRESHES, sites)


def refresh_after_batch(warehouse: ParquetStore, pulls: DataFrame, batch: str) -> None:
    """Refresh each site once for every ``as_of`` at which ``pulls`` has a forecast for it.

    Both histories must already contain the batch. Its snapshots are replayed one timestamp at a
    time, while all other rows are treated as existing history, even on a retry after a failure.
    """
    sites = _get_refresh_bounds(pulls)
    histories = read_incremental_histories(warehouse, sites)
    is_new = col(BATCH) == batch
    first_refreshes = sites.select(
        "site_id", col("first_refresh").alias("refreshed_at")
    )
    combined_df = continue_refreshes(
        histories.where(~is_new), histories.where(is_new), first_refreshes
    )
    _append_combined_weather(warehouse, combined_df, batch)
    warehouse.upsert(LAST_REFRESHES, sites)


def catch_up(
    warehouse: ParquetStore, sites: DataFrame, batch: str | None = None
) -> None:
    """Backfill the refreshes due at each history timestamp, up to each site's ``last_refresh``."""
    replayed_df = replay_refreshes(read_incremental_histories(warehouse, sites))
    combined_df = join_aggregate(replayed_df, sites, ["site_id"])
    _append_combined_weather(
        warehouse, combined_df.where(col("refreshed_at") <= col("last_refresh")), batch
    )
    warehouse.upsert(LAST_REFRESHES, sites)


def refresh_pending_sites(warehouse: ParquetStore, latest_loads: DataFrame) -> None:
    """Refresh the sites whose ``as_of`` in ``latest_loads`` is later than their watermark."""
    loads_with_watermark = latest_loads.join(warehouse.read(LAST_REFRESHES), "site_id")
    with ScratchSpace(warehouse.spark) as scratch:
        pending_sites = scratch.save(
            _get_refresh_bounds(loads_with_watermark.where("as_of > last_refresh"))
        )
        if not pending_sites.isEmpty():
            catch_up(warehouse, pending_sites)


def read_incremental_histories(warehouse: ParquetStore, sites: DataFrame) -> Histories:
    """Read both histories, pruned to the days on which ``sites`` have unprocessed rows.

    Only these days can add combined rows, so an hourly refresh reads about a week of history
    regardless of table size. Unprocessed rows are found in the folders loaded since the sites'
    watermarks. New or long-inactive sites would widen that range to a full scan, so their rows
    are read separately by filtering on site ID, which the files are sorted by.
    """
    histories = read_histories(warehouse)
    if not warehouse.has(LAST_REFRESHES):
        return histories

    since = when(
        all_not_null("last_refresh"), least(_after_last_refresh(), "first_refresh")
    )
    watermarks = (
        sites.select("site_id", "first_refresh")
        .join(warehouse.read(LAST_REFRESHES), "site_id", "left")
        .withColumn("since", since)
    )
    refresh_gap = col("first_refresh") - col("since")
    is_active = all_not_null("since") & (refresh_gap <= lit(_INACTIVITY_THRESHOLD))
    earliest_day, num_new_or_inactive = watermarks.agg(
        F.min(when(is_active, day_of("since"))), count_if(~is_active)
    ).collect()[0]
    history_df = read_histories(warehouse, earliest_day or date.max).stacked()
    if num_new_or_inactive > _MAX_LISTED_SITES:
        history_df = histories.stacked()
    elif num_new_or_inactive:
        site_ids = [site.site_id for site in watermarks.where(~is_active).collect()]
        history_df = history_df.union(
            histories.where(col("site_id").isin(site_ids)).stacked()
        )

    unprocessed_df = (
        history_df.groupBy("site_id", "day")
        .agg(F.max("time_recorded").alias("newest"))
        .join(watermarks, "site_id")
        .where(col("since").isNull() | (col("newest") >= col("since")))
    )
    return histories.where(
        day_partition_filter(collect_distinct_days(unprocessed_df, "day"))
    )


def _get_refresh_bounds(pulls: DataFrame) -> DataFrame:
    return pulls.groupBy("site_id").agg(
        F.min("as_of").alias("first_refresh"), F.max("as_of").alias("last_refresh")
    )


def _after_last_refresh() -> Column:
    return col("last_refresh") + lit(timedelta.resolution)


def _append_combined_weather(
    warehouse: ParquetStore, df: DataFrame, batch: str | None = None
) -> None:
    if not warehouse.has(COMBINED_WEATHER):
        warehouse.append(COMBINED_WEATHER, df, batch)
        return
    with ScratchSpace(warehouse.spark) as scratch:
        append_unseen(warehouse, COMBINED_WEATHER, scratch.save(df), batch)
