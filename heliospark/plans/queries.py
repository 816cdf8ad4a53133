"""Queries that run each job against a directory of tables and read back its output.

The input is never modified: targets start empty or as copies in the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from heliospark import tables
from heliospark.feeds import DAILY, ENERGY, FEEDS, FIVE_DAY, POWER, Feed
from heliospark.folders import materialize, new_folder_path
from heliospark.functions.times import day_of, time_literal
from heliospark.operators.pulls import get_latest_pulls
from heliospark.operators.spans import Span
from heliospark.operators.unions import union_with_label
from heliospark.operators.weather import Histories, combine_weather
from heliospark.plans import (
    combined,
    extracts,
    loads,
    maintenance,
    recovery,
    subscriptions,
)
from heliospark.plans.feed_run import SCHEDULED_TARGETS, run_feeds
from heliospark.plans.loads import Load, Loader, LoadStoppedError, StoreWriteError
from heliospark.plans.totals import compute_staging_totals, compute_target_totals
from heliospark.quality.freshness import summarize_loads
from heliospark.session import run_concurrently
from heliospark.sources.addresses import read_site_registry
from heliospark.sources.archive import Archive, build_manifest
from heliospark.sources.csv_folders import read_csv
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.services import RecordedSource
from heliospark.sources.stores import Stores, create_scratch_stores

_LOG_TABLES = (tables.SOLAR_PRODUCTION, tables.FIVE_DAY_HISTORY, tables.DAILY_HISTORY)
_FORECAST_PATHS = {
    FIVE_DAY.name: "/five_day/{location_key}",
    DAILY.name: "/daily?lat={latitude:.4f}&lon={longitude:.4f}",
}


def hourly_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all scheduled loads on the stored tables and return row counts and sums per target."""
    output_dir = new_folder_path(spark, "feed-run")
    Stores.under(spark, output_dir).import_tables(
        data_dir, tables.SOLAR_VALUES, *_LOG_TABLES
    )
    return compute_target_totals(
        run_feeds(spark, data_dir, output_dir), SCHEDULED_TARGETS
    )


def feed_run_restart(
    spark: SparkSession, data_dir: str, writes_before_stop: int = 3
) -> DataFrame:
    """Stop a run between target writes, restart it, and return a summary of every stored load."""
    output_dir = new_folder_path(spark, "restart-drill")
    remaining_writes = count(writes_before_stop, -1)
    with suppress(LoadStoppedError):
        run_feeds(
            spark, data_dir, output_dir, should_stop=lambda: next(remaining_writes) <= 0
        )
    run_feeds(spark, None, output_dir)
    stores = run_feeds(spark, None, output_dir)
    return summarize_loads(
        {table: stores.read(table) for table in (*_LOG_TABLES, tables.COMBINED_WEATHER)}
    )


def warehouse_outage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a warehouse outage, rerun after recovery, and return the totals after each run."""
    output_dir = new_folder_path(spark, "outage-drill")
    stores = Stores.under(spark, output_dir).import_tables(
        data_dir, tables.SOLAR_VALUES, *_LOG_TABLES
    )

    def run_and_compute_totals(warehouse: ParquetStore) -> DataFrame:
        try:
            run_feeds(spark, data_dir, output_dir, warehouse=warehouse)
            has_failed = False
        except StoreWriteError:
            has_failed = True
        totals_df = compute_target_totals(stores, SCHEDULED_TARGETS)
        return materialize(totals_df.withColumn("run_failed", lit(has_failed)))

    outage_df = run_and_compute_totals(ParquetStore(spark, "unreachable://warehouse"))
    recovered_df = run_and_compute_totals(stores.warehouse)
    return union_with_label("phase", {"outage": outage_df, "recovered": recovered_df})


def fallback_promotion(
    spark: SparkSession, data_dir: str, promoted_at: datetime = datetime(2024, 11, 10)
) -> DataFrame:
    """Rebuild a lost warehouse from the fallback store and return the rows of its four tables."""
    fallback_tables = (
        tables.SOLAR_VALUES,
        tables.FIVE_DAY_FALLBACK,
        tables.DAILY_FALLBACK,
    )
    stores = create_scratch_stores(spark).import_tables(data_dir, *fallback_tables)
    recovery.promote_fallback(stores.fallback, stores.warehouse, promoted_at)

    def read_with_common_schema(target: tables.Table) -> DataFrame:
        def column_or_null(data_type: str, *candidates: str) -> Column:
            return coalesce(
                *(target.columns.keys() & candidates), lit(None).cast(data_type)
            )

        return stores.read(target).select(
            "site_id",
            col(target.stamp).alias("load_stamp"),
            day_of(target.dated_by).alias("day"),
            column_or_null("timestamp_ntz", "production_time").alias("reading_time"),
            column_or_null("double", target.measure).alias("value"),
            column_or_null("string", "day_phrase", "weather_description").alias(
                "phrase"
            ),
            column_or_null("timestamp_ntz", "sunrise").alias("sunrise"),
            column_or_null("timestamp_ntz", "sunset").alias("sunset"),
            column_or_null("double", "daylight").alias("daylight"),
        )

    targets = (*_LOG_TABLES, tables.COMBINED_WEATHER)
    return union_with_label(
        "target", {target.name: read_with_common_schema(target) for target in targets}
    )


def forecast_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync missing forecast snapshots between the stores and return each snapshot's outcome."""
    stores = create_scratch_stores(spark)
    stores.import_tables(data_dir, *(load.target for load in loads.FORECAST_LOADS))
    return recovery.sync_forecasts(stores)


def subscription_schedule(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 9, 27),
    last_run: date = date(2024, 11, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Queue each digest due in the run date range once and return the full queue."""
    store = ParquetStore(spark, output_dir or new_folder_path(spark, "queue"))
    subscriptions_df = tables.SUBSCRIPTIONS.read(spark, data_dir)
    sites_df = tables.SITES.read(spark, data_dir)
    subscriptions.queue_deliveries(
        store, subscriptions_df, sites_df, Span(first_run, last_run)
    )
    return store.read(subscriptions.DELIVERY_QUEUE)


def site_forecast_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land recorded forecasts from per-site URLs and return each request's outcome."""
    source = RecordedSource(tables.PAYLOADS.read(spark, data_dir))
    requests = source.requests(FIVE_DAY, DAILY)
    site_registry = read_site_registry(spark, data_dir)
    archive = Archive(spark, new_folder_path(spark, "landing"))
    return extracts.fetch_from_site_paths(
        requests, site_registry, _FORECAST_PATHS, source, archive
    )


def readings_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load energy and power into both current-state tables and the log, and return all rows."""
    targets = [load.target for load in loads.READING_LOADS]
    stores = create_scratch_stores(spark).import_tables(data_dir, *targets)
    with Loader(stores, loads.READING_LOADS) as loader:
        loader.load_payloads(tables.PAYLOADS.read(spark, data_dir))

    def read_with_common_schema(target: tables.Table) -> DataFrame:
        site_col, time_col, value_col, _ = target.columns
        load_time_col = target.stamp or lit(None).cast("timestamp_ntz")
        readings_df = stores.read(target).select(
            site_col, time_col, value_col, load_time_col
        )
        return readings_df.toDF("site_id", "reading_time", "value", "time_inserted")

    return union_with_label(
        "target", {target.name: read_with_common_schema(target) for target in targets}
    )


def five_day_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five-day responses into two empty stores and return the rows of both."""
    return _load_forecasts(
        spark, data_dir, loads.FIVE_DAY_APPEND, loads.FIVE_DAY_UPSERT
    )


def daily_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily forecast responses into two empty stores and return the rows of both."""
    return _load_forecasts(
        spark, data_dir, loads.DAILY_APPEND, loads.DAILY_APPEND_FALLBACK
    )


def readings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land the recorded energy and power responses and return their data lines."""
    source = RecordedSource(tables.PAYLOADS.read(spark, data_dir))
    archive = Archive(spark, new_folder_path(spark, "landing"))
    return extracts.extract_readings(source.requests(ENERGY, POWER), source, archive)


def five_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten recorded five-day documents to CSV and return the rows, null strings as ``''``."""
    return _extract_forecasts(spark, data_dir, FIVE_DAY).fillna("")


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten recorded daily documents to CSV and return the rows."""
    return _extract_forecasts(spark, data_dir, DAILY)


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every response verbatim and return the size and digest of each stored body."""
    archive = Archive(spark, new_folder_path(spark, "landing"))
    archive.replace_loads(tables.PAYLOADS.read(spark, data_dir))
    return build_manifest(archive.read())


def staging_replace(
    spark: SparkSession,
    data_dir: str,
    second_pass_from: datetime = datetime(2024, 11, 11),
) -> DataFrame:
    """Overwrite staging with each site's latest pull in two passes and return the final totals."""
    is_first_pass = col("as_of") < time_literal(second_pass_from)
    with Loader(create_scratch_stores(spark)) as loader:

        def stage_twice(feed: Feed) -> None:
            pulls_df = feed.staging.read(spark, data_dir)
            for pass_filter in (is_first_pass, ~is_first_pass):
                loader.stage_and_load(
                    feed, get_latest_pulls(pulls_df.where(pass_filter))
                )

        run_concurrently(spark, [partial(stage_twice, feed) for feed in FEEDS])
    return compute_staging_totals(loader.stores)


def energy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged energy pulls into the current-state table and return the full table."""
    return _upsert_readings(spark, data_dir, loads.ENERGY_UPSERT)


def power_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged power pulls into the current-state table and return the full table."""
    return _upsert_readings(spark, data_dir, loads.POWER_UPSERT)


def production_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and recent staged readings to the production log and return the appended rows."""
    return _append_to_warehouse(spark, data_dir, loads.PRODUCTION_APPEND)


def five_day_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged five-day pulls to their history table and return the appended rows."""
    return _append_to_warehouse(spark, data_dir, loads.FIVE_DAY_APPEND)


def daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged daily pulls to their history table and return the appended rows."""
    return _append_to_warehouse(spark, data_dir, loads.DAILY_APPEND)


def five_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fallback from history, upsert the staged five-day pulls, and return the table."""
    stores = create_scratch_stores(spark)
    history_df = tables.FIVE_DAY_HISTORY.read(spark, data_dir)
    seed_fallback = partial(
        maintenance.seed_five_day_fallback, stores.fallback, history_df
    )
    _load_staged(stores, data_dir, loads.FIVE_DAY_UPSERT, seed_fallback)
    return stores.read(tables.FIVE_DAY_FALLBACK)


def daily_append_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged daily pulls to an empty fallback, truncating text, and return the table."""
    stores = create_scratch_stores(spark)
    _load_staged(stores, data_dir, loads.DAILY_APPEND_FALLBACK)
    return stores.read(tables.DAILY_FALLBACK)


def combined_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's latest five-day forecast with its sunrise, sunset and daylight hours."""
    warehouse = create_scratch_stores(spark).warehouse
    warehouse.replace(
        tables.COMBINED_WEATHER, combine_weather(Histories.read(spark, data_dir))
    )
    return warehouse.read(tables.COMBINED_WEATHER)


def combined_weather_incremental(
    spark: SparkSession,
    data_dir: str,
    first_sees_until: datetime = datetime(2024, 11, 4),
) -> DataFrame:
    """Return the combined table after three incremental refreshes.

    The first uses snapshots recorded before ``first_sees_until``, the second adds the remaining
    five-day snapshots, and the third uses all snapshots.
    """
    full_histories = Histories.read(spark, data_dir)
    early_histories = full_histories.where(
        col("time_recorded") < time_literal(first_sees_until)
    )
    warehouse = create_scratch_stores(spark).warehouse
    for histories in (
        early_histories,
        Histories(full_histories.five_day, early_histories.daily),
        full_histories,
    ):
        combined.refresh(warehouse, histories)
    return warehouse.read(tables.COMBINED_WEATHER)


def combined_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the combined table as if refreshed after every historical load."""
    warehouse = create_scratch_stores(spark).warehouse
    combined.rebuild(warehouse, Histories.read(spark, data_dir))
    return warehouse.read(tables.COMBINED_WEATHER)


def production_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unchanged versions from the production log and return the compacted log."""
    warehouse = (
        create_scratch_stores(spark)
        .import_tables(data_dir, tables.SOLAR_PRODUCTION)
        .warehouse
    )
    maintenance.compact_log(warehouse)
    return warehouse.read(tables.SOLAR_PRODUCTION)


def production_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log from the current-state table and return new rows with what they replace."""
    warehouse = (
        create_scratch_stores(spark)
        .import_tables(data_dir, tables.SOLAR_PRODUCTION)
        .warehouse
    )
    return maintenance.backfill_log(
        warehouse, tables.SOLAR_VALUES.read(spark, data_dir)
    )


def energy_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged energy, then the valid rows of rejected pulls, and return the full table."""
    stores = create_scratch_stores(spark)
    load = loads.ENERGY_UPSERT
    _load_staged(
        stores, data_dir, load, partial(stores.import_tables, data_dir, load.target)
    )
    maintenance.salvage_readings(stores, load.feed, load.target)
    return stores.read(load.target)


def _load_forecasts(
    spark: SparkSession, data_dir: str, *one_per_store: Load
) -> DataFrame:
    stores = create_scratch_stores(spark)
    with Loader(stores, one_per_store) as loader:
        loader.load_payloads(tables.PAYLOADS.read(spark, data_dir))
    targets = (load.target for load in one_per_store)
    return union_with_label(
        "store", {target.home: stores.read(target) for target in targets}
    )


def _extract_forecasts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    source = RecordedSource(tables.PAYLOADS.read(spark, data_dir))
    csv_dir = extracts.extract_to_csv(
        feed, source.requests(feed), source, new_folder_path(spark, "csv")
    )
    return read_csv(spark, csv_dir, feed.staging)


def _load_staged(
    stores: Stores, data_dir: str, load: Load, *setup_steps: Callable[[], object]
) -> str:
    """Load a staged feed and return the batch name. Setup runs concurrently with the audit."""
    with Loader(stores, [load]) as loader:
        audit = partial(
            loader.audit, load.feed, load.feed.staging.read(stores.spark, data_dir)
        )
        pulls, *_ = run_concurrently(stores.spark, [audit, *setup_steps])
        loader.load_audited(load.feed, pulls)
    return loader.batch


def _upsert_readings(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    stores = create_scratch_stores(spark)
    _load_staged(
        stores, data_dir, load, partial(stores.import_tables, data_dir, load.target)
    )
    return stores.read(load.target).drop("as_of")


def _append_to_warehouse(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    stores = create_scratch_stores(spark)
    import_target = partial(stores.import_tables, data_dir, load.target)
    return stores.warehouse.read_batch(
        load.target, _load_staged(stores, data_dir, load, import_target)
    )
