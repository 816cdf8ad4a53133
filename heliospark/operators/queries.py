"""Entry points that preview individual load steps on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from heliospark.feeds import DAILY, ENERGY, FIVE_DAY, POWER, Feed
from heliospark.operators import conform, production_log, snapshots, weather
from heliospark.operators.pulls import AuditedPulls
from heliospark.operators.unions import union_with_label
from heliospark.tables import DAILY_HISTORY, FIVE_DAY_HISTORY, SOLAR_PRODUCTION, Table


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed rows of the energy and power pulls that current-state tables accept."""

    def conform_feed(feed: Feed) -> DataFrame:
        accepted_df = _pulls(spark, data_dir, feed).accepted_rows(keyed=True)
        return conform.conform_readings(accepted_df, "reading_time", "value")

    return union_with_label(
        "feed", {feed.name: conform_feed(feed) for feed in (ENERGY, POWER)}
    )


def conform_five_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable staged five-day pulls as typed, timestamped snapshots."""
    return conform.conform_five_day(
        _pulls(spark, data_dir, FIVE_DAY).accepted_rows(keyed=False)
    )


def conform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable staged daily pulls as typed, timestamped snapshots."""
    return conform.conform_daily(
        _pulls(spark, data_dir, DAILY).accepted_rows(keyed=False)
    )


def unseen_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged forecast pulls not yet in their history table, with row counts."""
    snapshot_key = ["site_id", "time_recorded"]

    def find_new_pulls(feed: Feed, history_table: Table) -> DataFrame:
        staged_df = feed.staging.read(spark, data_dir).withColumnRenamed(
            "as_of", "time_recorded"
        )
        pulls_df = staged_df.groupBy(*snapshot_key).agg(count("*").alias("row_count"))
        return snapshots.filter_new_snapshots(
            pulls_df, history_table.read(spark, data_dir), snapshot_key
        )

    history_tables = {FIVE_DAY: FIVE_DAY_HISTORY, DAILY: DAILY_HISTORY}
    return union_with_label(
        "feed",
        {
            feed.name: find_new_pulls(feed, history_tables[feed])
            for feed in history_tables
        },
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest reading time in the production log."""
    return production_log.get_high_water_marks(SOLAR_PRODUCTION.read(spark, data_dir))


def attach_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reading time that each pending energy pull may append to the log."""
    pulls = _pulls(spark, data_dir, ENERGY)
    log_df = SOLAR_PRODUCTION.read(spark, data_dir)
    return production_log.compute_pull_cutoffs(
        pulls, production_log.get_high_water_marks(log_df), log_df
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five-day forecast rows for each site and day, including ties."""
    return snapshots.get_latest_snapshot(
        FIVE_DAY_HISTORY.read(spark, data_dir), "the_date"
    )


def latest_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot time and snapshot count of each site-day's five-day forecast."""
    return snapshots.get_latest_snapshot_time(
        FIVE_DAY_HISTORY.read(spark, data_dir), "the_date"
    )


def sun_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's earliest sunrise and latest sunset."""
    return weather.compute_sun_envelope(DAILY_HISTORY.read(spark, data_dir))


def join_sun_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five-day forecast rows of all snapshots to their day's sunrise and sunset."""
    return weather.join_sun_envelope(*weather.Histories.read(spark, data_dir))


def _pulls(spark: SparkSession, data_dir: str, feed: Feed) -> AuditedPulls:
    return AuditedPulls.of(feed.staging.read(spark, data_dir), feed)
