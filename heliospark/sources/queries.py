"""Queries over a folder of tables: requests, rolling windows and decoded response bodies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliospark.feeds import DAILY, ENERGY, FIVE_DAY, POWER, Feed
from heliospark.operators.responses import decode_accepted, distinct_responses
from heliospark.sources import requests
from heliospark.tables import PAYLOADS, SITES, SOLAR_POWER_VALUES, SOLAR_VALUES, Table


def request_table(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 11, 10),
    last_run: date = date(2024, 11, 12),
) -> DataFrame:
    """Build each site's energy and power requests, with their windows, for a range of run dates."""
    return requests.build_reading_requests(
        SITES.read(spark, data_dir), first_run, last_run
    )


def energy_window(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 11, 5)
) -> DataFrame:
    """Return the stored energy readings in the rolling 30-day window for ``run_date``."""
    return _read_in_window(spark, data_dir, SOLAR_VALUES, ENERGY, run_date)


def power_window(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 11, 5)
) -> DataFrame:
    """Return the stored power readings in the rolling 26-day window for ``run_date``."""
    return _read_in_window(spark, data_dir, SOLAR_POWER_VALUES, POWER, run_date)


def flatten_five_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the accepted five-day responses into rows without writing anything."""
    return _decode_feed(spark, data_dir, FIVE_DAY)


def flatten_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the accepted daily responses into rows without writing anything."""
    return _decode_feed(spark, data_dir, DAILY)


def _read_in_window(
    spark: SparkSession, data_dir: str, table: Table, feed: Feed, run_date: date
) -> DataFrame:
    window = requests.WINDOWS[feed]
    readings_df = table.read(spark, data_dir, window.days(run_date)).drop("as_of")
    return readings_df.where(window.holds(col(table.dated_by), run_date))


def _decode_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return decode_accepted(distinct_responses(PAYLOADS.read(spark, data_dir)), feed)
