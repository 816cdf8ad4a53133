"""Streaming jobs over the forecast histories: change alerts and provider pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from heliospark.functions.times import HOUR, floor_time
from heliospark.functions.values import all_not_null
from heliospark.operators.sequences import OrderedGroups, detect_skewed_sites
from heliospark.operators.spans import collect_distinct_days
from heliospark.operators.weather import Histories
from heliospark.sources.parquet_store import ParquetStore
from heliospark.streaming.jobs import StreamJob
from heliospark.tables import Table

_SITE_DAY_COLUMNS = {"site_id": "bigint", "the_date": "date"}
_SITE_HOUR_DAY_COLUMNS = {
    "site_id": "bigint",
    "hour_start": "timestamp_ntz",
    "day": "date",
}

LATEST_VIEWS = Table(
    "latest_forecast_views",
    _SITE_DAY_COLUMNS
    | {"time_recorded": "timestamp_ntz", "max_temp": "double", "wet": "boolean"},
    key=tuple(_SITE_DAY_COLUMNS),
    version=("time_recorded",),
    dated_by="the_date",
)
FORECAST_ALERTS = Table(
    "forecast_alerts",
    {
        **_SITE_DAY_COLUMNS,
        "time_recorded": "timestamp_ntz",
        "previous_recorded": "timestamp_ntz",
        "old_max_temp": "double",
        "new_max_temp": "double",
        "old_wet": "boolean",
        "new_wet": "boolean",
    },
    stamp="time_recorded",
    dated_by="time_recorded",
)
LATEST_HIGHS = Table(
    "last_hourly_highs",
    _SITE_HOUR_DAY_COLUMNS
    | {"provider": "string", "time_recorded": "timestamp_ntz", "max_temp": "double"},
    key=(*_SITE_HOUR_DAY_COLUMNS, "provider"),
    version=("time_recorded", "max_temp"),
    dated_by="hour_start",
)
PROVIDER_PAIRS = Table(
    "provider_pairs",
    _SITE_HOUR_DAY_COLUMNS
    | {"five_day_max": "double", "daily_max": "double", "blended_max": "double"},
    key=tuple(_SITE_HOUR_DAY_COLUMNS),
    dated_by="hour_start",
)


def forecast_changes_job(
    five_day: DataFrame, store: ParquetStore, degrees: float = 5.0
) -> StreamJob:
    """Alert when a day's precipitation flag flips or its high changes by at least ``degrees``.

    Each site's snapshots must arrive complete and in order. A snapshot that is no newer than the
    latest stored forecast for a day is treated as a redelivery.
    """
    key_columns = list(_SITE_DAY_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        forecasts_df = batch_df.groupBy(*key_columns, "time_recorded").agg(
            F.max("max_temp").alias("max_temp"), bool_or("day_precip").alias("wet")
        )
        latest_df = store.read_days(
            LATEST_VIEWS, collect_distinct_days(batch_df, "the_date")
        )
        last_seen_df = latest_df.select(
            *key_columns, col("time_recorded").alias("seen_until")
        )
        is_new = coalesce(col("time_recorded") > col("seen_until"), lit(True))
        new_df = (
            forecasts_df.join(last_seen_df, key_columns, "left")
            .where(is_new)
            .drop("seen_until")
        )

        ordered_groups = OrderedGroups.by_time(
            key_columns, "time_recorded", detect_skewed_sites(batch_df, "time_recorded")
        )
        with_previous_df = ordered_groups.with_previous(
            latest_df.unionByName(new_df), *LATEST_VIEWS.values
        )
        # Write alerts first: once the forecasts are upserted, a retried batch finds no new rows.
        store.append(
            FORECAST_ALERTS, _build_alerts(with_previous_df, degrees), batch_id
        )
        store.upsert(LATEST_VIEWS, forecasts_df)

    return StreamJob(five_day.where(all_not_null("the_date")), process_batch)


def build_provider_pairs_job(streams: Histories, store: ParquetStore) -> StreamJob:
    """Pair and average the two providers' latest highs per site, hour and forecast day.

    Each provider's latest highs are persisted, so the other provider's data can arrive
    arbitrarily late. A batch reads only the day partitions in which its rows were recorded.
    """

    def provider_max_temp(provider: str) -> Column:
        provider_temp = when(col("provider") == provider, col("max_temp"))
        return F.max(provider_temp).alias(f"{provider}_max")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        store.upsert(LATEST_HIGHS, batch_df)
        stored_df = store.read_days(
            LATEST_HIGHS, collect_distinct_days(batch_df, "hour_start")
        )
        hourly_df = stored_df.groupBy(*PROVIDER_PAIRS.key).agg(
            provider_max_temp("five_day"), provider_max_temp("daily")
        )
        pairs_df = hourly_df.where(all_not_null("five_day_max", "daily_max"))
        blended_max = (col("five_day_max") + col("daily_max")) / 2
        store.replace_days(
            PROVIDER_PAIRS, pairs_df.withColumn("blended_max", blended_max)
        )

    highs_df = streams.stacked("max_temp").where(all_not_null("day", "max_temp"))
    hour_start = floor_time(col("time_recorded"), HOUR)
    return StreamJob(highs_df.withColumn("hour_start", hour_start), process_batch)


def _build_alerts(with_previous_df: DataFrame, degrees: float) -> DataFrame:
    changes_df = with_previous_df.withColumns(
        {
            "previous_recorded": col("previous.time_recorded"),
            "old_max_temp": col("previous.max_temp"),
            "new_max_temp": col("max_temp"),
            "old_wet": col("previous.wet"),
            "new_wet": col("wet"),
        }
    )
    meets_temp_threshold = (
        F.round(F.abs(col("new_max_temp") - col("old_max_temp")), 6) >= degrees
    )
    return changes_df.where(meets_temp_threshold | (col("new_wet") != col("old_wet")))
