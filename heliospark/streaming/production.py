"""Streaming aggregation of daily energy totals from the production log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from heliospark.functions.times import day_of
from heliospark.operators.production_log import CURRENT_READINGS
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.operators.spans import collect_distinct_days
from heliospark.sources.parquet_store import ParquetStore
from heliospark.streaming.jobs import StreamJob
from heliospark.tables import Table

LIVE_DAILY_PRODUCTION = Table(
    "live_daily_production",
    {
        "site_id": "bigint",
        "day": "date",
        "energy_wh": "double",
        "readings": "bigint",
        "updated_at": "timestamp_ntz",
    },
    key=tuple(SITE_DAY_KEY),
    dated_by="day",
)


def daily_production_job(log: DataFrame, store: ParquetStore) -> StreamJob:
    """Upsert the latest version of each reading and recompute the totals for the affected days.

    Totals are never adjusted by deltas, so neither late-arriving versions nor retried batches can
    make them drift.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        store.upsert(CURRENT_READINGS, batch_df)
        current_readings = store.read_days(
            CURRENT_READINGS, collect_distinct_days(batch_df, "production_time")
        )
        daily_totals = current_readings.groupBy(
            "site_id", day_of("production_time").alias("day")
        ).agg(
            F.sum("production").alias("energy_wh"),
            count("*").alias("readings"),
            F.max("time_inserted").alias("updated_at"),
        )
        store.replace_days(LIVE_DAILY_PRODUCTION, daily_totals)

    return StreamJob(log, process_batch)
