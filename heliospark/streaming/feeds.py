"""Streaming jobs that load landed responses into the stores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from heliospark.feeds import DAILY, FIVE_DAY
from heliospark.operators.responses import filter_by_feeds
from heliospark.plans import combined
from heliospark.plans.loads import (
    ENERGY_UPSERT,
    FORECAST_LOADS,
    POWER_UPSERT,
    PRODUCTION_APPEND,
    Load,
    Loader,
)
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import Stores
from heliospark.streaming.jobs import StreamJob
from heliospark.tables import WAREHOUSE, Table

LATEST_RESPONSES = Table(
    "newest_forecast_responses",
    {"site_id": "bigint", "feed": "string", "as_of": "timestamp_ntz"},
    key=("site_id", "feed"),
    version=("as_of",),
)


def current_state_job(payloads: DataFrame, stores: Stores) -> StreamJob:
    """Upsert energy and power responses into the current-state tables, in any arrival order."""
    return _build_load_job(payloads, stores, [ENERGY_UPSERT, POWER_UPSERT])


def production_log_job(payloads: DataFrame, stores: Stores) -> StreamJob:
    """Append energy responses to the production log. They must arrive in ``as_of`` order per site."""
    return _build_load_job(payloads, stores, [PRODUCTION_APPEND])


def forecasts_job(payloads: DataFrame, stores: Stores) -> StreamJob:
    """Write both providers' snapshots to both stores, then refresh the combined table.

    Each site's responses must arrive in ``as_of`` order. The two responses for one ``as_of`` may
    be split across micro-batches, and a premature refresh cannot be undone. A site's latest
    refresh is therefore deferred until both arrive, a later response arrives, or the job finishes.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with Loader(stores, FORECAST_LOADS, batch, keep_staged=False) as loader:
            loader.deliver(
                WAREHOUSE,
                _refresh_complete_loads,
                loader.load_payloads(batch_df),
                batch,
            )

    def flush_pending_refreshes() -> None:
        combined.refresh_pending_sites(
            stores.warehouse, _get_latest_loads(stores.warehouse)
        )

    forecasts = filter_by_feeds(payloads, FIVE_DAY, DAILY)
    return StreamJob(
        forecasts, process_batch, reads_batch_once=True, finish=flush_pending_refreshes
    )


def _build_load_job(
    payloads: DataFrame, stores: Stores, loads: Sequence[Load]
) -> StreamJob:
    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with Loader(stores, loads, batch, keep_staged=False) as loader:
            loader.load_payloads(batch_df)

    feed_payloads = filter_by_feeds(payloads, *(load.feed for load in loads))
    return StreamJob(feed_payloads, process_batch, reads_batch_once=True)


def _refresh_complete_loads(
    warehouse: ParquetStore, responses: DataFrame, batch: str
) -> None:
    """Refresh the batch's sites for the ``as_of`` times that can receive no more responses."""
    warehouse.upsert(LATEST_RESPONSES, responses)
    just_before_as_of = col("as_of") - lit(timedelta.resolution)
    last_refresh = when(col("has_both"), col("as_of")).otherwise(just_before_as_of)
    sites = responses.groupBy("site_id").agg(F.min("as_of").alias("first_refresh"))
    sites = sites.join(_get_latest_loads(warehouse), "site_id").withColumn(
        "last_refresh", last_refresh
    )
    combined.catch_up(warehouse, sites, batch)


def _get_latest_loads(warehouse: ParquetStore) -> DataFrame:
    has_both_feeds = (count("*") == 2) & (F.min("as_of") == F.max("as_of"))
    responses_by_site = warehouse.read(LATEST_RESPONSES).groupBy("site_id")
    return responses_by_site.agg(
        F.max("as_of").alias("as_of"), has_both_feeds.alias("has_both")
    )
