"""Scheduled run: land the responses of all sites and load them into both stores.

A run claims an archive intake (a batch of landed responses) and marks it finished after its last
write. If interrupted, the next run retries it with the same responses and batch name before
processing new data. Every write is idempotent, so each target receives each load exactly once.
While one store is down, the other keeps receiving later intakes. Each store loads them in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from heliospark.feeds import DAILY, ENERGY, FIVE_DAY, POWER
from heliospark.operators.responses import ACCEPTED, accepted
from heliospark.plans import combined
from heliospark.plans.loads import (
    ENERGY_UPSERT,
    FORECAST_LOADS,
    PRODUCTION_APPEND,
    Load,
    Loader,
    StoreWriteError,
)
from heliospark.session import run_concurrently
from heliospark.sources.archive import Archive
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import Store, Stores
from heliospark.tables import (
    COMBINED_WEATHER,
    LANDING,
    PAYLOADS,
    PULL_KEY,
    WAREHOUSE,
    Table,
)

# Power is staged by the scheduled run, but merged only by the readings and CSV loads.
SCHEDULED_LOADS = (ENERGY_UPSERT, PRODUCTION_APPEND, *FORECAST_LOADS)
SCHEDULED_TARGETS = (*(load.target for load in SCHEDULED_LOADS), COMBINED_WEATHER)

FINISHED_LOADS = Table(
    "finished_loads",
    {
        "load_id": "string",
        "as_of": "timestamp_ntz",
        "responses": "bigint",
        "refused": "bigint",
    },
    stamp="as_of",
    dated_by="as_of",
)


def open_archive(spark: SparkSession, output_dir: str) -> Archive:
    return Archive(spark, f"{output_dir}/{LANDING}")


def run_feeds(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str,
    *,
    fallback: Store | None = None,
    warehouse: ParquetStore | None = None,
    loads: Sequence[Load] = SCHEDULED_LOADS,
    should_stop: Callable[[], bool] | None = None,
) -> Stores:
    """Land ``<input_dir>/payloads.parquet`` and load everything landed that is not loaded yet.

    However many hourly loads are waiting, they go through in one pass, with the result that
    loading each site's responses one at a time in ``as_of`` order would have.

    Args:
        input_dir: None to work only from what is stored, as after a fetch or a failure.
        output_dir: Holds the folders ``landing``, ``warehouse`` and ``fallback``.
        fallback: A store to use instead of the ``fallback`` folder.
        warehouse: A store to use instead of the ``warehouse`` folder.
        loads: The targets to write; add ``POWER_UPSERT`` to merge power as well.
        should_stop: Asked before each target write; see ``Loader``.

    Raises:
        StoreFailed: Once everything has reached the store that did not fail.
    """
    archive = open_archive(spark, output_dir)
    stores = Stores.under(spark, output_dir, fallback, warehouse)
    if input_dir:
        archive.add(PAYLOADS.read(spark, input_dir))
    errors: dict[str, Exception] = {}
    for intake in archive.close_intake():
        pending_stores = (
            stores.by_name().keys() - archive.served_by_intake(intake) - errors.keys()
        )
        try:
            if pending_stores:
                loader = Loader(
                    stores, loads, f"run-{intake}", should_stop, homes=pending_stores
                )
                _execute_loads(archive.read_intake(intake), loader)
        except StoreWriteError as error:
            errors |= error.errors
        if errors:
            for store_name in pending_stores - errors.keys():
                archive.mark_served(intake, store_name)
        else:
            archive.finish_intake(intake)
    if errors:
        raise StoreWriteError(errors)
    return stores


def _execute_loads(landed_df: DataFrame, loader: Loader) -> None:
    with loader:
        # Each landed file holds one feed. Rebalance, or a few tasks would decode all the readings.
        validated_df = loader.screen(landed_df.hint("rebalance", *PULL_KEY))

        def load_forecasts() -> None:
            loader.load_feeds(validated_df, FIVE_DAY, DAILY)
            loader.stop_if_asked(COMBINED_WEATHER)
            accepted_df = accepted(validated_df, FIVE_DAY, DAILY)
            loader.deliver(
                WAREHOUSE, combined.refresh_after_batch, accepted_df, loader.batch
            )

        load_readings = partial(loader.load_feeds, validated_df, ENERGY, POWER)
        quarantine = partial(loader.quarantine, validated_df)
        run_concurrently(
            landed_df.sparkSession, [load_forecasts, load_readings, quarantine]
        )
        finished_loads_df = validated_df.groupBy("load_id").agg(
            F.max("as_of").alias("as_of"),
            count("*").alias("responses"),
            count_if(col("verdict") != ACCEPTED).alias("refused"),
        )
        loader.deliver(
            WAREHOUSE,
            ParquetStore.append,
            FINISHED_LOADS,
            finished_loads_df,
            loader.batch,
        )
