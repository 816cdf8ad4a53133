"""Recover one store from the other. Run these jobs between scheduled runs, not during one."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, isnull, lit, when

from heliospark.feeds import DAILY, FIVE_DAY
from heliospark.folders import ScratchSpace, materialize
from heliospark.functions.times import time_literal
from heliospark.functions.values import all_not_null
from heliospark.operators.conform import fit_fallback_widths
from heliospark.operators.joins import join_aggregate
from heliospark.operators.shares import DaySizes
from heliospark.operators.unions import union_with_label
from heliospark.operators.weather import replay_refreshes
from heliospark.plans.combined import read_histories
from heliospark.session import run_concurrently
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import Store, Stores, append_unseen
from heliospark.tables import (
    COMBINED_WEATHER,
    DAILY_FALLBACK,
    DAILY_HISTORY,
    FALLBACK,
    FIVE_DAY_FALLBACK,
    FIVE_DAY_HISTORY,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
    WAREHOUSE,
    Table,
)

REJECTED_SNAPSHOTS = Table(
    "refused_five_day_snapshots",
    {**FIVE_DAY_HISTORY.columns, "reason": "string"},
    stamp="time_recorded",
    dated_by="time_recorded",
)

_FORECAST_TABLES = {
    FIVE_DAY.name: (FIVE_DAY_HISTORY, FIVE_DAY_FALLBACK),
    DAILY.name: (DAILY_HISTORY, DAILY_FALLBACK),
}
_SNAPSHOT_KEY = ["site_id", "time_recorded"]
_PROMOTION_BATCH = "promotion"


def promote_fallback(
    fallback: Store, warehouse: ParquetStore, promoted_at: datetime
) -> None:
    """Populate a new warehouse from the fallback alone, so that scheduled runs can resume.

    Each current value is logged once with timestamp ``promoted_at``. Fallback snapshots are copied
    unchanged to the history tables, and the combined table is rebuilt by replaying a refresh after
    each. Every table is written atomically and exactly once, even across interruptions and retries.
    """
    values_df = fallback.read(SOLAR_VALUES).where(all_not_null("value"))
    log_df = values_df.select("site_id", "date", "value", time_literal(promoted_at))
    dfs_by_table = {
        history: fallback.read(copy) for history, copy in _FORECAST_TABLES.values()
    }
    dfs_by_table[SOLAR_PRODUCTION] = log_df.toDF(*SOLAR_PRODUCTION.columns)

    def append(table: Table, df: DataFrame) -> None:
        append_unseen(
            warehouse, table, df, _PROMOTION_BATCH, sizes=DaySizes.of(df, table)
        )

    run_concurrently(
        warehouse.spark, [partial(append, *item) for item in dfs_by_table.items()]
    )
    with ScratchSpace(warehouse.spark) as scratch:
        append(
            COMBINED_WEATHER, scratch.save(replay_refreshes(read_histories(warehouse)))
        )


def sync_forecasts(stores: Stores) -> DataFrame:
    """Copy forecast snapshots that exist in only one store to the other.

    Returns one row per ``feed`` and snapshot, with its ``outcome`` and the ``warehouse_rows`` and
    ``fallback_rows`` counts after the sync. Snapshots in both stores are left unchanged, even if
    ``different``. The combined table picks up the copied snapshots on its next rebuild.
    """
    jobs = [
        partial(_sync_feed, stores, *tables) for tables in _FORECAST_TABLES.values()
    ]
    return union_with_label(
        "feed", dict(zip(_FORECAST_TABLES, run_concurrently(stores.spark, jobs)))
    )


def _sync_feed(stores: Stores, history: Table, copy: Table) -> DataFrame:
    def read_both_stores() -> DataFrame:
        return union_with_label(
            "store", {table.home: stores.read(table) for table in (history, copy)}
        )

    outcomes_df = materialize(
        _classify_snapshots(read_both_stores(), history, is_keyed=bool(copy.key))
    )

    def read_snapshots(table: Table, outcome: str) -> DataFrame:
        matching_df = outcomes_df.where(col("outcome") == outcome)
        return join_aggregate(stores.read(table), matching_df, _SNAPSHOT_KEY)

    stores.warehouse.append(history, read_snapshots(copy, "to_warehouse"))
    missing_df = fit_fallback_widths(read_snapshots(history, "to_fallback"))
    if copy.key:
        stores.fallback.upsert(copy, missing_df)
        append_unseen(
            stores.warehouse, REJECTED_SNAPSHOTS, read_snapshots(history, "refused")
        )
    else:
        stores.fallback.append(copy, missing_df)
    row_counts_df = _count_rows_per_store(read_both_stores(), *_SNAPSHOT_KEY)
    return outcomes_df.drop("reason").join(row_counts_df, _SNAPSHOT_KEY)


def _classify_snapshots(df: DataFrame, history: Table, is_keyed: bool) -> DataFrame:
    """Return each snapshot's sync ``outcome`` and any ``reason`` a keyed table would reject it."""
    warehouse_rows = col("warehouse_rows")
    fallback_rows = col("fallback_rows")
    daily_counts_df = (
        _count_rows_per_store(fit_fallback_widths(df), *history.columns)
        .groupBy(*_SNAPSHOT_KEY, col(history.dated_by).alias("day"))
        .agg(
            bool_and(warehouse_rows == fallback_rows).alias("is_equal"),
            F.sum(warehouse_rows).alias("warehouse_rows"),
            F.sum(fallback_rows).alias("fallback_rows"),
        )
    )
    reason = when(bool_or(isnull("day")), "null_key")
    reason = reason.when(F.max(warehouse_rows) > 1, "repeated_key")
    outcome = (
        when(F.sum(warehouse_rows) == 0, "to_warehouse")
        .when(bool_and("is_equal"), "equal")
        .when(F.sum(fallback_rows) > 0, "different")
        .when(lit(is_keyed) & reason.isNotNull(), "refused")
        .otherwise("to_fallback")
    )
    return daily_counts_df.groupBy(*_SNAPSHOT_KEY).agg(
        outcome.alias("outcome"), reason.alias("reason")
    )


def _count_rows_per_store(df: DataFrame, *keys: str) -> DataFrame:
    store_names = WAREHOUSE, FALLBACK
    counts = (
        count_if(col("store") == name).alias(f"{name}_rows") for name in store_names
    )
    return df.groupBy(*keys).agg(*counts)
