"""Control totals: stored row counts and sums after a job, per table and site."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from heliospark.feeds import FEEDS
from heliospark.operators.unions import union_with_label
from heliospark.sources.stores import Store, Stores
from heliospark.tables import PULL_KEY, Table


def compute_target_totals(stores: Stores, targets: Iterable[Table]) -> DataFrame:
    """Return the stored ``row_count`` and ``value_sum`` per ``target`` and site."""
    totals_by_target = {
        target.name: _compute_totals(stores.home_of(target), target, "site_id")
        for target in targets
    }
    return union_with_label("target", totals_by_target)


def compute_staging_totals(stores: Stores) -> DataFrame:
    """Return the staged ``row_count`` and ``value_sum`` per ``store``, staging table and pull."""

    def compute_store_totals(store: Store) -> DataFrame:
        totals_by_table = {
            feed.staging.name: _compute_totals(store, feed.staging, *PULL_KEY)
            for feed in FEEDS
        }
        return union_with_label("table_name", totals_by_table)

    totals_by_store = {
        name: compute_store_totals(store) for name, store in stores.by_name().items()
    }
    return union_with_label("store", totals_by_store)


def _compute_totals(store: Store, table: Table, *keys: str) -> DataFrame:
    grouped = store.read(table).groupBy(*keys)
    return grouped.agg(
        count("*").alias("row_count"), F.sum(table.measure).alias("value_sum")
    )
