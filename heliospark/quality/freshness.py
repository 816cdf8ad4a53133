"""Load summaries and per-site freshness checks for the append-only tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from heliospark.folders import materialize
from heliospark.functions.times import DAY, day_of, hours_between, time_literal
from heliospark.functions.values import zero_if_null
from heliospark.operators.sequences import OrderedGroups, detect_skewed_sites
from heliospark.operators.unions import union_with_label
from heliospark.tables import Table


def summarize_loads(logs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and date range per ``target``, site and ``load_stamp``."""
    grouped = _union_load_days(logs).groupBy("target", "site_id", "load_stamp")
    return grouped.agg(
        count("*").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def check_feed_freshness(
    sites_df: DataFrame,
    logs: Mapping[Table, DataFrame],
    checked_at: datetime,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Report load count, last load, longest gap and staleness per registered site and table."""
    keys = ["site_id", "target"]
    loads_df = materialize(summarize_loads(logs))
    ordered_groups = OrderedGroups.by_time(
        keys, "load_stamp", detect_skewed_sites(loads_df)
    )
    gap_hours = hours_between(col("previous.load_stamp"), col("load_stamp"))
    load_stats_df = (
        ordered_groups.with_previous(loads_df, "load_stamp")
        .groupBy(*keys)
        .agg(
            count("*").alias("loads"),
            F.max("load_stamp").alias("last_load"),
            F.max("last_day").alias("newest_day"),
            F.max(gap_hours).alias("longest_gap_hours"),
        )
    )
    expected_df = sites_df.select(
        "site_id", explode(lit([table.name for table in logs])).alias("target")
    )
    is_stale = coalesce(
        col("last_load") < time_literal(checked_at - stale_after), lit(True)
    )
    return expected_df.join(load_stats_df, keys, "left").withColumns(
        {"loads": zero_if_null(col("loads")), "is_stale": is_stale}
    )


def _union_load_days(logs: Mapping[Table, DataFrame]) -> DataFrame:
    def select_load_days(table: Table) -> DataFrame:
        columns = [
            col(table.stamp).alias("load_stamp"),
            day_of(table.dated_by).alias("day"),
        ]
        return logs[table].select("site_id", *columns)

    return union_with_label(
        "target", {table.name: select_load_days(table) for table in logs}
    )
