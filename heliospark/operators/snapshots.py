"""Choosing among the loads that an append-only table has accumulated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from heliospark.operators.joins import join_aggregate


def get_latest_snapshot(history: DataFrame, day: str) -> DataFrame:
    """The rows with the greatest ``time_recorded`` per site and non-null day; ties all stay.

    A ranking window would put all of a day's ties in one task. The maximum combines before its
    shuffle, and the join back to the rows can be split however many of them there are.
    """
    newest = history.groupBy("site_id", day).agg(
        F.max("time_recorded").alias("time_recorded")
    )
    return history.join(newest, newest.columns, "left_semi").select(*history.columns)


def get_latest_snapshot_time(history: DataFrame, day: str) -> DataFrame:
    """Per site and non-null day, the greatest ``time_recorded`` and the number of snapshots."""
    stamps = history.where(col(day).isNotNull()).select("site_id", day, "time_recorded")
    return (
        stamps.distinct()
        .groupBy("site_id", day)
        .agg(
            F.max("time_recorded").alias("time_recorded"), count("*").alias("snapshots")
        )
    )


def filter_new_snapshots(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The rows whose load, named by ``key``, has no row at all in ``stored``."""
    return join_aggregate(rows, stored.select(*key).distinct(), key, "left_anti")[
        rows.columns
    ]


def filter_uniquely_keyed_snapshots(history: DataFrame, day: str) -> DataFrame:
    """The snapshots that a keyed table can take: those with no null and no repeated day."""
    snapshot = ["site_id", "time_recorded"]
    is_flawed = count_distinct(day) < count("*")
    flawed = (
        history.groupBy(*snapshot).agg(is_flawed.alias("is_flawed")).where("is_flawed")
    )
    return join_aggregate(history, flawed, snapshot, "left_anti")
