"""Incremental loading and querying of the versioned production log.

Each load re-ingests a lookback window before the site's latest logged reading, so a 15-minute
interval that was still incomplete gets its final value. A reading therefore has multiple versions.
The last inserted version is current, and ties within a load resolve to the highest value.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, max_by

from heliospark.functions.times import time_literal
from heliospark.functions.values import all_not_null
from heliospark.operators.conform import conform_readings
from heliospark.operators.joins import join_without_broadcast, join_aggregate
from heliospark.operators.merge import get_latest_per_key
from heliospark.operators.pulls import AuditedPulls, broadcast_if_small
from heliospark.operators.sequences import (
    OrderedGroups,
    detect_skewed_sites,
    max_aggregate,
)
from heliospark.operators.snapshots import filter_new_snapshots
from heliospark.tables import PULL_KEY, SOLAR_PRODUCTION, Table

LOOKBACK = timedelta(hours=4)

READING_KEY = ["site_id", "production_time"]

CURRENT_READINGS = Table(
    "current_readings",
    SOLAR_PRODUCTION.columns,
    key=tuple(READING_KEY),
    version=("time_inserted", "production"),
    dated_by="production_time",
)


def get_high_water_marks(log_df: DataFrame) -> DataFrame:
    """Return the latest logged reading time for each site."""
    return log_df.groupBy("site_id").agg(
        F.max("production_time").alias("high_water_mark")
    )


def compute_pull_cutoffs(
    pulls: AuditedPulls,
    high_water_marks_df: DataFrame,
    log_df: DataFrame,
    lookback: timedelta = LOOKBACK,
    bootstrap: bool = True,
) -> DataFrame:
    """Compute the ``cutoff`` of each accepted energy pull that has values and is not yet logged.

    Cutoffs are the same as if each site's pulls were loaded sequentially, and are null until the
    site has a high-water mark. A pull either advances the mark to its latest reading or leaves it
    unchanged, so the mark is a running maximum and any number of pulls can be loaded in one pass.

    If ``bootstrap`` is false, sites without a high-water mark are skipped instead of fully loaded.
    """
    loaded_df = log_df.withColumnRenamed("time_inserted", "as_of")
    non_empty_df = pulls.accepted(keyed=False).where(all_not_null("last_filled"))
    new_pulls_df = filter_new_snapshots(non_empty_df, loaded_df, PULL_KEY)
    running_max_df = pulls.in_load_order().fold_before(
        new_pulls_df, reached=max_aggregate("last_filled")
    )
    cutoff = greatest("reached", "high_water_mark") - lit(lookback)
    joined_df = join_aggregate(
        running_max_df,
        high_water_marks_df,
        ["site_id"],
        "left" if bootstrap else "inner",
    )
    return joined_df.select(*PULL_KEY, cutoff.alias("cutoff"))


def apply_lookback_filter(pulls: AuditedPulls, cutoffs_df: DataFrame) -> DataFrame:
    """Return log rows for the readings at or after their pull's cutoff.

    Zero values are kept. Nulls and pulls missing from ``cutoffs_df`` are dropped.
    """
    non_null_df = pulls.rows.where(all_not_null("date", "value"))
    readings_df = conform_readings(non_null_df, "production_time", "production")
    is_recent = coalesce(col("production_time") >= col("cutoff"), lit(True))
    recent_df = readings_df.join(
        broadcast_if_small(cutoffs_df, pulls.count), PULL_KEY
    ).where(is_recent)
    return SOLAR_PRODUCTION.conform(
        recent_df.withColumnRenamed("as_of", "time_inserted")
    )


def current_readings(log_df: DataFrame) -> DataFrame:
    """Return the current version of each reading."""
    return get_latest_per_key(log_df, CURRENT_READINGS)


def reading_versions(log_df: DataFrame) -> DataFrame:
    """Aggregate the log to one row per reading and load."""
    by_version = log_df.groupBy(*READING_KEY, "time_inserted")
    return by_version.agg(
        F.max("production").alias("production"), F.min("production").alias("least")
    )


def current_production(log_df: DataFrame) -> DataFrame:
    """Return current readings with their version count, first insert time and revision flag."""
    return (
        reading_versions(log_df)
        .groupBy(*READING_KEY)
        .agg(
            max_by("production", "time_inserted").alias("production"),
            F.max("time_inserted").alias("time_inserted"),
            count("*").alias("versions"),
            F.min("time_inserted").alias("first_inserted"),
            (F.min("least") != F.max("production")).alias("was_revised"),
        )
    )


def compact(log_df: DataFrame) -> DataFrame:
    """Drop the versions whose value is unchanged from the previous version."""
    ordered_groups = OrderedGroups.by_time(
        READING_KEY, "time_inserted", detect_skewed_sites(log_df, "time_inserted")
    )
    versions_df = ordered_groups.with_previous(reading_versions(log_df), "production")
    changes_df = versions_df.where(
        ~col("production").eqNullSafe(col("previous.production"))
    )
    return SOLAR_PRODUCTION.conform(changes_df)


def find_missed_readings(
    values_df: DataFrame, log_df: DataFrame, inserted_at: datetime
) -> DataFrame:
    """Return log rows for current-state values that are missing from the log or differ from it.

    Rows are timestamped with ``inserted_at``. ``previous_production`` is the value being replaced,
    or null if the reading was missing.
    """
    expected_df = values_df.where(all_not_null("value")).select(
        "site_id",
        col("date").alias("production_time"),
        col("value").alias("production"),
    )
    logged_df = current_readings(log_df).select(
        *READING_KEY, col("production").alias("previous_production")
    )
    return (
        join_without_broadcast(expected_df, logged_df, READING_KEY, "left")
        .where(~col("production").eqNullSafe(col("previous_production")))
        .withColumn("time_inserted", time_literal(inserted_at))
        .select(*SOLAR_PRODUCTION.columns, "previous_production")
    )
