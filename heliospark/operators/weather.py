"""Combined weather: one provider's latest forecast per day with the other's sunrise and sunset.

The combined table is refreshed after every load. A refresh appends combined rows for the five-day
snapshots not yet in the table and never updates existing rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rank

from heliospark.functions.times import hours_between
from heliospark.functions.values import all_not_null, round_to_int
from heliospark.operators.joins import join_without_broadcast, join_aggregate
from heliospark.operators.sequences import (
    OrderedGroups,
    detect_skewed_sites,
    max_aggregate,
    min_aggregate,
)
from heliospark.operators.snapshots import get_latest_snapshot
from heliospark.operators.shares import GroupSizes
from heliospark.tables import COMBINED_WEATHER, DAILY_HISTORY, FIVE_DAY_HISTORY

_SITE_DAY_KEY = ["site_id", "the_date"]

# The per-day state a refresh needs, and the aggregate used to merge each field.
_DAY_STATE_AGGREGATES = {
    "time_recorded": max_aggregate("time_recorded"),
    "is_covered": max_aggregate("is_covered"),
    "sunrise": min_aggregate("sunrise"),
    "sunset": max_aggregate("sunset"),
}


class Histories(NamedTuple):
    """Snapshot histories from both forecast providers."""

    five_day: DataFrame
    daily: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Histories:
        return cls(
            FIVE_DAY_HISTORY.read(spark, folder), DAILY_HISTORY.read(spark, folder)
        )

    def where(self, condition: Column) -> Histories:
        return Histories(self.five_day.where(condition), self.daily.where(condition))

    def stacked(self, *columns: str) -> DataFrame:
        """Union both histories as site, timestamp, ``provider``, ``day`` and shared ``columns``."""

        def select_with_provider(
            history: DataFrame, provider: str, day_column: str
        ) -> DataFrame:
            labels = [lit(provider).alias("provider"), col(day_column).alias("day")]
            return history.select("site_id", "time_recorded", *labels, *columns)

        five_day = select_with_provider(self.five_day, "five_day", "the_date")
        return five_day.unionByName(
            select_with_provider(self.daily, "daily", "forecast_date")
        )


def daylight_hours() -> Column:
    return hours_between(col("sunrise"), col("sunset"))


def is_wet() -> Column:
    """Return whether a daily row forecasts rain or snow; nulls count as dry."""
    return coalesce(greatest("rain", "snow") > 0, lit(False))


def compute_sun_envelope(
    daily: DataFrame, day_column: str = "forecast_date"
) -> DataFrame:
    """Return the earliest sunrise and latest sunset across all snapshots, per site and day."""
    dated_df = daily.where(all_not_null("forecast_date")).withColumnRenamed(
        "forecast_date", day_column
    )
    grouped = dated_df.groupBy("site_id", day_column)
    return grouped.agg(
        F.min("sunrise").alias("sunrise"), F.max("sunset").alias("sunset")
    )


def join_sun_envelope(five_day: DataFrame, daily: DataFrame) -> DataFrame:
    """Join sunrise and sunset onto five-day rows, dropping days missing from either provider."""
    return join_aggregate(
        five_day, compute_sun_envelope(daily, "the_date"), _SITE_DAY_KEY
    )


def combine_weather(histories: Histories) -> DataFrame:
    """Return the rows one refresh over all of ``histories`` would append to an empty table."""
    latest = get_latest_snapshot(histories.five_day, "the_date")
    return _project_combined(join_sun_envelope(latest, histories.daily))


def replay_refreshes(histories: Histories) -> DataFrame:
    """Compute in one pass the rows that a refresh at each of a site's timestamps would append.

    ``refreshed_at`` identifies the refresh that appends each row.
    """
    observations = _build_observations(histories)
    sizes = GroupSizes.of(observations, "site_id")
    return _replay(
        observations,
        _build_refresh_ordering(observations, sizes),
        histories.five_day,
        sizes,
    )


def continue_refreshes(
    existing: Histories, incoming: Histories, first_refreshes: DataFrame
) -> DataFrame:
    """Replay ``incoming`` as ``replay_refreshes`` does, with ``existing`` as the initial state.

    ``first_refreshes`` contains the first ``refreshed_at`` for each site being refreshed.
    """
    initial_states = _aggregate_day_states(
        _build_observations(existing), *_SITE_DAY_KEY
    ).join(first_refreshes, "site_id")
    observations = _build_observations(incoming)
    five_day = existing.five_day.unionByName(incoming.five_day)
    sizes = GroupSizes.of(observations, "site_id")
    ordering = _build_refresh_ordering(observations, sizes)
    return _replay(observations.unionByName(initial_states), ordering, five_day, sizes)


def _build_observations(histories: Histories) -> DataFrame:
    """Project each history row to its day-state fields and the refresh that first sees it."""
    refreshed_at = col("time_recorded").alias("refreshed_at")
    five_day = histories.five_day.select(*_SITE_DAY_KEY, refreshed_at, "time_recorded")
    daily = histories.daily.withColumnRenamed("forecast_date", "the_date").select(
        *_SITE_DAY_KEY, refreshed_at, lit(True).alias("is_covered"), "sunrise", "sunset"
    )
    return five_day.unionByName(daily, allowMissingColumns=True).where(
        all_not_null("the_date")
    )


def _build_refresh_ordering(
    observations: DataFrame, sizes: GroupSizes
) -> OrderedGroups:
    is_skewed = detect_skewed_sites(
        observations, "refreshed_at", most_rows=sizes.largest
    )
    return OrderedGroups.by_time(_SITE_DAY_KEY, "refreshed_at", is_skewed)


def _aggregate_day_states(observations: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        agg.over_rows(name).alias(name) for name, agg in _DAY_STATE_AGGREGATES.items()
    )
    return observations.groupBy(*keys).agg(*agg_exprs)


def _replay(
    observations: DataFrame,
    ordering: OrderedGroups,
    five_day: DataFrame,
    sizes: GroupSizes,
) -> DataFrame:
    """Determine which refresh appends each five-day snapshot, and for which days.

    A day's state changes only when a refresh sees a new row for it. A snapshot is appended by the
    first refresh after which it is the latest for some day covered by the daily provider, and
    every day that qualifies at that point has changed in that same refresh.
    """
    # Every step before the join groups within a site, so they can all reuse one shuffle by site.
    changes = _aggregate_day_states(
        sizes.deal(observations, "site_id"), *_SITE_DAY_KEY, "refreshed_at"
    )
    states = ordering.fold_through(changes, **_DAY_STATE_AGGREGATES)
    snapshot_window = Window.partitionBy("site_id", "time_recorded").orderBy(
        "refreshed_at"
    )
    appended_days = (
        states.where(col("is_covered") & col("time_recorded").isNotNull())
        .withColumn("rank", rank().over(snapshot_window))
        .where(col("rank") == 1)
    )
    join_key = [*_SITE_DAY_KEY, "time_recorded"]
    joined_df = join_without_broadcast(
        sizes.deal(five_day, *join_key), sizes.deal(appended_days, *join_key), join_key
    )
    return _project_combined(joined_df, "refreshed_at")


def _project_combined(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            "min_temp": round_to_int(col("min_temp")),
            "max_temp": round_to_int(col("max_temp")),
            "daylight": daylight_hours(),
        }
    ).select(*COMBINED_WEATHER.columns, *extra_columns)
