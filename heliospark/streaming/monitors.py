"""Streaming jobs that monitor the feeds: hourly health metrics and per-site outage detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    octet_length,
    sequence,
)

from heliospark.functions.times import (
    HOUR,
    day_of,
    floor_time,
    slot_index,
    time_literal,
)
from heliospark.functions.values import zero_if_null
from heliospark.operators.responses import HTTP_OK, distinct_responses
from heliospark.operators.spans import Span
from heliospark.overwrites import PARTITION_DAY
from heliospark.sources.parquet_store import BATCH, ParquetStore
from heliospark.sources.stores import append_unseen
from heliospark.streaming.jobs import StreamJob
from heliospark.tables import RESPONSE_KEY, Table

HTTP_TOO_MANY_REQUESTS = 429

_SITE_FEED_COLUMNS = {"site_id": "bigint", "feed": "string"}

# One row per response, without its body. Used to deduplicate redeliveries, however late.
FEED_ATTEMPTS = Table(
    "feed_attempts",
    _SITE_FEED_COLUMNS
    | {"as_of": "timestamp_ntz", "status": "int", "body_bytes": "bigint"},
    stamp="as_of",
    kind="feed",
    dated_by="as_of",
)
FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        "responses": "bigint",
        "succeeded": "bigint",
        "rate_limited": "bigint",
        "other_failures": "bigint",
        "body_bytes": "bigint",
    },
    key=("feed", "hour_start"),
    dated_by="hour_start",
)
# A gap runs from a feed's last success in a time bucket to its next success, if there is one.
# Gaps are partitioned by end date, with date.max as the sentinel for open gaps.
FEED_GAPS = Table(
    "feed_gaps",
    {
        **_SITE_FEED_COLUMNS,
        "silent_from": "timestamp_ntz",
        "resumed_at": "timestamp_ntz",
        "failed_attempts": "bigint",
        "is_silence": "boolean",
        "ends_on": "date",
        "written_by": "string",
    },
    key=(*_SITE_FEED_COLUMNS, "silent_from"),
    dated_by="ends_on",
)


def feed_health_job(payloads: DataFrame, store: ParquetStore) -> StreamJob:
    """Count responses, failures and bytes per feed and UTC hour."""

    def process_batch(attempts: DataFrame, batch: str) -> None:
        batch_range = _append_new_attempts(store, attempts, batch)
        success_count = count_if(col("status") == HTTP_OK)
        rate_limited_count = count_if(col("status") == HTTP_TOO_MANY_REQUESTS)
        attempts_by_hour = store.read(FEED_ATTEMPTS, batch_range.days()).groupBy(
            "feed", floor_time(col("as_of"), HOUR).alias("hour_start")
        )
        hourly_metrics = attempts_by_hour.agg(
            count("*").alias("responses"),
            success_count.alias("succeeded"),
            rate_limited_count.alias("rate_limited"),
            (count("*") - success_count - rate_limited_count).alias("other_failures"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        store.replace_days(FEED_HEALTH, hourly_metrics)

    return StreamJob(_to_feed_attempts(payloads), process_batch)


def silent_sites_job(
    payloads: DataFrame, store: ParquetStore, patience: timedelta = 12 * HOUR
) -> StreamJob:
    """Track the gaps between successes, and flag those longer than ``patience`` as outages.

    The current time is the latest ``as_of`` of any response. A late-arriving success splits or
    removes an outage. Each batch reads and writes the day partitions from its earliest new
    response onward, plus one open gap per site and feed.
    """

    def process_batch(attempts: DataFrame, batch: str) -> None:
        _append_new_attempts(store, attempts, batch)
        first_day = (
            Span.of(store.read_batch(FEED_ATTEMPTS, batch), "as_of").days().first
        )
        if first_day is None:
            return
        days = Span.since(first_day)
        existing_gaps = store.read(FEED_GAPS, days)
        if not existing_gaps.where(col("written_by") == batch).isEmpty():
            return
        recent_attempts = store.scan(FEED_ATTEMPTS, first_day).where(
            days.holds(PARTITION_DAY)
        )
        carryover_gaps = existing_gaps.where(
            day_of("silent_from") < time_literal(first_day)
        )
        gaps = _recompute_gaps(
            carryover_gaps, recent_attempts, col(BATCH) != batch, first_day, patience
        )
        store.replace_days(FEED_GAPS, gaps.withColumn("written_by", lit(batch)))

    return StreamJob(_to_feed_attempts(payloads), process_batch)


def read_feed_gaps(store: ParquetStore) -> DataFrame:
    """Return each outage's site, feed, ``silent_from``, ``resumed_at`` and ``failed_attempts``."""
    return (
        store.read(FEED_GAPS)
        .where("is_silence")
        .drop("is_silence", "ends_on", "written_by")
    )


def _to_feed_attempts(payloads: DataFrame) -> DataFrame:
    payloads_with_size = payloads.withColumn(
        "body_bytes", zero_if_null(octet_length("body"))
    )
    return FEED_ATTEMPTS.conform(payloads_with_size)


def _append_new_attempts(store: ParquetStore, attempts: DataFrame, batch: str) -> Span:
    """Append the attempts that are not already stored, and return the batch's ``as_of`` range."""
    batch_range = Span.of(attempts, "as_of")
    append_unseen(
        store, FEED_ATTEMPTS, distinct_responses(attempts), batch, batch_range
    )
    return batch_range


def _recompute_gaps(
    carryover_gaps: DataFrame,
    recent_attempts: DataFrame,
    is_counted: Column,
    first_day: date,
    patience: timedelta,
) -> DataFrame:
    """Recompute the gaps that end on or after ``first_day``, given all attempts since that day.

    ``carryover_gaps`` started before ``first_day``. Their earlier failures equal the stored count
    minus the recent failures it already includes, so older attempts need not be reread.
    """
    is_success = col("status").eqNullSafe(HTTP_OK)
    failures = recent_attempts.where(~is_success)
    max_event_time = Span.of(recent_attempts, "as_of").last
    carryover_starts = carryover_gaps.withColumnRenamed("silent_from", "as_of")[
        RESPONSE_KEY
    ]
    gaps = _detect_gaps(
        carryover_starts.union(recent_attempts.where(is_success)[RESPONSE_KEY]),
        patience,
    )
    gap_end = coalesce("resumed_at", time_literal(max_event_time))

    # Include the day in the join key, so each failure is compared only with that day's few gaps.
    start_day = greatest(day_of("silent_from"), time_literal(first_day))
    gap_days = gaps.withColumn("day", explode(sequence(start_day, day_of(gap_end))))
    matched_failures = _join_failures_to_gaps(
        failures.withColumn("day", day_of("as_of")), gap_days, "day"
    )
    counted_failures = _join_failures_to_gaps(
        failures.where(is_counted), carryover_gaps
    )
    failure_counts = (
        carryover_gaps.select(*FEED_GAPS.key, "failed_attempts")
        .union(counted_failures.select(*FEED_GAPS.key, lit(-1)))
        .union(matched_failures.select(*FEED_GAPS.key, lit(1)))
    )
    return (
        gaps.unionByName(failure_counts, allowMissingColumns=True)
        .groupBy(*FEED_GAPS.key)
        .agg(
            F.max("resumed_at").alias("resumed_at"),
            zero_if_null(F.sum("failed_attempts")).alias("failed_attempts"),
        )
        .withColumn("is_silence", gap_end - col("silent_from") > lit(patience))
        .withColumn("ends_on", coalesce(day_of("resumed_at"), time_literal(date.max)))
    )


def _detect_gaps(successes: DataFrame, patience: timedelta) -> DataFrame:
    """Find the gaps between successes grouped into time buckets of length ``patience``.

    An outage cannot fit within one bucket, so only each bucket's first and last success are sorted.
    """
    buckets = successes.groupBy(
        *_SITE_FEED_COLUMNS, day_of("as_of"), slot_index(col("as_of"), patience)
    ).agg(F.min("as_of").alias("first"), F.max("as_of").alias("silent_from"))
    resumed_at = lead("first").over(
        Window.partitionBy(*_SITE_FEED_COLUMNS).orderBy("first")
    )
    return buckets.select(
        *_SITE_FEED_COLUMNS, "silent_from", resumed_at.alias("resumed_at")
    )


def _join_failures_to_gaps(
    failures: DataFrame, gaps: DataFrame, *extra_join_keys: str
) -> DataFrame:
    is_before_end = coalesce(col("as_of") < col("resumed_at"), lit(True))
    joined_df = failures.join(gaps, [*_SITE_FEED_COLUMNS, *extra_join_keys])
    return joined_df.where((col("as_of") > col("silent_from")) & is_before_end)
