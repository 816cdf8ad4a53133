"""Data quality checks for staged pulls. Each pull is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    when,
)

from heliospark.feeds import Feed
from heliospark.folders import materialize
from heliospark.functions.times import SECOND, parse_time, slot_index
from heliospark.functions.values import MASK_BITS, bit_mask, all_not_null, zero_if_null
from heliospark.operators.sequences import OrderedGroups, detect_skewed_sites
from heliospark.operators.shares import GroupSizes
from heliospark.operators.spans import Span
from heliospark.tables import PULL_KEY

# Each pull is one row of roughly 50 bytes, so this limits a broadcast to about 100 MB.
MOST_BROADCAST_PULLS = 2_000_000


def audit_pulls(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per pull with its validation error counts and populated key range.

    ``null_keys``, ``bad_rows`` (unparseable timestamps) and ``repeated_keys`` count errors.
    ``first_filled`` and ``last_filled`` are the minimum and maximum keys with a non-null value.

    Distinct keys are counted exactly using bitmaps: 64 consecutive keys, one ``feed.step`` apart,
    share a bitmask. This reduces a pull's rows by about that factor before the first shuffle,
    whereas a plain distinct count would shuffle every row.
    """
    parsed_times = {
        f"{name}_time": parse(col(name)) for name, parse in feed.time_columns.items()
    }
    parse_failures = [
        all_not_null(name) & isnull(f"{name}_time") for name in feed.time_columns
    ]
    key = col(f"{feed.key}_time").cast("timestamp_ntz")
    flagged_df = staged_df.withColumns(parsed_times).select(
        *PULL_KEY,
        isnull(feed.key).alias("is_null"),
        greatest(lit(False), *parse_failures).alias("is_bad"),
        slot_index(key, SECOND).alias("second"),
        when(all_not_null(feed.staging.measure), key).alias("filled"),
    )

    key_seconds = col("second")
    step_seconds = feed.step // SECOND
    bitmasks_df = flagged_df.groupBy(
        *PULL_KEY,
        key_seconds % step_seconds,
        floor(key_seconds / (step_seconds * MASK_BITS)),
    ).agg(
        F.count("*").alias("row_count"),
        count_if("is_null").alias("null_keys"),
        count_if("is_bad").alias("bad_rows"),
        F.count("second").alias("keys"),
        bit_or(bit_mask(floor(key_seconds / step_seconds))).alias("mask"),
        F.min("filled").alias("first_filled"),
        F.max("filled").alias("last_filled"),
    )
    audit_df = bitmasks_df.groupBy(*PULL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "null_keys", "bad_rows")),
        F.sum(col("keys") - zero_if_null(bit_count("mask"))).alias("repeated_keys"),
        F.min("first_filled").alias("first_filled"),
        F.max("last_filled").alias("last_filled"),
    )
    return audit_df.withColumn("is_clean", rejection_reason(keyed=True).isNull())


def rejection_reason(*, keyed: bool) -> Column:
    """Return the reason a target must reject an audited pull, or null if the pull is valid.

    All targets reject unparseable timestamps. A ``keyed`` target also rejects null and duplicate
    keys, because they do not uniquely identify a row.
    """
    reason = when(col("bad_rows") > 0, "invalid_time")
    if keyed:
        reason = reason.when(col("null_keys") > 0, "null_key")
        reason = reason.when(col("repeated_keys") > 0, "repeated_key")
    return reason


@dataclass(frozen=True)
class AuditedPulls:
    """A feed's staged rows and their audit results, computed once and reused for all targets.

    Attributes:
        count: The number of pulls.
        flawed: The number of pulls that a keyed target rejects.
        stamps: The range of the pulls' ``as_of`` timestamps.
        filled: The range of the keys with a non-null value.
    """

    rows: DataFrame
    audit: DataFrame
    count: int
    flawed: int
    stamps: Span
    filled: Span

    @classmethod
    def of(
        cls,
        staged_df: DataFrame,
        feed: Feed,
        save: Callable[[DataFrame], DataFrame] = materialize,
    ) -> AuditedPulls:
        audit_df = save(audit_pulls(staged_df, feed))
        pull_count, invalid_count, *bounds = audit_df.agg(
            F.count("*"),
            count_if(~col("is_clean")),
            F.min("as_of"),
            F.max("as_of"),
            F.min("first_filled"),
            F.max("last_filled"),
        ).collect()[0]
        return cls(
            staged_df,
            audit_df,
            pull_count,
            invalid_count,
            Span(*bounds[:2]),
            Span(*bounds[2:]),
        )

    def accepted(self, *, keyed: bool) -> DataFrame:
        """Return the audit rows of the pulls that pass validation."""
        return self.audit.where(rejection_reason(keyed=keyed).isNull())

    def rejected(self, *, keyed: bool) -> DataFrame:
        """Return the pulls that fail validation, each with its rejection ``reason``."""
        reasons_df = self.audit.select(
            *PULL_KEY, rejection_reason(keyed=keyed).alias("reason")
        )
        return reasons_df.where(all_not_null("reason"))

    def accepted_rows(self, *, keyed: bool) -> DataFrame:
        if not self.flawed:
            return self.rows
        rejected_df = broadcast_if_small(self.rejected(keyed=keyed), self.flawed)
        return self.rows.join(rejected_df, PULL_KEY, "left_anti")

    def in_load_order(self) -> OrderedGroups:
        """Return a grouping of pulls by site, ordered by ``as_of``."""
        return OrderedGroups.by_time(
            ["site_id"], "as_of", detect_skewed_sites(self.audit, most_rows=self.count)
        )


def broadcast_if_small(pulls_df: DataFrame, most_rows: int) -> DataFrame:
    """Broadcast ``pulls_df`` if it is small enough, to avoid shuffling the staged rows.

    ``most_rows`` is a known upper bound on its row count.
    """
    return broadcast(pulls_df) if most_rows <= MOST_BROADCAST_PULLS else pulls_df


def get_unambiguous_lines(staged_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per pull and valid timestamp, dropping those with conflicting values.

    Null counts as a distinct value.
    """
    distributed_df = GroupSizes.of(staged_df, *PULL_KEY).deal(staged_df, *PULL_KEY)
    by_timestamp = distributed_df.where(parse_time(col("date")).isNotNull()).groupBy(
        *PULL_KEY, "date"
    )
    has_single_value = (F.min("value") == F.max("value")) & (
        F.count("value") == F.count("*")
    )
    is_consistent = (F.count("value") == 0) | has_single_value
    flagged_df = by_timestamp.agg(
        F.max("value").alias("value"), is_consistent.alias("is_agreed")
    )
    return flagged_df.where("is_agreed").drop("is_agreed")


def get_latest_pulls(staged_df: DataFrame) -> DataFrame:
    """Return all rows of each site's latest pull."""
    latest_df = staged_df.groupBy("site_id").agg(F.max("as_of").alias("as_of"))
    return staged_df.join(latest_df, PULL_KEY, "left_semi")
