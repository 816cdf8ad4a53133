"""Validation of fetched responses before staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    when,
)

from heliospark.feeds import FEEDS, Feed
from heliospark.tables import RESPONSE_KEY

HTTP_OK = 200
ACCEPTED = "ok"


def distinct_responses(payloads: DataFrame) -> DataFrame:
    """Deduplicate by response key, counting each response's occurrences in ``deliveries``."""
    non_key_columns = [name for name in payloads.columns if name not in RESPONSE_KEY]
    return payloads.groupBy(*RESPONSE_KEY).agg(
        *(any_value(name).alias(name) for name in non_key_columns),
        count("*").alias("deliveries"),
    )


def validate_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add a ``verdict`` column: ``no_response``, ``bad_status``, ``malformed`` or ``ok``.

    Bodies from feeds not listed in ``feeds`` are treated as malformed.
    """
    is_well_formed = _case_by_feed(
        {feed: feed.is_well_formed(col("body")) for feed in feeds}
    )
    verdict = (
        when(col("status").isNull(), "no_response")
        .when(col("status") != HTTP_OK, "bad_status")
        .when(is_well_formed, ACCEPTED)
        .otherwise("malformed")
    )
    return responses.withColumn("verdict", verdict)


def filter_by_feeds(responses: DataFrame, *feeds: Feed) -> DataFrame:
    return responses.where(col("feed").isin([feed.name for feed in feeds]))


def accepted(validated_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Return the responses for ``feeds`` that passed validation."""
    return filter_by_feeds(validated_df, *feeds).where(col("verdict") == ACCEPTED)


def decode_accepted(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate the responses for ``feed`` and decode the accepted ones into staging rows."""
    return feed.decode(accepted(validate_responses(responses, [feed]), feed))


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, each with a human-readable ``reason``."""
    reason = (
        when(col("status").isNull(), "the service did not answer")
        .when(col("status") != HTTP_OK, format_string("HTTP status %d", "status"))
        .when(~col("feed").isin([feed.name for feed in FEEDS]), "unknown feed")
        .when(col("body").isNull() | (col("body") == ""), "empty body")
        .otherwise(
            format_string("the body does not have the form of the %s feed", "feed")
        )
    )
    return validated_df.where(col("verdict") != ACCEPTED).withColumn("reason", reason)


def with_row_counts(validated_df: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``repeated_rows``; both are null for rejected responses."""
    row_keys = _case_by_feed({feed: feed.row_keys(col("body")) for feed in FEEDS})
    keyed_df = validated_df.withColumn(
        "keys", when(col("verdict") == ACCEPTED, row_keys)
    )
    row_count = array_size("keys").cast("bigint")
    duplicate_count = row_count - array_size(array_distinct("keys"))
    return keyed_df.withColumns(
        {"row_count": row_count, "repeated_rows": duplicate_count}
    ).drop("keys")


def _case_by_feed(exprs: dict[Feed, Column]) -> Column:
    return coalesce(
        *(when(col("feed") == feed.name, expr) for feed, expr in exprs.items())
    )
