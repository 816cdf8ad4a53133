"""Validate subscriptions and schedule site digest deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, lower, trim, when

from heliospark.folders import ScratchSpace
from heliospark.functions.values import empty_if_null
from heliospark.operators.snapshots import filter_new_snapshots
from heliospark.operators.spans import Span
from heliospark.sources.stores import Store
from heliospark.tables import SUBSCRIPTIONS, Table

_DELIVERY_COLUMNS = {
    "site_id": "bigint",
    "recipient": "string",
    "frequency": "string",
    "send_date": "date",
}

DELIVERY_QUEUE = Table(
    "delivery_queue",
    _DELIVERY_COLUMNS | {"subscription_id": "bigint", "sign_ups": "bigint"},
    stamp="send_date",
    dated_by="send_date",
)
UNUSABLE_SUBSCRIPTIONS = Table(
    "unusable_subscriptions", {**SUBSCRIPTIONS.columns, "reason": "string"}
)

_DUE_PREDICATES = {
    "daily": lambda day: True,
    "weekly": lambda day: day.weekday() == 0,
    "monthly": lambda day: day.day == 1,
}


def queue_deliveries(
    store: Store, subscriptions_df: DataFrame, sites_df: DataFrame, run_dates: Span
) -> None:
    """Queue the deliveries due on ``run_dates`` that are not queued yet.

    Overwrites the ``unusable_subscriptions`` table with the subscriptions that fail validation.
    """
    with ScratchSpace(sites_df.sparkSession) as scratch:
        validated_df = scratch.save(validate_subscriptions(subscriptions_df, sites_df))
        store.replace(
            UNUSABLE_SUBSCRIPTIONS, validated_df.where(col("reason").isNotNull())
        )
        due_df = get_due_deliveries(
            validated_df.where(col("reason").isNull()), run_dates
        )
        queued_df = store.loaded_between(DELIVERY_QUEUE, run_dates)
        store.append(
            DELIVERY_QUEUE,
            filter_new_snapshots(due_df, queued_df, _DELIVERY_COLUMNS),
            stamps=run_dates,
        )


def validate_subscriptions(
    subscriptions_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid subscriptions."""
    reason = (
        when(col("is_registered").isNull(), "unknown_site")
        .when(_normalize_text("recipient") == "", "no_recipient")
        .when(~_normalize_text("frequency").isin(*_DUE_PREDICATES), "unknown_frequency")
    )
    registered_df = sites_df.select("site_id", lit(True).alias("is_registered"))
    joined_df = subscriptions_df.join(registered_df, "site_id", "left")
    return joined_df.select(*subscriptions_df.columns, reason.alias("reason"))


def get_due_deliveries(valid_df: DataFrame, run_dates: Span) -> DataFrame:
    """Return the due deliveries, deduplicated by site, recipient, frequency and ``send_date``.

    Weekly digests are sent on Mondays and monthly ones on the first of the month. A null
    ``starts_on`` or ``ends_on`` is treated as unbounded.
    """
    start_date, end_date = run_dates
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]

    def get_send_dates(frequency: str) -> Column:
        due_dates = lit(
            [str(day) for day in days if _DUE_PREDICATES[frequency](day)]
        ).cast("array<date>")
        return when(col("frequency") == frequency, due_dates)

    send_date = col("send_date")
    return (
        valid_df.withColumns(
            {name: _normalize_text(name) for name in ("recipient", "frequency")}
        )
        .withColumn(
            "send_date", explode(coalesce(*map(get_send_dates, _DUE_PREDICATES)))
        )
        .where(
            send_date.between(
                coalesce("starts_on", send_date), coalesce("ends_on", send_date)
            )
        )
        .groupBy(*_DELIVERY_COLUMNS)
        .agg(
            F.min("subscription_id").alias("subscription_id"),
            count("*").alias("sign_ups"),
        )
    )


def _normalize_text(col_name: str) -> Column:
    return trim(lower(empty_if_null(col(col_name))))
