"""Daily household digests with last week's production, today's weather and the outlook."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    datediff,
    format_number,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    trim,
    when,
)

from heliospark.functions.times import time_literal
from heliospark.functions.values import null_if_empty
from heliospark.operators.spans import Span
from heliospark.sources.stores import Store, append_unseen
from heliospark.tables import Table

DIGEST_OUTBOX = Table(
    "digest_outbox",
    {
        "site_id": "bigint",
        "digest_date": "date",
        "last_week_wh": "double",
        "week_before_wh": "double",
        "forecast_days": "bigint",
        "predicted_wh": "double",
        "subject": "string",
        "message": "string",
    },
    stamp="digest_date",
    dated_by="digest_date",
)


def reporting_period(digest_date: date) -> Span:
    return Span(digest_date - timedelta(weeks=2), digest_date)


def build_digests(
    sites: DataFrame,
    production: DataFrame,
    weather: DataFrame,
    outlook: DataFrame,
    digest_date: date,
    outlook_days: int = 5,
) -> DataFrame:
    """Build one digest per registered site, with fallback text for missing readings or outlook.

    Args:
        production: Site-days with their ``energy_wh``.
        weather: Site-days with their combined weather.
        outlook: Upcoming site-days with their ``predicted_wh``.
    """
    days_ago = datediff(time_literal(digest_date), "day")
    recent_production = production.where(reporting_period(digest_date).holds("day"))
    weekly_totals = recent_production.groupBy("site_id").agg(
        F.sum(when(days_ago.between(1, 7), col("energy_wh"))).alias("last_week_wh"),
        F.sum(when(days_ago.between(8, 14), col("energy_wh"))).alias("week_before_wh"),
    )
    today_weather = weather.where(days_ago == 0).select(
        "site_id", _weather_line().alias("today")
    )
    outlook_summary = (
        outlook.where(days_ago.between(1 - outlook_days, 0))
        .groupBy("site_id")
        .agg(
            count("*").alias("forecast_days"),
            F.sum("predicted_wh").alias("predicted_wh"),
            array_join(sort_array(collect_list(_outlook_line())), "\n").alias(
                "outlook"
            ),
        )
    )

    display_name = coalesce(
        _collapse_whitespace("site_name"), format_string("site %d", "site_id")
    )
    message = concat_ws(
        "\n",
        coalesce(
            _concat_text("Last 7 days: ", _format_kwh("last_week_wh")),
            lit("No recent readings."),
        ),
        _concat_text("The 7 days before: ", _format_kwh("week_before_wh")),
        "today",
        coalesce(
            _concat_text("Expected:\n", col("outlook")), lit("No outlook is available.")
        ),
    )
    digests = sites
    for section in (weekly_totals, today_weather, outlook_summary):
        digests = digests.join(section, "site_id", "left")
    rendered = digests.fillna({"forecast_days": 0}).withColumns(
        {
            "digest_date": time_literal(digest_date),
            "subject": _concat_text(
                "Solar digest for ", display_name, f", {digest_date}"
            ),
            "message": message,
        }
    )
    return DIGEST_OUTBOX.conform(rendered)


def deliver(outbox: Store, digests: DataFrame, digest_date: date) -> DataFrame:
    """Idempotently append each site's digest to the mailer's outbox and return that day's rows."""
    date_range = Span(digest_date, digest_date)
    append_unseen(outbox, DIGEST_OUTBOX, digests, stamps=date_range)
    return outbox.read(DIGEST_OUTBOX, date_range)


def _weather_line() -> Column:
    details = concat_ws(
        ", ",
        _collapse_whitespace("day_phrase"),
        _concat_text(col("min_temp"), " to ", col("max_temp"), " °F"),
        _concat_text(format_number("daylight", 1), " hours of daylight"),
    )
    return _concat_text("Today: ", null_if_empty(details))


def _outlook_line() -> Column:
    prediction_text = _concat_text("  ", col("day"), ": ", _format_kwh("predicted_wh"))
    return concat_ws(", ", prediction_text, _collapse_whitespace("day_phrase"))


def _format_kwh(wh_col: str) -> Column:
    return _concat_text(format_number(col(wh_col) / 1000, 1), " kWh")


def _collapse_whitespace(text_col: str) -> Column:
    return null_if_empty(trim(regexp_replace(text_col, r"\s+", " ")))


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))
