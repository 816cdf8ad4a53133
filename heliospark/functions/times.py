"""Wall-clock time arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` values via
the session time zone, which shifts times that fall in a DST transition. This module avoids them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, substring, trunc, when

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UNIX_EPOCH = datetime(1970, 1, 1)

_FIRST_YEAR = "0001"
_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d\z"


def time_literal(value: datetime | date | None) -> Column:
    """Build a date or ``timestamp_ntz`` literal; ``F.lit`` would make a datetime zone-aware."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value and value.isoformat()).cast("date")


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN) & (text > _FIRST_YEAR),
        text.try_cast("timestamp_ntz"),
    )


def parse_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time and offset; null if invalid."""
    matches_format = text.rlike(_DATE_PATTERN) & (text > _FIRST_YEAR)
    return when(matches_format, substring(text, 1, 10).try_cast("date"))


def day_of(time: Column | str) -> Column:
    return (col(time) if isinstance(time, str) else time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def add_seconds(time: Column, seconds: Column) -> Column:
    return time + seconds.cast("bigint").cast("interval second")


def epoch_to_local(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Convert epoch seconds to local time at a fixed offset east of UTC."""
    return add_seconds(time_literal(UNIX_EPOCH), epoch_seconds + offset_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 3600.0


def slot_index(time: Column, interval: timedelta) -> Column:
    """Return the index of the ``interval``-long slot containing ``time``, counted from year 1."""
    whole_seconds = (time - time_literal(datetime.min)).cast("bigint")
    return floor(whole_seconds / interval.total_seconds())


def slot_start(slot: Column, interval: timedelta) -> Column:
    """Return the start time of a slot. This is the inverse of ``slot_index``."""
    return add_seconds(time_literal(datetime.min), slot * int(interval.total_seconds()))


def floor_time(time: Column, interval: timedelta) -> Column:
    return slot_start(slot_index(time, interval), interval)
