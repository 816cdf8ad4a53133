"""Request builders for the readings service, with a rolling window per site and feed.

Every run refetches its whole window to pick up late-arriving and corrected readings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    format_string,
    lit,
    sequence,
    struct,
    when,
)

from heliospark.feeds import ENERGY, FEEDS, POWER, Feed
from heliospark.functions.times import day_of, time_literal
from heliospark.operators.spans import Span
from heliospark.sources.addresses import request_path


class RollingWindow(NamedTuple):
    """A request window: day offsets from the run date, start and end times, and a path template.

    If the start and end times are empty, the window covers whole days.
    """

    days_before: int
    days_after: int
    start_time: str
    end_time: str
    path: str

    def start(self, run_date: Column) -> Column:
        first_day = date_sub(run_date, self.days_before)
        return concat(first_day.cast("string"), lit(self.start_time))

    def end(self, run_date: Column) -> Column:
        last_day = date_add(run_date, self.days_after)
        return concat(last_day.cast("string"), lit(self.end_time))

    def days(self, run_date: date) -> Span:
        return Span(
            run_date - timedelta(self.days_before),
            run_date + timedelta(self.days_after),
        )

    def holds(self, reading_time: Column, run_date: date) -> Column:
        """Check whether a reading timestamp falls within the window."""
        run_date_col = time_literal(run_date)
        end_of_day_suffix = lit("" if self.end_time else " 23:59:59.999999")
        end = concat(self.end(run_date_col), end_of_day_suffix).cast("timestamp_ntz")
        return reading_time.between(self.start(run_date_col).cast("timestamp_ntz"), end)


# The readings service's windows and path templates. The placeholders are site, start and end.
WINDOWS = {
    ENERGY: RollingWindow(
        days_before=30,
        days_after=0,
        start_time="",
        end_time="",
        path="/site/%1$d/energy?timeUnit=QUARTER_OF_AN_HOUR&endDate=%3$s&startDate=%2$s&format=csv",
    ),
    POWER: RollingWindow(
        days_before=26,
        days_after=1,
        start_time=" 00:00:00",
        end_time=" 11:59:59",
        path="/site/%1$d/power?endTime=%3$s&startTime=%2$s&format=csv",
    ),
}


def with_windows(requests: DataFrame, run_date: Column) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``request_path``; null for forecast requests.

    Hosts and API keys are never stored in a column. The source adds them at fetch time.
    """

    def build_details_struct(window: RollingWindow) -> Column:
        start = window.start(run_date)
        end = window.end(run_date)
        return struct(
            start.alias("window_start"),
            end.alias("window_end"),
            format_string(window.path, "site_id", start, end).alias("request_path"),
        )

    feed_cases = (
        when(col("feed") == feed.name, build_details_struct(window))
        for feed, window in WINDOWS.items()
    )
    details_df = requests.withColumn("details", coalesce(*feed_cases))
    return details_df.select(*requests.columns, "details.*")


def build_reading_requests(
    sites: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Build the energy and power requests for every site and run date in an inclusive range."""
    if last_run < first_run:
        raise ValueError(
            f"the last run date {last_run} is before the first, {first_run}"
        )
    run_dates = sequence(time_literal(first_run), time_literal(last_run))
    site_runs_df = sites.select("site_id", explode(run_dates).alias("run_date"))
    return with_windows(_explode_feeds(site_runs_df, list(WINDOWS)), col("run_date"))


def build_run_requests(
    sites: DataFrame, as_of: datetime, path_templates: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the requests for a single run at ``as_of`` (UTC): all four feeds for every site.

    A forecast feed also gets a ``request_path`` if ``path_templates`` has an entry for its name.
    """
    site_runs_df = sites.withColumns(
        {"load_id": lit(f"run_{as_of:%Y%m%d_%H%M}"), "as_of": time_literal(as_of)}
    )
    requests = with_windows(_explode_feeds(site_runs_df, FEEDS), day_of("as_of"))
    path = coalesce("request_path", request_path(path_templates or {}))
    return requests.withColumn("request_path", path)


def _explode_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return df.withColumn("feed", explode(lit([feed.name for feed in feeds])))
