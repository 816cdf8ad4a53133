"""Time ranges and dates covered by a load, used to prune reads of stored tables."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from heliospark.functions.times import day_of, time_literal


class Span(NamedTuple):
    """An inclusive date or timestamp range. An empty range has None bounds and matches nothing."""

    first: date | datetime | None
    last: date | datetime | None

    @classmethod
    def of(cls, df: DataFrame, column: Column | str) -> Span:
        return cls(*df.agg(F.min(column), F.max(column)).collect()[0])

    @classmethod
    def since(cls, start_date: date | None) -> Span:
        return cls(start_date, date.max)

    def days(self) -> Span:
        return Span(
            *(bound.date() if isinstance(bound, datetime) else bound for bound in self)
        )

    def holds(self, column: Column | str) -> Column:
        column = col(column) if isinstance(column, str) else column
        if self.days().last == date.max:
            return column >= time_literal(self.first)
        return column.between(time_literal(self.first), time_literal(self.last))


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect the distinct dates in ``df``. The result grows with date range, not site count."""
    return df.agg(collect_set(day_of(time_column))).collect()[0][0]
