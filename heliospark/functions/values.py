"""Numeric and string conversions between provider formats and storage formats."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    signum,
    substring,
    when,
)

MASK_BITS = 64


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    return (kelvin - 273.15) * 1.8 + 32


def round_to_int(number: Column) -> Column:
    """Round to the nearest integer, with ties away from zero; a plain cast would truncate."""
    return F.round(number).try_cast("bigint")


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)


def zero_if_null(number: Column) -> Column:
    return coalesce(number, lit(0))


def empty_if_null(text: Column) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate to ``max_length`` code points; Spark's ``varchar`` cast does not truncate."""
    return substring(text, 1, max_length)


def bit_mask(number: Column) -> Column:
    """Return a bitmask with only bit ``number % MASK_BITS`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (number % MASK_BITS).cast("int")
    )


def magnitude_bucket(number: Column) -> Column:
    """Return a log-scale bucket index that increases with ``number``, in steps of about 0.1%.

    This splits values into ordered ranges without knowing their scale in advance.
    """
    return floor(signum(number) * log1p(F.abs(number)) * 1000)
