"""Validation and parsing of the CSV response bodies of the energy and power feeds.

A body has a header that starts with the fields ``date`` and ``value``. Each data line contains a
valid wall-clock timestamp and an optional decimal number. Extra fields are ignored, any field
may be double-quoted, lines end in LF or CRLF, and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
)

from heliospark.functions.values import null_if_empty
from heliospark.tables import READING_LINE_COLUMNS, RESPONSE_KEY

_MONTH_DAY_PATTERN = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    rf"(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
)
_DATE_PATTERN = rf"(?:(?!0000)\d\d\d\d-(?:{_MONTH_DAY_PATTERN})|{_LEAP_DAY_PATTERN})"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OPTIONAL_NUMBER_PATTERN = r"(?:[-+]?+(?:\d++\.?+\d*+|\.\d++))?+"
_EXTRA_FIELDS_PATTERN = r"(?:,[^\n]*+)?+"
_DATA_LINE_PATTERN = rf'(?:{_TIMESTAMP_PATTERN}|"{_TIMESTAMP_PATTERN}"),(?:"{_OPTIONAL_NUMBER_PATTERN}"|{_OPTIONAL_NUMBER_PATTERN})'

_HEADER_PATTERN = rf'\A(?:\r?\n)*+(?:date|"date"),(?:value|"value"){_EXTRA_FIELDS_PATTERN}(?=\r?\n|\z)'
# Possessive quantifiers prevent backtracking, so a body of any length is validated in one pass.
_BODY_PATTERN = (
    rf"{_HEADER_PATTERN}(?:\r?+\n(?:{_DATA_LINE_PATTERN}{_EXTRA_FIELDS_PATTERN})?+)*+\z"
)
# Upper bound on the number of lines in any string.
_MAX_LINES = 2**31 - 2


def has_header(body: Column) -> Column:
    return body.rlike(_HEADER_PATTERN)


def is_well_formed(body: Column) -> Column:
    """Check that the header and all data lines are valid, without splitting or shuffling them."""
    return body.rlike(_BODY_PATTERN)


def extract_data_lines(body: Column) -> Column:
    """Return the non-empty lines after the header as an array."""
    lines = array_remove(split(_normalize_line_endings(body), "\n"), "")
    return F.slice(lines, 2, _MAX_LINES)


def row_keys(body: Column) -> Column:
    """Extract the reading timestamps from a well-formed body as strings."""
    return regexp_extract_all(_trim_blank_lines(body), lit(r'\n"?([^",\n]++)'), 1)


def extract_non_empty_values(body: Column) -> Column:
    """Extract each data line's raw second field, skipping empty ones. Accepts malformed bodies."""
    fields = regexp_extract_all(
        _trim_blank_lines(body), lit(r"\n[^,\n]*+,([^,\n]++)"), 1
    )
    return array_remove(fields, '""')


def decode(responses: DataFrame) -> DataFrame:
    """Decode well-formed responses into one row per data line, with a 1-based ``line_no``.

    Fields never contain commas, so the first two are extracted as substrings without a CSV parser.
    """
    unquoted_body = replace("body", lit('"'))
    lines_df = responses.select(
        *RESPONSE_KEY, posexplode(extract_data_lines(unquoted_body))
    )
    raw_timestamp = substring_index("col", ",", 1)
    raw_value = substr(substring_index("col", ",", 2), length("first") + 2)
    fields_df = lines_df.withColumn("first", raw_timestamp).withColumn(
        "second", raw_value
    )
    typed_columns = (
        null_if_empty(col(field)).cast(data_type).alias(name)
        for field, (name, data_type) in zip(
            ("first", "second"), READING_LINE_COLUMNS.items()
        )
    )
    line_no = (col("pos") + 1).alias("line_no")
    return fields_df.select(*RESPONSE_KEY, line_no, *typed_columns)


def _trim_blank_lines(body: Column) -> Column:
    return btrim(_normalize_line_endings(body), lit("\n"))


def _normalize_line_endings(body: Column) -> Column:
    return replace(body, lit("\r\n"), lit("\n"))
