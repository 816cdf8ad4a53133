"""Strict parsing of JSON bodies against a declared schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_array_length,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def is_single_json_value(body: Column, parsed: Column) -> Column:
    """Check that the body is exactly one JSON value, given its ``parse_document`` result.

    Spark's parsers ignore trailing content after the first value. To detect it, the body must
    parse both as an object field and as an array element; no trailing content is valid in both.
    """
    as_array = concat(lit("["), body, lit("]"))
    return parsed.isNotNull() & json_array_length(as_array).eqNullSafe(1)


def parse_document(
    body: Column, schema: str, is_complete: Callable[[Column], Column]
) -> Column:
    """Parse the body's leading JSON object into a struct of ``schema``, or null if invalid.

    On its own, ``from_json`` turns a type mismatch into a null indistinguishable from a missing
    field. The body is therefore parsed inside an envelope whose corrupt-record field reports
    type mismatches. ``is_complete`` then checks the required fields.
    """
    envelope = from_json(
        concat(lit('{"document":'), body, lit("}")),
        f"document struct<{schema}>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_document(parsed: Column) -> Column:
        document = parsed["document"]
        return when(parsed["unparsed"].isNull() & is_complete(document), document)

    # Bind the envelope to a lambda argument so the body is parsed once rather than once per check.
    return transform(array(envelope), extract_valid_document)[0]


def get_nested_field(struct: Column, path: str) -> Column:
    """Return the nested field at a dot-separated path."""
    return reduce(lambda parent, name: parent[name], path.split("."), struct)


def has_fields(struct: Column, *paths: str) -> Column:
    """Check that the field at each dot-separated path is present and non-null."""
    return reduce(and_, (get_nested_field(struct, path).isNotNull() for path in paths))
