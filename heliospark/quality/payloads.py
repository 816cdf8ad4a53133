"""Data quality checks for API responses. Bodies are checked map-side; only results are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, forall, lit, when

from heliospark.feeds import ENERGY, POWER
from heliospark.folders import materialize
from heliospark.operators import responses
from heliospark.operators.sequences import OrderedGroups, detect_skewed_sites
from heliospark.sources import reading_bodies
from heliospark.sources.stores import Store, append_unseen
from heliospark.tables import REJECTED_PAYLOADS, RESPONSE_KEY

_INTEGER_PATTERN = r"-?\d+"
_DOUBLE_PATTERN = r"-?\d+(?:\.\d+)?"


def validate_payloads(payloads: DataFrame, quarantine_store: Store) -> DataFrame:
    """Validate each response, count the rows in accepted ones and quarantine rejected ones."""
    validated = responses.with_row_counts(responses.validate_responses(payloads))
    rejected_body = when(col("verdict") != responses.ACCEPTED, col("body"))
    results = materialize(
        responses.distinct_responses(validated.withColumn("body", rejected_body))
    )
    append_unseen(
        quarantine_store, REJECTED_PAYLOADS, responses.get_rejected_responses(results)
    )
    return results.select(
        *RESPONSE_KEY, "deliveries", "verdict", "row_count", "repeated_rows"
    )


def detect_csv_type_drift(payloads: DataFrame) -> DataFrame:
    """Infer the value type of each readings CSV file and flag changes between loads.

    The loads use explicit schemas. This shows the drift a consumer using schema inference would see.
    """
    reading_payloads = responses.filter_by_feeds(payloads, ENERGY, POWER)
    body = col("body")
    csv_files = reading_payloads.where(
        (col("status") == responses.HTTP_OK) & reading_bodies.has_header(body)
    )
    parsed_files = csv_files.select(
        *RESPONSE_KEY,
        array_size(reading_bodies.extract_data_lines(body))
        .cast("bigint")
        .alias("data_lines"),
        reading_bodies.extract_non_empty_values(body).alias("filled"),
    )
    value_type = (
        when(array_size("filled") == 0, "empty")
        .when(_all_match("filled", _INTEGER_PATTERN), "integer")
        .when(_all_match("filled", _DOUBLE_PATTERN), "double")
        .otherwise("string")
    )
    inferred_types = parsed_files.select(
        *RESPONSE_KEY,
        "data_lines",
        (col("data_lines") - array_size("filled")).alias("empty_values"),
        value_type.alias("value_type"),
    ).distinct()

    ordered_groups = OrderedGroups.by_time(
        ["site_id", "feed"], "as_of", detect_skewed_sites(reading_payloads, "as_of")
    )
    has_drifted = coalesce(col("value_type") != col("previous.value_type"), lit(False))
    lagged = ordered_groups.with_previous(inferred_types, "value_type")
    return lagged.select(*inferred_types.columns, has_drifted.alias("drifted"))


def _all_match(array_col: str, pattern: str) -> Column:
    return forall(
        array_col, lambda field: field.rlike(rf'\A(?:{pattern}|"{pattern}")\z')
    )
