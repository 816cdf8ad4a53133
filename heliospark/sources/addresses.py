"""Read the site registry and build forecast request paths from its columns."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    replace,
    url_encode,
    when,
)

from heliospark.functions.values import null_if_empty
from heliospark.tables import SITE_LOCATIONS, SITES

# Replacements that convert the form encoding of ``url_encode`` to path percent-encoding.
_PATH_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%7E": "~"}


def read_site_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of ``sites``, joining in ``location_key`` if it is available separately."""
    sites_df = spark.read.parquet(SITES.find(spark, folder).path)
    if (
        "location_key" in sites_df.columns
        or not SITE_LOCATIONS.find(spark, folder).exists()
    ):
        return sites_df
    return sites_df.join(SITE_LOCATIONS.read(spark, folder), "site_id", "left")


def request_path(templates: Mapping[str, str]) -> Column:
    """Render the path template for each row's ``feed`` using the row's column values.

    A field like ``{location_key}`` is percent-encoded. One like ``{latitude:.4f}`` is rounded to
    that many decimals, with ties away from zero. The path is null if any value is null or empty.
    """
    paths = (
        when(col("feed") == feed, _render_template(template))
        for feed, template in templates.items()
    )
    return coalesce(*paths, lit(None).cast("string"))


def _render_template(template: str) -> Column:
    parts = []
    for literal, field, format_spec, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(
                _format_decimal(col(field), format_spec)
                if format_spec
                else _percent_encode(col(field))
            )
    return concat(*parts)


def _format_decimal(number: Column, format_spec: str) -> Column:
    if not re.fullmatch(r"\.\d+f", format_spec):
        raise ValueError(f"a field's format must be like .4f, not {format_spec}")
    return when(
        number.isNotNull(),
        format_string(f"%{format_spec}", F.round(number, int(format_spec[1:-1]))),
    )


def _percent_encode(value: Column) -> Column:
    encoded = url_encode(null_if_empty(value.cast("string")))
    for form_token, path_token in _PATH_ENCODING_REPLACEMENTS.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded
