"""Upsert semantics for keyed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from heliospark.functions.times import time_literal
from heliospark.tables import Table


def get_latest_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate ``df`` to the latest version of each key, using map-side partial aggregation.

    For an unversioned table, ``df`` must already have one row per key.
    """
    df = table.conform(df)
    if not table.version:
        return df
    payload_cols = [name for name in table.values if name not in table.version]
    by_key = df.groupBy(*table.key)
    if len(table.version) == len(payload_cols) == 1:
        # Scalar buffers allow hash aggregation; the struct below requires sort-based aggregation.
        (version_col,), (value_col,) = table.version, payload_cols
        latest_value = max_by(
            value_col, coalesce(version_col, time_literal(datetime.min))
        )
        return table.conform(
            by_key.agg(
                latest_value.alias(value_col), F.max(version_col).alias(version_col)
            )
        )
    latest_record = F.max(struct(*table.version, *payload_cols))
    return table.conform(
        by_key.agg(latest_record.alias("newest")).select(*table.key, "newest.*")
    )


def merge(stored_df: DataFrame, incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return ``stored_df`` with ``incoming_df`` upserted. Both must have one row per key.

    New keys are inserted and nothing is deleted. A matched row is updated with all incoming
    values, including nulls, unless the stored version is newer.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*table.key, struct(*table.values).alias(side))

    def get_version(side: str) -> Column:
        return struct(*(col(side)[name] for name in table.version))

    merged_values = coalesce("incoming", "stored")
    if table.version:
        merged_values = when(
            get_version("stored") > get_version("incoming"), col("stored")
        ).otherwise(merged_values)
    joined_df = pack_values(stored_df, "stored").join(
        pack_values(incoming_df, "incoming"), list(table.key), "full"
    )
    return joined_df.select(*table.key, merged_values.alias("winner")).select(
        *table.key, "winner.*"
    )
