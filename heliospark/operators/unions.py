"""Unions of DataFrames that share a schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, prepending a ``label_column`` with each DataFrame's name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
