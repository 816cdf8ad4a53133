"""Registry of queries by name. Each query is a function of a session and a folder of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliospark.models import queries as models
from heliospark.operators import queries as operators
from heliospark.plans import queries as plans
from heliospark.quality import queries as quality
from heliospark.reports import queries as reports
from heliospark.sources import queries as sources
from heliospark.sources.stores import Store, StoredTables

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, sources, operators, quality, reports, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def run_on_store(
    spark: SparkSession,
    name: str,
    store: Store,
    folder: str | None = None,
    **params: object,
) -> DataFrame:
    """Run a report, audit or model against a database or file-based store.

    Tables missing from the store, such as the site registry, are read from ``folder``.
    """
    return QUERIES[name](spark, StoredTables(spark, store, folder), **params)
