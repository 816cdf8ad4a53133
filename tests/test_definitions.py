"""Compare each query with its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from heliospark.catalog import QUERIES
from heliospark.definitions import list_sql_definitions, read_sql_definition
from heliospark.operators.sequences import SKEW_THRESHOLD_SETTING
from tests.comparison import assert_matches_sql

DEFINED_QUERIES = [name for name in QUERIES if name in list_sql_definitions()]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir):
    """Submit the selected cases concurrently, since each mostly waits on query planning."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    # Only the largest sites are split into blocks, covering both the skewed and unskewed paths.
    spark.conf.set(SKEW_THRESHOLD_SETTING, "30")
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(QUERIES[name], spark, data_dirs[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(SKEW_THRESHOLD_SETTING)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(request, results, name, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    assert_matches_sql(
        results[name, data].result(), read_sql_definition(name), data_dir
    )
