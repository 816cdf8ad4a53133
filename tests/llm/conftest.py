from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from heliospark.llm.corpus import BROADCAST_ROWS_SETTING


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with the default broadcast threshold and once with shuffle joins forced."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
