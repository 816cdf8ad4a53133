from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from heliospark.operators.sequences import SKEW_THRESHOLD_SETTING
from heliospark.session import build_local_session
from heliospark.sources.stores import Stores
from tests import odd_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    jvm_options = [
        "-XX:+UseParallelGC",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={spark_dir}",
        "-Duser.timezone=Asia/Kolkata",
    ]
    session = build_local_session(
        4,
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(jvm_options),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.leafNodeDefaultParallelism": "2",
            # Differs from both UTC and the JVM time zone to expose time-zone-dependent behavior.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_fleet.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def stores(spark: SparkSession, tmp_path) -> Stores:
    return Stores.under(spark, str(tmp_path / "stores"))


@pytest.fixture
def every_site_is_busy(spark: SparkSession) -> Iterator[None]:
    """Set the skew threshold to zero so that even tiny groups take the skew-handling path."""
    spark.conf.set(SKEW_THRESHOLD_SETTING, "0")
    yield
    spark.conf.unset(SKEW_THRESHOLD_SETTING)


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
