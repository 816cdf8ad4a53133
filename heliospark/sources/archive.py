"""Landing zone that stores every raw response, partitioned by load and feed."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, when

from heliospark.folders import Location
from heliospark.operators.responses import distinct_responses
from heliospark.tables import RESPONSES, PAYLOADS, RESPONSE_KEY

_LOAD_PARTITION = "load"
_FEED_PARTITION = "kind"
_INTAKE = "intake"


class Archive:
    """Parquet files under ``<root>/payloads.parquet/load=<load_id>/kind=<feed>``.

    Methods name loads by their folders. There is one per hourly run, whatever the size of the
    fleet, and only the folders asked for are listed and read.

    Responses join the open *intake* as they land. A run closes it and so fixes its own input:
    whatever lands later, even for the same loads, belongs to the next intake.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Location(spark, root) / f"{PAYLOADS.name}.parquet"
        self._intakes = Location(spark, root) / "intakes"

    def replace_loads(self, payloads_df: DataFrame) -> None:
        """Write complete loads, overwriting the matching load and feed partitions."""
        self._land(
            distinct_responses(payloads_df),
            _collect_load_partitions(payloads_df),
            "overwrite",
        )

    def add(
        self,
        df: DataFrame,
        get_responses: Callable[[DataFrame], DataFrame] = distinct_responses,
    ) -> set[str]:
        """Append responses not yet archived, and return all load partition values in ``df``.

        ``df`` contains either payloads or requests for ``get_responses`` to fetch. That function's
        result is evaluated once, and only for requests with no archived response.
        """
        loads = loads_to_write = _collect_load_partitions(df)
        if loads & self.loads():
            df = df.join(self.read(loads), RESPONSE_KEY, "left_anti")
            loads_to_write = _collect_load_partitions(df)
        self._land(get_responses(df), loads_to_write, "append")
        return loads

    def loads(self) -> set[str]:
        return set(self._folder.partition_values(_LOAD_PARTITION))

    def read(
        self,
        loads: Collection[str] | None = None,
        feeds: Collection[str] = (),
        with_paths: bool = False,
    ) -> DataFrame:
        """Read archived responses, optionally filtered by ``loads`` and ``feeds``.

        ``with_paths`` includes the ``request_path`` column, which is null where none was recorded.
        """
        df = self._read_where(
            loads, col(_FEED_PARTITION).isin(*feeds) if feeds else lit(True)
        )
        return df if with_paths else PAYLOADS.conform(df)

    def close_intake(self) -> list[str]:
        """Close the open intake, if any, and return all unfinished intakes, oldest first."""
        if (self._intakes / "open").exists():
            (self._intakes / "open").rename_to(
                self._intakes / f"closed={self._open_intake()}"
            )
        finished_ids = set(self._intakes.partition_values("finished"))
        return [
            intake_id
            for intake_id in self._intakes.partition_values("closed")
            if intake_id not in finished_ids
        ]

    def read_intake(self, intake_id: str) -> DataFrame:
        folder = self._intakes / f"closed={intake_id}"
        log_files = (
            folder / f"loads={entry_id}"
            for entry_id in folder.partition_values("loads")
        )
        loads = {
            load for log_file in log_files for load in log_file.read_text().split()
        }
        return PAYLOADS.conform(self._read_where(loads, col(_INTAKE) == intake_id))

    def served_by_intake(self, intake_id: str) -> set[str]:
        """Return the stores that have fully loaded an intake still pending for other stores."""
        return set((self._intakes / f"closed={intake_id}").partition_values("served"))

    def mark_served(self, intake_id: str, store: str) -> None:
        (self._intakes / f"closed={intake_id}" / f"served={store}").touch()

    def finish_intake(self, intake_id: str) -> None:
        (self._intakes / f"finished={intake_id}").touch()

    def _open_intake(self) -> str:
        return f"{len(self._intakes.partition_values('closed')) + 1:08d}"

    def _read_where(
        self, loads: Collection[str] | None, condition: Column
    ) -> DataFrame:
        loads_to_read = (
            self.loads() if loads is None else self.loads().intersection(loads)
        )
        if not loads_to_read:
            return RESPONSES.empty(self._spark)
        partition_paths = [
            (self._folder / f"{_LOAD_PARTITION}={load}").path
            for load in sorted(loads_to_read)
        ]
        schema = f"{RESPONSES.ddl}, {_INTAKE} string, {_LOAD_PARTITION} string, {_FEED_PARTITION} string"
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return RESPONSES.conform(reader.parquet(*partition_paths).where(condition))

    def _land(self, responses_df: DataFrame, loads: Collection[str], mode: str) -> None:
        if not loads:
            return
        # Log the loads before writing, so a failure cannot leave orphaned responses no run reads.
        (self._intakes / "open" / f"loads={uuid.uuid4().hex}").write_text(
            "\n".join(loads)
        )
        partition_cols = {
            _LOAD_PARTITION: _safe_partition_value("load_id"),
            _FEED_PARTITION: _safe_partition_value("feed"),
        }
        if "request_path" not in responses_df.columns:
            responses_df = responses_df.withColumn("request_path", lit(None))
        tagged_df = RESPONSES.conform(responses_df).withColumn(
            _INTAKE, lit(self._open_intake())
        )
        rebalanced_df = tagged_df.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        writer = rebalanced_df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        # With the default attempt ID, the commit would include leftover output from a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*partition_cols).parquet(self._folder.path)


def build_manifest(responses_df: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 checksum of each archived body for integrity checks."""
    return responses_df.select(
        *RESPONSE_KEY,
        "load_id",
        "status",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def _collect_load_partitions(df: DataFrame) -> set[str]:
    return {
        load
        for (load,) in df.select(_safe_partition_value("load_id")).distinct().collect()
    }


def _safe_partition_value(column: str) -> Column:
    """Return the value if it is a safe name on any file system, otherwise its SHA-256 hash."""
    is_safe = col(column).rlike(r"\A\p{Alnum}[\w.-]{0,99}\z")
    return when(is_safe, col(column)).otherwise(sha2(column, 256))
