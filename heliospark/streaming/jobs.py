"""A streaming Parquet reader and a micro-batch job runner."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heliospark.folders import ScratchSpace
from heliospark.tables import Table


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, using the schema of ``table``."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Attributes:
        absorb: Handler called with each micro-batch's rows and name. A retry after a failure
            receives the same rows and name.
        reads_batch_once: Whether ``absorb`` can run without the batch being materialized first.
        finish: Flushes any output that was deferred in case more rows arrived.
    """

    stream: DataFrame
    absorb: Callable[[DataFrame, str], None]
    reads_batch_once: bool = False
    finish: Callable[[], None] | None = None

    def start(self, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
        """Resume from ``checkpoint_dir``; trigger every ``interval``, or run until caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.trigger(**trigger)
        return writer.foreachBatch(self._run_batch).start(
            checkpointLocation=checkpoint_dir
        )

    def catch_up(self, checkpoint_dir: str, more_to_come: bool = False) -> None:
        """Process all input that arrived since the last call, flush deferred output, and stop.

        Pass ``more_to_come`` to skip the flush if the input may end in the middle of a load.
        """
        self.start(checkpoint_dir).awaitTermination()
        if self.finish and not more_to_come:
            self.finish()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.stream.sparkSession
        # The query ID is stored in the checkpoint, so a name repeats only when its batch is retried.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_name = f"stream-{query_id}-{batch_id:010d}"
        with ScratchSpace(spark) as scratch:
            self.absorb(
                batch_df if self.reads_batch_once else scratch.save(batch_df),
                batch_name,
            )
