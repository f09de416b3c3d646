"""Run Structured Streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seedline.session import resolve_output_dir
from seedline.sources.store import StoredTable
from seedline.sources.tables import stream_table


class MicroBatchConfig(NamedTuple):
    """Maximum input size per micro-batch, and an optional trigger interval that keeps the job running."""

    max_batch_bytes: int = 2**38
    interval: str | None = None


class StreamJob:
    """Manages a streaming job's sources, and its directory of tables and checkpoints under ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        batch_config: MicroBatchConfig,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = batch_config
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self._queries: list[StreamingQuery] = []

    def follow(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, name, self.pace.max_batch_bytes)

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the stored table ``name`` in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", key)

    def relay(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Stage a stream through Parquet, exactly once, so that it can be aggregated after a stream-stream join."""
        path = f"{self.folder}/{name}"
        query = self._start(
            stream_df.writeStream.format("parquet").option("path", path),
            f"{name}_progress",
        )
        if not self.pace.interval:
            query.awaitTermination()
        return self.spark.readStream.schema(stream_df.schema).parquet(path)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        result_table: StoredTable,
        output_mode: str = "append",
    ) -> DataFrame:
        """Call ``process_batch`` with each micro-batch and a tag for its writes, then read ``result_table``.

        An interrupted batch is replayed with the same rows and tag.
        """
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        try:
            self._start(writer, "progress")
            # Poll every query so that a failure in any of them is raised.
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        finally:
            for query in self._queries:
                query.stop()
        if not result_table.exists():
            process_batch(
                self.spark.createDataFrame([], stream_df.schema), "nothing-yet"
            )
        return result_table.read()

    def keep_current(
        self, aggregate_df: DataFrame, name: str, key: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into the table ``name``, and return it.

        The rows hold totals rather than increments, so the write is idempotent.
        """
        table = self.table(name, key)
        return self.run(
            aggregate_df,
            lambda updates_df, _: table.upsert(updates_df),
            table,
            "update",
        )

    def _start(self, writer: DataStreamWriter, checkpoint_name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
            .trigger(**trigger)
            .start()
        )
        self._queries.append(query)
        return query
