"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmstrata.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for ``stream``, fully configured except for checkpoint and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the query in the background with the given trigger, by default once a minute."""
        return (
            self.writer(stream)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


def merge_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> DataFrame:
    """Merge a micro-batch exactly once, using ``batch_id`` as the table version."""
    if table.versions.has(batch_id):
        # This replayed batch is already merged, but must be evaluated for the state store to commit.
        changes.write.format("noop").mode("append").save()
    return table.merge(changes, version=batch_id)
