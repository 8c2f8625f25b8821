"""An append-only Parquet table with atomic batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from filmstrata.sources.versions import VersionedFolder


class AppendOnlyTable:
    """A table of versioned batches under ``path``, each storing its data in subfolder ``part``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, part: str = "rows"
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._part = part
        self.batches = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been appended yet."""
        if not self.batches.has(0):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            self.batches.every_part(self._part)
        )

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        return reader.schema(self.schema).parquet(self.batches.every_part(self._part))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` atomically. Batch ids start at 0; an existing ``batch_id`` is a no-op."""
        if batch_id is None or not self.batches.has(batch_id):
            draft = self.batches.draft(batch_id)
            df.select(self.schema.names).write.parquet(f"{draft.folder}/{self._part}")
            self.batches.publish(draft)
