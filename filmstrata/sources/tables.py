"""Parquet table I/O. Each table is a file or folder named ``<name>.parquet`` in a data folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from filmstrata.folders import Folder

# Caps the micro-batch size when a stream has a large backlog.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, so that jobs can report missing columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame, path: str, check: Callable[[DataFrame], object]
) -> DataFrame:
    """Like :func:`write_table`, but leave the table unchanged if the write or ``check`` fails.

    Data is staged in a hidden folder next to ``path``, then renamed into place. The previous table
    is kept in that hidden folder for rollback.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    staging_dir = posixpath.join(parent, f"_{name}-{uuid.uuid4().hex}")
    check(write_table(df, f"{staging_dir}/draft"))
    target = Folder(spark, path)
    can_publish = not target.exists() or target.rename_to(
        Folder(spark, f"{staging_dir}/replaced")
    )
    if not (can_publish and Folder(spark, f"{staging_dir}/draft").rename_to(target)):
        raise OSError(f"could not publish {staging_dir}/draft as {path}")
    return spark.read.schema(df.schema).parquet(path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes every file regardless of modification time."""
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BYTES_PER_BATCH
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the table's existing and new files as a stream."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return file_stream(spark).schema(schema).parquet(f"{data_dir}/{{{name}}}.parquet")
