"""List and read files, including the empty and hidden ones that Spark's file sources skip.

Listing and reading run on executors using Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from filmstrata.folders import Folder
from filmstrata.schemas import LONG, TEXT, TIMESTAMP, struct_of
from filmstrata.session import get_shuffle_partitions

# Pickle this module by value so that Python workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED_FILE = struct_of(file_name=TEXT, modified_at=TIMESTAMP, n_bytes=LONG)
_FILES_PER_BATCH = 10_000


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, modified_at, n_bytes`` for each file in ``path``, non-recursively.

    Directory listing is sequential, so it runs in a single task and the result is repartitioned.
    """
    uri = Folder(spark, path).address()
    schema = to_arrow_schema(LISTED_FILE)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = resolve_filesystem(uri)
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        for start in range(0, len(entries), _FILES_PER_BATCH):
            files = [
                entry
                for entry in entries[start : start + _FILES_PER_BATCH]
                if entry.is_file
            ]
            rows = [
                dict(zip(schema.names, (f.base_name, f.mtime, f.size))) for f in files
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    listing = spark.range(0, 1, 1, 1).mapInArrow(list_files, LISTED_FILE)
    return listing.repartition(get_shuffle_partitions(spark), "file_name")


def read_file_text(spark: SparkSession, path: str, file_name: Column) -> Column:
    """Read the contents of ``file_name`` in folder ``path`` as text; null if the name is null."""
    uri = Folder(spark, path).address()

    @arrow_udf("binary")
    def read_files(names: pa.Array) -> pa.Array:
        filesystem, folder = resolve_filesystem(uri)

        def read_bytes(name: str) -> bytes:
            with filesystem.open_input_stream(
                f"{folder}/{name}", compression=None
            ) as file:
                return file.read()

        return pa.array(
            [name and read_bytes(name) for name in names.to_pylist()], pa.binary()
        )

    return read_files(file_name).cast(TEXT)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(uri).path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
