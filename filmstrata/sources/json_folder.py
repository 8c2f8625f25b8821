"""Read a folder of JSON files as unparsed ``file_name, modified_at, body`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when

from filmstrata.folders import Folder
from filmstrata.sources.listing import read_file_text, list_folder
from filmstrata.sources.tables import file_stream
from filmstrata.workspace import materialize


def is_hidden() -> Column:
    """Return whether ``file_name`` has the prefix of a temporary or marker file."""
    return col("file_name").startswith(".") | col("file_name").startswith("_")


def read_json_folder(
    spark: SparkSession, path: str, *, multiline: bool = True, with_hidden: bool = False
) -> DataFrame:
    """Return one row per file, or one per non-blank line when ``multiline`` is false.

    Zero-byte files are included, as are hidden files if ``with_hidden`` is set. Spark's text source
    skips both, so they come from a directory listing, which is not available for glob patterns.
    """
    files = _to_file_rows(spark.read.text(path, wholetext=multiline), multiline).filter(
        ~is_hidden()
    )
    if not Folder(spark, path).is_folder():
        return files
    is_skipped = when(is_hidden(), with_hidden).otherwise(col("n_bytes") == 0)
    body = read_file_text(spark, path, col("file_name"))
    skipped = (
        list_folder(spark, path)
        .filter(is_skipped)
        .select("file_name", "modified_at", body)
    )
    return files.union(materialize(skipped.toDF(*files.columns)))


def stream_json_folder(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read the folder's visible, non-empty files as a stream.

    :class:`filmstrata.streaming.landing.FolderLoading` adds the empty files.
    """
    return _to_file_rows(file_stream(spark).text(path, wholetext=multiline), multiline)


def _to_file_rows(text_df: DataFrame, multiline: bool) -> DataFrame:
    # The file name is URI-encoded, so "+" is literal. Escape it so it is not decoded as a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    files = text_df.select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("body"),
    )
    return files if multiline else files.filter(col("body").rlike(r"\S"))
