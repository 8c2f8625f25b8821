"""Audit reports on the landing folder, for detecting data quality issues before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    get,
    inline,
    octet_length,
    sort_array,
    when,
)

from filmstrata.bronze.documents import parse_document_outline
from filmstrata.functions.json_text import is_json_object, member_types
from filmstrata.sources.json_folder import is_hidden
from filmstrata.workspace import checkpoint


def audit_files(files: DataFrame) -> DataFrame:
    """Count files, ``.json`` files and bytes per file status, from ``hidden`` to ``complete``."""
    file_status = (
        when(is_hidden(), "hidden")
        .when(col("body") == "", "empty")
        .when(col("_outline").isNull(), "malformed")
        .when(col("_outline.movie").isNull(), "no_movie")
        .when(col("_outline.credits").isNull(), "no_credits")
        .otherwise("complete")
    )
    return (
        files.withColumn("_outline", parse_document_outline())
        .groupBy(file_status.alias("verdict"))
        .agg(
            count("*").alias("n_files"),
            count_if(col("file_name").endswith(".json")).alias("n_json_files"),
            F.sum(octet_length("body")).alias("n_bytes"),
        )
    )


def schema_report(files: DataFrame) -> DataFrame:
    """For each top-level key of ``movie``, count files per JSON type and files missing the key.

    Keys are discovered from the data. For duplicate keys, the last value is used.
    """
    body = col("body")
    sorted_members = when(is_json_object(body), sort_array(member_types(body, "movie")))

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~member["name"].eqNullSafe(get("members", index + 1)["name"])

    # Emit one all-null sentinel row per file so readable files are counted in the same pass.
    entries = array_append(F.filter("members", is_last_occurrence), None)
    counts = checkpoint(
        files.filter(~is_hidden())
        .select(sorted_members.alias("members"))
        .select(inline(entries))
        .groupBy(col("name").alias("field_name"), col("type").alias("json_type"))
        .agg(count("*").alias("n_files"))
    )
    n_readable = counts.filter(col("field_name").isNull()).select("n_files").scalar()
    n_with_key = F.sum("n_files").over(Window.partitionBy("field_name"))
    field_counts = counts.filter(col("field_name").isNotNull())
    return field_counts.withColumn("n_absent", n_readable - n_with_key)
