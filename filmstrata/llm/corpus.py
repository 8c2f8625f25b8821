"""Helpers for projecting documents to a standard schema and joining results back to input rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from filmstrata.operators.columns import require_columns
from filmstrata.workspace import materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Narrow lookup tables are broadcast up to this row count; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000


def build_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``row_key, doc_id, text``, ``extra_columns`` and the input row as struct ``original``.

    The text is never null and always valid UTF-8. Rows share a ``row_key`` only if their id, text
    and extra columns match, so it works as a join key even with null or duplicate ids, and it
    distributes copies of the same text across partitions.
    """
    require_columns(docs, ["doc_id", "text"], "a corpus operator")
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64(col("text").cast("string"), *extra_columns.values())
    return docs.select(
        concat_ws(":", doc_id, F.hex(content_hash)).alias("row_key"),
        doc_id.alias("doc_id"),
        sanitize_text(col("text")).alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()],
        struct("*").alias("original"),
    )


def restore_original_rows(
    keyed_df: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the input rows of :func:`build_keyed_texts`, using ``new_text`` where it is not null.

    A numeric ``n_chars`` column is updated to match any replaced text.
    """
    row = col("original")
    if new_text is not None:
        keyed_df = keyed_df.select("original", new_text.alias("new_text"))
        types = {
            field.name: field.dataType for field in keyed_df.schema["original"].dataType
        }
        row = row.withField(
            "text", coalesce("new_text", col("original.text").cast("string"))
        )
        if "n_chars" in types:
            length = F.length("new_text").try_cast(types["n_chars"])
            row = row.withField("n_chars", coalesce(length, "original.n_chars"))
    return keyed_df.select(row.alias("original")).select("original.*")


def original_text() -> Column:
    """Recompute ``text`` from ``original`` to avoid shuffling both columns."""
    return sanitize_text(col("original.text"))


def sanitize_text(text: Column) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def null_safe_key(column: Column) -> Column:
    """Build a join key from a nullable column, treating null as its own group."""
    return coalesce(concat(lit("="), column.cast("string")), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if its row count allows."""
    lookup_df, n_rows = materialize_with_count(df)
    return broadcast(lookup_df) if n_rows <= MAX_BROADCAST_ROWS else lookup_df


def deduplicate_by_row_key(keyed_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``row_key, original`` from :func:`build_keyed_texts`, deduplicated by ``row_key``.

    ``keys`` is a materialized table with the ``row_key`` of every row. Duplicates are detected
    there, which avoids sorting or shuffling the text of unique rows.
    """
    df = keyed_df.select("row_key", "original")
    duplicate_keys = materialize_lookup(
        keys.groupBy("row_key").count().filter(col("count") > 1)
    )
    if duplicate_keys.isEmpty():
        return df
    deduplicated_df = df.join(duplicate_keys, "row_key", "left_semi").dropDuplicates(
        ["row_key"]
    )
    return df.join(duplicate_keys, "row_key", "left_anti").union(deduplicated_df)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a wide ``df`` with ``keys``, without shuffling it if the keys can be broadcast."""
    return df.join(materialize_lookup(keys.distinct()), keys.columns, "left_semi")
