"""Load landed files into the typed Bronze table and quarantine unreadable files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when, xxhash64

from filmstrata.functions.json_text import is_json_object, parse_untyped
from filmstrata.operators.columns import require_columns
from filmstrata.operators.parsing import with_parsed_json
from filmstrata.schemas import (
    BUNDLE,
    DOCUMENT,
    LANDED_FILE,
    LONG,
    TEXT,
    TIMESTAMP,
    extend,
    struct_of,
)
from filmstrata.sources.json_folder import is_hidden
from filmstrata.sources.landing_zone import parse_id_from_file_name
from filmstrata.sources.tables import file_stream

log = logging.getLogger(__name__)

LOADED, QUARANTINED = "loaded", "quarantined"

# Minimal schema for checking whether a document's movie and credits are JSON objects.
_OUTLINE_SCHEMA = struct_of(movie=struct_of(id=TEXT), credits=struct_of(id=TEXT))
_PARSED_FILE_SCHEMA = extend(
    BUNDLE,
    file_name=TEXT,
    modified_at=TIMESTAMP,
    text_hash=LONG,
    body=TEXT,
    outcome=TEXT,
)


def parse_document_outline() -> Column:
    """Parse the top-level structure of ``body``, returning null unless it is a single JSON object.

    The ``movie`` and ``credits`` fields are null unless they are objects.
    """
    return when(
        is_json_object(col("body")), parse_untyped(col("body"), _OUTLINE_SCHEMA)
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each non-hidden file into an ``outcome`` and either a typed bundle or its raw text.

    A file is loaded if it is a single well-formed JSON object whose ``movie`` is an object. Numeric
    strings are accepted, and a value that fails to cast nulls only that field. ``movie_id`` comes
    from the file name, falling back to ``movie.id``. Also supports streaming DataFrames.
    """
    require_columns(files, LANDED_FILE.names, "parsing landed files")
    is_readable = col("movie").isNotNull()
    derived_columns = {
        "movie_id": coalesce(parse_id_from_file_name(col("file_name")), "movie.id"),
        "text_hash": xxhash64("body"),
        "body": when(~is_readable, col("body")),
        "outcome": when(is_readable, LOADED).otherwise(QUARANTINED),
    }
    parsed = with_parsed_json(
        files.select(LANDED_FILE.names).filter(~is_hidden()), "body", DOCUMENT
    )
    return parsed.withColumns(derived_columns).select(_PARSED_FILE_SCHEMA.names)


@dataclass(frozen=True)
class BronzeStore:
    """The Bronze table and its quarantine, stored as two ``outcome`` partitions under one path.

    This allows both to be written with a single pass over the documents and a single commit.
    """

    spark: SparkSession
    path: str

    def load(self, files: DataFrame, source: str) -> dict[str, int]:
        """Overwrite the store with the parsed ``files`` and return the row count per outcome.

        If no file is readable, raise ``ValueError`` naming ``source`` and leave the store intact.
        """
        if files.filter(
            ~is_hidden() & parse_document_outline()["movie"].isNotNull()
        ).isEmpty():
            raise ValueError(f"found no readable film document in {source}")
        observation = Observation()
        metrics = [
            count_if(col("outcome") == o).alias(o) for o in (LOADED, QUARANTINED)
        ]
        writer = (
            parse_files(files)
            .observe(observation, *metrics)
            .write.partitionBy("outcome")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        log.info("read the documents of %s: %s", source, observation.get)
        return observation.get

    def files(self) -> DataFrame:
        """Read all stored rows, including their ``outcome``."""
        return self.spark.read.schema(_PARSED_FILE_SCHEMA).parquet(self.path)

    def bundles(self) -> DataFrame:
        """Read the nested Bronze table, including each bundle's source file."""
        return filter_loaded_bundles(self.files())

    def arriving_bundles(self) -> DataFrame:
        """Read the rows of :meth:`bundles` as a stream. The store must be append-only."""
        return filter_loaded_bundles(
            file_stream(self.spark).schema(_PARSED_FILE_SCHEMA).parquet(self.path)
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined files, including their names and full raw text."""
        return (
            self.files().filter(col("outcome") == QUARANTINED).select(LANDED_FILE.names)
        )


def filter_loaded_bundles(parsed: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_files` to successfully parsed bundles."""
    return parsed.filter(col("outcome") == LOADED).drop("body", "outcome")
