"""The landing zone for raw documents, one per film.

One file per film does not scale to billions of films, so new documents are stored in JSON Lines
batches, with the ``movie_id`` in each line instead of the file name. Each batch also has an id
manifest, so landed ids can be looked up without scanning the documents. Legacy files named
``movie_id=<id>.json`` are treated as part of the zone and are never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    regexp_extract,
    substr,
)

from filmstrata.schemas import LANDED_FILE, LONG, TEXT, struct_of
from filmstrata.sources.tables import file_stream
from filmstrata.sources.versions import VersionedFolder

_FILE_NAME = "movie_id=%s.json"
_ID_IN_FILE_NAME = r"^movie_id=(0|-?[1-9]\d*)\.json\z"
_ID_IN_LINE = r'^\{"movie_id":(-?\d+),'
_DOCUMENTS, _IDS = "documents", "ids"
_LANDED_ID = struct_of(movie_id=LONG, run_id=TEXT)


def parse_id_from_file_name(file_name: Column) -> Column:
    """Extract the movie id from a file name; null for temporary files, markers and copies."""
    return regexp_extract(file_name, _ID_IN_FILE_NAME, 1).try_cast(LONG)


class LandingZone:
    """The document batches under ``path``, combined with the legacy files in ``earlier_files``."""

    def __init__(
        self, spark: SparkSession, path: str, earlier_files: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.batches = VersionedFolder(spark, path)
        if earlier_files is None:
            earlier_files = spark.createDataFrame([], LANDED_FILE).limit(0)
        self._earlier = earlier_files.select(LANDED_FILE.names)

    def landed_ids(self) -> DataFrame:
        """Return ``movie_id, run_id`` for every document; ``run_id`` is null for legacy files."""
        ids = self._earlier.select(
            parse_id_from_file_name(col("file_name")).alias("movie_id"),
            lit(None).cast(TEXT).alias("run_id"),
        ).filter(col("movie_id").isNotNull())
        if paths := self._parts(_IDS):
            ids = ids.union(self.spark.read.schema(_LANDED_ID).parquet(*paths))
        return ids

    def files(self) -> DataFrame:
        """Return ``file_name, modified_at, body`` for all legacy files and batched documents."""
        if not (paths := self._parts(_DOCUMENTS)):
            return self._earlier
        return self._earlier.union(_to_file_rows(self.spark.read.text(paths)))

    def arriving_files(self) -> DataFrame:
        """Stream existing and new batched documents with the same schema as :meth:`files`."""
        return _to_file_rows(
            file_stream(self.spark).text(self.batches.every_part(_DOCUMENTS))
        )

    def add(self, documents: DataFrame, run_id: str) -> int:
        """Write ``movie_id, document`` rows as one batch and return the row count.

        Each document must be a non-empty, single-line JSON object. The batch is published
        atomically once complete; an empty batch is not published.
        """
        draft = self.batches.draft()
        json_tail = substr("document", lit(2))
        line = concat(
            lit('{"movie_id":'), col("movie_id").cast(TEXT), lit(","), json_tail
        )
        observation = Observation()
        lines = documents.select(line).observe(observation, count("*").alias("n"))
        lines.write.text(f"{draft.folder}/{_DOCUMENTS}")
        if n_documents := observation.get["n"]:
            stored = self.spark.read.text(f"{draft.folder}/{_DOCUMENTS}")
            ids = stored.select(
                _parse_id_from_line().alias("movie_id"), lit(run_id).alias("run_id")
            )
            ids.write.parquet(f"{draft.folder}/{_IDS}")
            self.batches.publish(draft)
        return n_documents

    def _parts(self, name: str) -> list[str]:
        return [self.batches.every_part(name)] if self.batches.has(0) else []


def _to_file_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        format_string(_FILE_NAME, _parse_id_from_line()).alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("body"),
    )


def _parse_id_from_line() -> Column:
    return regexp_extract("value", _ID_IN_LINE, 1).cast(LONG)
