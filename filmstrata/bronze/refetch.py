"""Refetch landed films, appending new bundles to a history table and leaving documents intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from filmstrata.bronze.landing import serialize_bundles
from filmstrata.bronze.responses import assemble_bundles
from filmstrata.operators.parsing import with_parsed_json
from filmstrata.schemas import BUNDLE, DOCUMENT
from filmstrata.sources.append_only import AppendOnlyTable
from filmstrata.sources.landing_zone import parse_id_from_file_name
from filmstrata.workspace import materialize_with_count


class BundleHistory(AppendOnlyTable):
    """History of all known fetches of landed films, unique on ``movie_id, fetched_at``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, f"{output_dir}/fetch_history", BUNDLE)

    def add(self, bundles: DataFrame) -> int:
        """Append bundles that are not already in the history and return the number appended."""
        new_bundles = bundles.join(self.read(), ["movie_id", "fetched_at"], "left_anti")
        new_bundles, n_new = materialize_with_count(new_bundles)
        if n_new:
            self.append(new_bundles)
        return n_new


def select_landed_bundles(loaded: DataFrame) -> DataFrame:
    """Select the bundle from each id's canonical file, defaulting a null ``fetched_at`` to 0."""
    canonical = loaded.filter(parse_id_from_file_name(col("file_name")).isNotNull())
    return canonical.withColumn("fetched_at", zeroifnull("fetched_at")).select(
        BUNDLE.names
    )


def get_newer_bundles(
    refetch_requests: DataFrame, details: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return each film's earliest typed bundle after ``last_fetched_at``, at second precision.

    ``refetch_requests`` is a materialized table of ``movie_id, last_fetched_at``.
    """
    documents = serialize_bundles(
        assemble_bundles(details, credits, refetch_requests, after="last_fetched_at")
    )
    return with_parsed_json(documents, "document", DOCUMENT).select(BUNDLE.names)
