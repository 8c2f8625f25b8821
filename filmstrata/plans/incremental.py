"""Incremental pipeline for recurring runs, which parses and cleans each document only once.

Produces the same rankings as :mod:`filmstrata.plans.medallion`, which rebuilds all layers. Here,
streaming queries maintain Bronze and Silver, and checkpoints track what has already been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmstrata.gold.table import with_measures
from filmstrata.plans.medallion import DOCUMENT_RULES, publish_lists
from filmstrata.streaming.catalogue import LiveCatalogue
from filmstrata.streaming.landing import FileLoading


def run_incremental(file_stream: DataFrame, output_dir: str) -> DataFrame:
    """Ingest new files from ``file_stream``, republish the ten rankings and return their rows."""
    spark = file_stream.sparkSession
    loader = FileLoading(spark, f"{output_dir}/loading")
    loader.catch_up(file_stream)
    catalogue = LiveCatalogue(spark, f"{output_dir}/catalogue", DOCUMENT_RULES)
    films = catalogue.catch_up(loader.bronze.arriving_bundles())
    return publish_lists(with_measures(films), output_dir)
