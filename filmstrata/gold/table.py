"""The Gold table: the catalogue with its business measures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmstrata.functions.measures import is_franchise, profit, roi
from filmstrata.operators.columns import require_columns
from filmstrata.schemas import GOLD, SILVER
from filmstrata.sources.csv_folder import read_csv, write_csv
from filmstrata.sources.tables import write_table


def with_measures(movies: DataFrame) -> DataFrame:
    """Add ``profit_musd`` and ``roi``."""
    require_columns(
        movies, ["budget_musd", "revenue_musd"], "deriving profit and return"
    )
    return movies.withColumns({"profit_musd": profit(), "roi": roi()})


def publish_gold(movies: DataFrame, path: str) -> DataFrame:
    """Overwrite the Gold table at ``path`` and return it."""
    require_columns(movies, SILVER.names, "the Gold table")
    gold = with_measures(movies).withColumn("is_franchise", is_franchise())
    return write_table(gold.select(GOLD.names), path)


def export_csv(movies: DataFrame, path: str, *, single_file: bool = False) -> DataFrame:
    """Export the catalogue and its measures as CSV, overwriting ``path``, and read it back."""
    require_columns(movies, SILVER.names, "the CSV export")
    exported = with_measures(movies.select(SILVER.names))
    write_csv(exported, path, single_file=single_file)
    return read_csv(movies.sparkSession, path, exported.schema)
