"""Entry points that run the cross-layer pipelines on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.bronze.queries import bronze_landing
from filmstrata.plans.incremental import run_incremental
from filmstrata.plans.medallion import run_medallion
from filmstrata.plans.refresh import refresh_from_log
from filmstrata.plans.report import publish_report
from filmstrata.schemas import LANDED_FILE
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.tables import read_table, stream_table
from filmstrata.workspace import new_scratch_path


def medallion_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the requested ids through Bronze, Silver and Gold, and publish the ten rankings."""
    return run_medallion(
        read_table(spark, data_dir, "movie_requests"),
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
        read_table(spark, data_dir, "landed_files"),
        output_dir or new_scratch_path(spark, "medallion"),
    )


def medallion_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ten rankings incrementally, parsing only documents not yet processed."""
    output_dir = output_dir or new_scratch_path(spark, "medallion")
    bronze_landing(spark, data_dir, output_dir)
    earlier_files = stream_table(spark, data_dir, "landed_files", LANDED_FILE)
    landed_files = LandingZone(spark, f"{output_dir}/landing").arriving_files()
    return run_incremental(earlier_files.union(landed_files), output_dir)


def refetch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the catalogue with newer fetches of incomplete, unreleased and stale films."""
    return refresh_from_log(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
        output_dir or new_scratch_path(spark, "refresh"),
    )


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the standard searches, comparisons and chart data as CSV, and list their contents."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    return publish_report(spark, data_dir, f"{output_dir}/report")
