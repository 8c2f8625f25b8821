"""Entry points that run each streaming job over all available data in a folder of input tables.

Tables and checkpoints are stored under ``output_dir``, by default a new folder on the cluster's
shared storage. Rerunning with the same folder processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length

from filmstrata.functions.json_text import top_level_fields
from filmstrata.schemas import BUNDLE, LANDED_FILE, REQUEST, RESPONSE
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.tables import read_table, stream_table
from filmstrata.streaming.catalogue import (
    FranchiseTotals,
    LiveCatalogue,
    PopularityBoard,
)
from filmstrata.streaming.landing import FileLoading, RequestLanding
from filmstrata.streaming.responses import (
    BundlePairing,
    FailureMonitor,
    union_responses,
)
from filmstrata.workspace import new_scratch_path


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land films as requests arrive, once per id, and return the request ledger."""
    output_dir = output_dir or new_scratch_path(spark, "request-stream")
    job = RequestLanding(
        spark,
        output_dir,
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
        LandingZone(
            spark, f"{output_dir}/landing", read_table(spark, data_dir, "landed_files")
        ),
    )
    return job.catch_up(stream_table(spark, data_dir, "movie_requests", REQUEST))


def stream_bronze_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files into Bronze as they land, quarantine invalid ones, and return daily counts."""
    job = FileLoading(spark, output_dir or new_scratch_path(spark, "file-stream"))
    return job.catch_up(stream_table(spark, data_dir, "landed_files", LANDED_FILE))


def stream_bundle_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the details and credits streams, with a 30-second timeout for credits."""
    job = BundlePairing(spark, output_dir or new_scratch_path(spark, "pairing-stream"))
    responses = union_responses(
        stream_table(spark, data_dir, "detail_responses", RESPONSE),
        stream_table(spark, data_dir, "credit_responses", RESPONSE),
    )
    return job.catch_up(responses).select(
        "fetch_id",
        "movie_id",
        col("credits").isNotNull().alias("has_credits"),
        "wait_micros",
        json_array_length(top_level_fields(col("credits"), "cast")["cast"]).alias(
            "cast_size"
        ),
    )


def stream_fetch_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the fetch failure rate and rate limiting over a one-hour sliding window."""
    job = FailureMonitor(spark, output_dir or new_scratch_path(spark, "failure-stream"))
    return job.catch_up(stream_table(spark, data_dir, "detail_responses", RESPONSE))


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bundles into the catalogue, handling late, duplicate and out-of-order data."""
    job = LiveCatalogue(
        spark, output_dir or new_scratch_path(spark, "catalogue-stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "bundles", BUNDLE))


def stream_popularity_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the five most popular released films."""
    job = PopularityBoard(spark, output_dir or new_scratch_path(spark, "board-stream"))
    return job.catch_up(stream_table(spark, data_dir, "bundles", BUNDLE))


def stream_franchise_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain franchise totals as films are updated, withdrawn or reassigned."""
    job = FranchiseTotals(
        spark, output_dir or new_scratch_path(spark, "franchise-stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "bundles", BUNDLE))
