"""Silver jobs that read from a directory of input tables.

Output is written under ``output_dir``, by default a new directory on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.bronze.compaction import FETCH_KEY
from filmstrata.schemas import SILVER
from filmstrata.silver import catalogue, credits, history, merge, quality, tokens
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.tables import read_table, write_table
from filmstrata.workspace import new_scratch_path


def silver_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and flatten the nested bundles into the catalogue, with one row per released film."""
    output_dir = output_dir or new_scratch_path(spark, "silver")
    bundles = read_table(spark, data_dir, "bundles")
    return catalogue.publish_catalogue(
        bundles, f"{output_dir}/{catalogue.CATALOGUE_PATH}"
    )


def cleaned_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean every distinct fetch, without per-film deduplication or filtering."""
    cleaned = catalogue.clean_bundles(read_table(spark, data_dir, "bundles"))
    return cleaned.select(*FETCH_KEY, *catalogue.CLEANED_COLUMNS).dropDuplicates(
        list(FETCH_KEY)
    )


def silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new bundles into the stored catalogue, seeding it from ``movies`` on the first run."""
    output_dir = output_dir or new_scratch_path(spark, "upsert")
    table = KeyedTable(spark, f"{output_dir}/catalogue", ["id"], SILVER)
    if not table.versions.numbers():
        table.replace(read_table(spark, data_dir, "movies"))
    return merge.merge_bundles(table, read_table(spark, data_dir, "bundles")).catalogue


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which fields of existing films a new load would change, with old and new values."""
    return merge.detect_changes(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "bundles")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values after cleaning and before any row is dropped."""
    return quality.count_missing_values(read_table(spark, data_dir, "bundles"))


def silver_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct ids left after each stage of cleaning."""
    return quality.row_funnel(read_table(spark, data_dir, "bundles"))


def silver_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every bundle excluded from the catalogue, and list it with the reason."""
    output_dir = output_dir or new_scratch_path(spark, "rejects")
    rejected = quality.rejected_bundles(read_table(spark, data_dir, "bundles"))
    stored = write_table(rejected, f"{output_dir}/rejected_bundles")
    return stored.select("movie_id", "fetched_at", "reason")


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films duplicated under several ids, which inflate every total."""
    return quality.find_duplicate_films(read_table(spark, data_dir, "movies"))


def catalog_flaws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per data quality issue left after cleaning, such as an implausibly low budget."""
    return quality.count_quality_issues(read_table(spark, data_dir, "movies"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names whose totals are split between spellings that differ in case or padding."""
    return quality.find_spelling_variants(read_table(spark, data_dir, "movies"))


def retired_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested ids that redirect to another id, so that request lists can be updated."""
    return history.id_redirects(read_table(spark, data_dir, "bundles"))


def credits_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each film's latest details and latest credits, so a failed API call loses no data."""
    return credits.backfill_credits(read_table(spark, data_dir, "bundles"))


def credits_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every film's full cast and crew as a table with one row per credit."""
    output_dir = output_dir or new_scratch_path(spark, "credits")
    credit_rows = credits.unnest_credits(read_table(spark, data_dir, "bundles"))
    return write_table(credit_rows, f"{output_dir}/credits")


def catalog_token_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pipe-delimited columns as one row per film and name, for joins and lookups."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_rows = tokens.build_token_table(read_table(spark, data_dir, "movies"))
    return write_table(token_rows, f"{output_dir}/tokens")


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each film's production status history with validity intervals."""
    output_dir = output_dir or new_scratch_path(spark, "status-history")
    periods = history.status_periods(read_table(spark, data_dir, "bundles"))
    return write_table(periods, f"{output_dir}/status_history")


def catalog_monthly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics as of the end of each month."""
    return history.month_end_states(read_table(spark, data_dir, "bundles"))


def monthly_vote_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten films that gained the most votes in each month."""
    return history.top_vote_gains(read_table(spark, data_dir, "bundles"))


def refetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_after_days: int = history.STALE_AFTER_DAYS,
) -> DataFrame:
    """Write refetch requests for films whose latest bundle is incomplete, unreleased or stale."""
    output_dir = output_dir or new_scratch_path(spark, "refetch")
    candidates = history.films_to_refetch(
        read_table(spark, data_dir, "bundles"), stale_after_days
    )
    stored = write_table(
        history.as_requests(candidates), f"{output_dir}/refetch_requests"
    )
    return stored.select(candidates.columns)
