"""Refresh films that were ingested without credits, were unreleased, or have become stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from filmstrata.bronze.documents import BronzeStore, filter_loaded_bundles, parse_files
from filmstrata.bronze.download import ResponseLog, download
from filmstrata.bronze.refetch import (
    BundleHistory,
    select_landed_bundles,
    get_newer_bundles,
)
from filmstrata.plans.medallion import rebuild_from_bronze
from filmstrata.silver.catalogue import CATALOGUE_PATH, publish_catalogue
from filmstrata.silver.history import STALE_AFTER_DAYS, as_requests, films_to_refetch
from filmstrata.sources.service import FilmService
from filmstrata.workspace import materialize

_DISPLAY_COLUMNS = ("title", "revenue_musd", "vote_count", "cast_names", "director")


def refresh_from_log(
    files: DataFrame,
    details: DataFrame,
    credits: DataFrame,
    output_dir: str,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Update the bundle history and catalogue from logged responses for films due for a refetch.

    Returns each candidate with its ``reason``, a ``refreshed`` flag and its current attributes.
    """
    landed = materialize(
        select_landed_bundles(filter_loaded_bundles(parse_files(files)))
    )
    candidates = materialize(films_to_refetch(landed, stale_after_days))
    new_bundles = materialize(get_newer_bundles(candidates, details, credits))
    history = BundleHistory(files.sparkSession, output_dir)
    history.add(landed.union(new_bundles))
    films = publish_catalogue(history.read(), f"{output_dir}/{CATALOGUE_PATH}")
    return (
        candidates.join(
            new_bundles.select("movie_id", "fetched_at"), "movie_id", "left"
        )
        .join(
            films.select(col("id").alias("movie_id"), *_DISPLAY_COLUMNS),
            "movie_id",
            "left",
        )
        .select(
            "movie_id",
            "reason",
            col("fetched_at").isNotNull().alias("refreshed"),
            coalesce("fetched_at", "last_fetched_at").alias("fetched_at"),
            *_DISPLAY_COLUMNS,
        )
    )


def refetch_and_rebuild(
    bronze: BronzeStore,
    service: FilmService,
    output_dir: str,
    candidates: DataFrame | None = None,
    workers: int = 8,
) -> DataFrame:
    """Refetch films from a previous run, rebuild the downstream layers, and return the rankings.

    ``candidates`` has columns ``movie_id, last_fetched_at``. By default it is derived from the
    full fetch history, so a corrected film is not requested again until it becomes stale.
    """
    history = BundleHistory(bronze.spark, output_dir)
    history.add(select_landed_bundles(bronze.bundles()))
    candidates = materialize(
        films_to_refetch(history.read()) if candidates is None else candidates
    )
    response_log = ResponseLog(bronze.spark, f"{output_dir}/responses")
    download(as_requests(candidates), service, response_log, workers=workers)
    history.add(
        get_newer_bundles(
            candidates,
            response_log.responses("details"),
            response_log.responses("credits"),
        )
    )
    return rebuild_from_bronze(bronze, output_dir)
