"""End-to-end pipeline from requested ids through landing, Bronze, Silver and Gold to the rankings.

Landing only adds missing documents, and every later stage overwrites its output from the previous
stage. To recover from a failure at any point, rerun the pipeline with the same directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmstrata.bronze.documents import BronzeStore
from filmstrata.bronze.download import ResponseLog, download
from filmstrata.bronze.landing import run_landing
from filmstrata.bronze.refetch import BundleHistory
from filmstrata.gold.rankings import AUDIENCE_RANKINGS, MONEY_RANKINGS, publish_rankings
from filmstrata.gold.table import publish_gold
from filmstrata.silver.catalogue import (
    CATALOGUE_PATH,
    CatalogueRules,
    publish_catalogue,
)
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.service import FilmService

# file_name breaks ties between copies of a file, and text_hash between lines of the same file.
DOCUMENT_RULES = CatalogueRules(recency=("fetched_at", "file_name", "text_hash"))


def run_medallion(
    requests: DataFrame,
    details: DataFrame,
    credits: DataFrame,
    earlier_files: DataFrame | None,
    output_dir: str,
    rules: CatalogueRules = DOCUMENT_RULES,
) -> DataFrame:
    """Run all stages, writing to ``output_dir``, and return the rows of the ten rankings."""
    landing_zone = LandingZone(
        requests.sparkSession, f"{output_dir}/landing", earlier_files
    )
    run_landing(requests, details, credits, landing_zone, report_dir=output_dir)
    return run_from_landing(landing_zone.files(), landing_zone.path, output_dir, rules)


def run_from_landing(
    files: DataFrame,
    source_dir: str,
    output_dir: str,
    rules: CatalogueRules = DOCUMENT_RULES,
) -> DataFrame:
    """Load ``files`` from ``source_dir`` into Bronze and run the downstream stages."""
    bronze = BronzeStore(files.sparkSession, f"{output_dir}/bronze")
    bronze.load(files, source_dir)
    return rebuild_from_bronze(bronze, output_dir, rules)


def rebuild_from_bronze(
    bronze: BronzeStore, output_dir: str, rules: CatalogueRules = DOCUMENT_RULES
) -> DataFrame:
    """Rebuild Silver, Gold and the rankings, including any refetches of landed films."""
    history = BundleHistory(bronze.spark, output_dir).read()
    bundles = bronze.bundles().unionByName(history, allowMissingColumns=True)
    silver = publish_catalogue(bundles, f"{output_dir}/{CATALOGUE_PATH}", rules)
    return publish_lists(publish_gold(silver, f"{output_dir}/gold"), output_dir)


def publish_lists(films: DataFrame, output_dir: str) -> DataFrame:
    """Write the ten rankings and return their rows. ``films`` must include the measure columns."""
    rankings = publish_rankings(
        films, MONEY_RANKINGS + AUDIENCE_RANKINGS, f"{output_dir}/kpis"
    )
    return rankings.select("kpi", "place", "id", "title", "metric_value")


def download_and_run(
    requests: DataFrame,
    service: FilmService,
    earlier_files: DataFrame | None,
    output_dir: str,
    workers: int = 8,
) -> DataFrame:
    """Download the requested films that are not yet in the landing zone, then run all stages."""
    spark = requests.sparkSession
    landed_ids = LandingZone(spark, f"{output_dir}/landing", earlier_files).landed_ids()
    response_log = ResponseLog(spark, f"{output_dir}/responses")
    download(
        requests.join(landed_ids, "movie_id", "left_anti"),
        service,
        response_log,
        workers=workers,
    )
    details = response_log.responses("details")
    credits = response_log.responses("credits")
    return run_medallion(requests, details, credits, earlier_files, output_dir)
