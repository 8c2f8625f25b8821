"""Bronze jobs that run on a folder of input tables.

Output is written under ``output_dir``, by default a new folder on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmstrata.bronze import audit, compaction, download, landing, responses
from filmstrata.bronze.documents import BronzeStore
from filmstrata.functions.casting import text_to_date
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.tables import read_table, write_table
from filmstrata.workspace import new_scratch_path


def bronze_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land a document for each requested id without a file, and return each id's status."""
    output_dir = output_dir or new_scratch_path(spark, "landing")
    return landing.run_landing(
        read_table(spark, data_dir, "movie_requests"),
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
        LandingZone(
            spark, f"{output_dir}/landing", read_table(spark, data_dir, "landed_files")
        ),
        report_dir=output_dir,
    )


def landing_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the requested ids and return only the id count per status."""
    return landing.status_counts(bronze_landing(spark, data_dir, output_dir))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids whose latest request has no definitive response yet, with the request time."""
    return download.get_pending_requests(
        read_table(spark, data_dir, "movie_requests"),
        read_table(spark, data_dir, "detail_responses"),
    )


def bronze_bundle_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each film's details and credits as one raw bundle, even if the credits call failed."""
    output_dir = output_dir or new_scratch_path(spark, "assembly")
    bundles = responses.assemble_bundles(
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
    )
    return responses.describe_bundles(write_table(bundles, f"{output_dir}/raw_bundles"))


def bronze_read_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed documents into Bronze, quarantine unreadable ones and return the main fields."""
    output_dir = output_dir or new_scratch_path(spark, "bronze")
    store = BronzeStore(spark, f"{output_dir}/bronze")
    store.load(
        read_table(spark, data_dir, "landed_files"), f"{data_dir}/landed_files.parquet"
    )
    return store.bundles().select(
        "file_name",
        "movie.id",
        "movie.title",
        text_to_date(col("movie.release_date")).alias("release_date"),
        "movie.budget",
        "movie.revenue",
        "movie.runtime",
        "movie.vote_count",
        "movie.vote_average",
        "movie.popularity",
        "movie.status",
        col("credits.id").alias("credits_id"),
        "fetched_at",
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files and bytes by status: unfinished, malformed, partial or complete."""
    return audit.audit_files(read_table(spark, data_dir, "landed_files"))


def bronze_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the landed details to detect schema drift."""
    return audit.schema_report(read_table(spark, data_dir, "landed_files"))


def bronze_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated bundles partitioned by fetch month, and report the retained counts."""
    output_dir = output_dir or new_scratch_path(spark, "compaction")
    bundles = read_table(spark, data_dir, "bundles")
    compacted = compaction.compact_bundles(bundles, f"{output_dir}/bundle_history")
    return compaction.compaction_report(bundles, compacted)


def fetch_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API responses per day and outcome, distinguishing missing films from failed calls."""
    return responses.count_daily_outcomes(
        read_table(spark, data_dir, "detail_responses"),
        read_table(spark, data_dir, "credit_responses"),
    )


def download_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by number of download attempts, to help tune the retry limit."""
    return responses.count_films_by_attempts(
        read_table(spark, data_dir, "detail_responses")
    )
