"""Compact the full bundle history into a deduplicated table partitioned by fetch month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    pmod,
    xxhash64,
)

from filmstrata.functions.utc import month_of_epoch
from filmstrata.operators.columns import require_columns
from filmstrata.operators.skew import deduplicate_hot_keys
from filmstrata.schemas import BUNDLE

# Deduplication key: rows that match on these columns are duplicate deliveries of one fetch.
FETCH_KEY = ("movie_id", "fetched_at")
# A bundle takes a few kilobytes in memory, so a single task can easily sort this many.
ROWS_PER_FILE = 100_000


def add_fetch_month(bundles: DataFrame) -> DataFrame:
    """Add ``fetch_month``, the first day of the UTC month of the fetch."""
    return bundles.withColumn("fetch_month", month_of_epoch(col("fetched_at")))


def compact_bundles(
    bundles: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Deduplicate bundles, write them partitioned by fetch month and return the stored table.

    Only partitions present in ``bundles`` are overwritten, so pass all bundles for those months.
    Large months are split across many files and small months get a single file. Duplicates hash to
    the same file, so one shuffle of the bundles serves both file layout and deduplication.
    """
    require_columns(bundles, BUNDLE.names, "compacting bundles")
    n_files = ceil(count("*") / rows_per_file).alias("_n_files")
    files_per_month = add_fetch_month(bundles).groupBy("fetch_month").agg(n_files)
    history = (
        add_fetch_month(deduplicate_hot_keys(bundles, FETCH_KEY))
        .join(broadcast(files_per_month), "fetch_month", "left")
        .withColumn("_file", pmod(xxhash64(*FETCH_KEY), "_n_files"))
        .repartition("fetch_month", "_file")
        .dropDuplicates(["fetch_month", "_file", *FETCH_KEY])
        .select(*bundles.columns, "fetch_month")
    )
    writer = history.write.partitionBy("fetch_month").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    return bundles.sparkSession.read.schema(history.schema).parquet(path)


def compaction_report(bundles: DataFrame, compacted: DataFrame) -> DataFrame:
    """For each month in ``bundles``, summarize ``compacted`` and count the dropped duplicates."""
    input_counts = (
        add_fetch_month(bundles).groupBy("fetch_month").agg(count("*").alias("_n_rows"))
    )
    output_counts = compacted.groupBy("fetch_month").agg(
        count("*").alias("n_bundles"),
        count_distinct("movie_id").alias("n_movies"),
        count_if(col("credits").isNull()).alias("n_without_credits"),
    )
    n_dropped = (col("_n_rows") - col("n_bundles")).alias("n_repeats_dropped")
    return output_counts.join(input_counts, "fetch_month").select(
        *output_counts.columns, n_dropped
    )
