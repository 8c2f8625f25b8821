"""Spark session setup with recommended settings for these jobs.

The settings only affect performance; the jobs produce the same results on any session.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")

_MERGE_FAN_IN = 1_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, microseconds have min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Write each task's few output partitions concurrently to avoid sorting wide rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming queries keep one state row per key indefinitely, so store state on disk, not heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and multi-step jobs generate more than the default 100 classes and reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JIT skips longer methods, so whole-stage codegen would slow down wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "filmstrata",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over the recommended ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def task_group() -> Column:
    """Return a grouping key for the first level of a tree aggregation, to limit reducer fan-in."""
    return floor(spark_partition_id() / _MERGE_FAN_IN)


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a few partitions per core, without a shuffle.

    Intended for aggregations where every task sends a large partial aggregate to the same reducer.
    """
    spark = df.sparkSession
    # With dynamic allocation, the cluster may have very few cores at this point.
    return df.coalesce(
        max(4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool so short Spark jobs do not block each other."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
