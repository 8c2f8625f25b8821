"""Streaming jobs over the API response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.bronze.responses import (
    FIRST_ERROR_STATUS,
    NOT_FOUND,
    RATE_LIMITED,
    has_usable_details,
)
from filmstrata.functions.json_text import is_json_object
from filmstrata.schemas import LONG, TEXT, TIMESTAMP, extend, struct_of
from filmstrata.sources.append_only import AppendOnlyTable
from filmstrata.sources.keyed_table import DELETED, KeyedTable
from filmstrata.streaming.job import StreamJob, merge_batch
from filmstrata.workspace import materialize, temporary_steps


def union_responses(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Union the details and credits streams into the fetch schema; unusable bodies become null."""
    body = col("body")
    received_micros = unix_micros("received_at")
    is_usable = (col("http_status") < FIRST_ERROR_STATUS) & is_json_object(body)
    movie_col = when(has_usable_details(), body).alias("movie")
    credits_col = when(is_usable, body).alias("credits")
    return details.select(
        "fetch_id", "movie_id", received_micros.alias("details_at"), movie_col
    ).unionByName(
        credits.select("fetch_id", received_micros.alias("credits_at"), credits_col),
        allowMissingColumns=True,
    )


class BundlePairing(StreamJob):
    """Pairs responses from :func:`union_responses` into one bundle per fetch with usable details.

    Credits are included only if received within the timeout after the details. A stream-stream
    outer join would need a watermark, which drops late rows and holds back the most recent ones.
    Instead, each response is buffered in ``pending`` until its counterpart arrives, however late.
    The bundle is then appended to ``settled`` exactly once and never updated.
    """

    FETCH = struct_of(
        fetch_id=LONG,
        movie_id=LONG,
        details_at=LONG,
        movie=TEXT,
        credits_at=LONG,
        credits=TEXT,
    )
    BUNDLE = struct_of(
        fetch_id=LONG,
        movie_id=LONG,
        fetched_at=LONG,
        movie=TEXT,
        credits=TEXT,
        wait_micros=LONG,
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, timeout_seconds: int = 30
    ) -> None:
        super().__init__(spark, output_dir)
        self.timeout_micros = timeout_seconds * 1_000_000
        self.pending = KeyedTable(
            spark, f"{output_dir}/pending", ["fetch_id"], self.FETCH
        )
        settled_schema = extend(self.BUNDLE, batch_id=LONG)
        self.settled = AppendOnlyTable(spark, f"{output_dir}/bundles", settled_schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated = stream.dropDuplicates(["fetch_id", "details_at"])
        return deduplicated.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently."""
        is_settled = col("details_at").isNotNull() & col("credits_at").isNotNull()
        first_non_nulls = [
            first(name, ignorenulls=True).alias(name) for name in self.FETCH.names[1:]
        ]
        with temporary_steps():
            responses = materialize(batch_df)
            matched_pending = self.pending.read(before=batch_id).join(
                responses, "fetch_id", "left_semi"
            )
            fetches = materialize(
                matched_pending.withColumn("waited", lit(True))
                .unionByName(responses, allowMissingColumns=True)
                .groupBy("fetch_id")
                .agg(*first_non_nulls, F.max("waited").alias("waited"))
            )
            bundles = self._bundles(fetches.filter(is_settled))
            bundles_with_batch_id = bundles.withColumn(
                "batch_id", lit(batch_id).cast(LONG)
            )
            self.settled.append(bundles_with_batch_id, batch_id)
            deletes = fetches.filter("waited").select(
                "fetch_id", is_settled.alias(DELETED)
            )
            inserts = fetches.filter(~is_settled).select(
                *self.FETCH.names, is_settled.alias(DELETED)
            )
            self.pending.merge(
                inserts.unionByName(deletes, allowMissingColumns=True), version=batch_id
            )

    def _bundles(self, fetches: DataFrame) -> DataFrame:
        wait_micros = col("credits_at") - col("details_at")
        within_timeout = col("credits").isNotNull() & wait_micros.between(
            0, self.timeout_micros
        )
        return fetches.filter(col("movie").isNotNull()).select(
            "fetch_id",
            "movie_id",
            unix_seconds(timestamp_micros("details_at")).alias("fetched_at"),
            "movie",
            when(within_timeout, col("credits")).alias("credits"),
            when(within_timeout, wait_micros).alias("wait_micros"),
        )

    def result(self) -> DataFrame:
        """Return all bundles as of the last committed batch; pending ones have null credits."""
        n_batches = max(self.pending.versions.numbers(), default=-1) + 1
        settled = (
            self.settled.read().filter(col("batch_id") < n_batches).drop("batch_id")
        )
        return settled.union(self._bundles(self.pending.read(before=n_batches)))


class FailureMonitor(StreamJob):
    """Maintains call and failure counts in ``windows``, per hour with a 15-minute slide."""

    WINDOW = struct_of(
        window_start=TIMESTAMP,
        n_calls=LONG,
        n_not_found=LONG,
        n_rate_limited=LONG,
        n_failed=LONG,
    )
    LENGTH, SLIDE = "1 hour", "15 minutes"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.windows = KeyedTable(
            spark, f"{output_dir}/windows", ["window_start"], self.WINDOW
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        calls = stream.select("fetch_id", "received_at", "http_status")
        return calls.dropDuplicates(["fetch_id"]).writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's counts to the totals from before it, so replays are idempotent."""
        status = col("http_status")
        is_failure = status.isNull() | (
            (status >= FIRST_ERROR_STATUS) & (status != NOT_FOUND)
        )
        counts = {
            "n_calls": F.count("*"),
            "n_not_found": count_if(status == NOT_FOUND),
            "n_rate_limited": count_if(status == RATE_LIMITED),
            "n_failed": count_if(is_failure),
        }
        batch_counts = (
            batch_df.groupBy(window("received_at", self.LENGTH, self.SLIDE))
            .agg(*[count.alias(f"new_{name}") for name, count in counts.items()])
            .withColumn("window_start", col("window.start"))
        )
        totals = batch_counts.join(
            self.windows.read(before=batch_id), "window_start", "left"
        ).select(
            "window_start",
            *[(zeroifnull(name) + col(f"new_{name}")).alias(name) for name in counts],
        )
        merge_batch(self.windows, totals, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "failure_rate", col("n_failed") / col("n_calls")
        )
