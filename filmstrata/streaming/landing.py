"""Streaming ingestion jobs that land requested films and load new files into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmstrata.bronze.documents import LOADED, BronzeStore, parse_files
from filmstrata.bronze.landing import land_missing
from filmstrata.functions.utc import date_of_instant
from filmstrata.schemas import LANDED_FILE, LONG, TEXT, TIMESTAMP, struct_of
from filmstrata.sources.append_only import AppendOnlyTable
from filmstrata.sources.json_folder import is_hidden, stream_json_folder
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.listing import list_folder
from filmstrata.sources.tables import file_stream
from filmstrata.streaming.job import StreamJob
from filmstrata.workspace import materialize, materialize_with_count, temporary_steps


class RequestLanding(StreamJob):
    """Lands each film on its first request and tracks all requests in ``ledger``.

    The first request sets an id's status; later ones only update its count and earliest timestamp.
    """

    LEDGER = struct_of(
        movie_id=LONG, status=TEXT, n_requests=LONG, first_requested_at=TIMESTAMP
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        details: DataFrame,
        credits: DataFrame,
        zone: LandingZone,
    ) -> None:
        super().__init__(spark, output_dir)
        self.details = details
        self.credits = credits
        self.zone = zone
        self.ledger = KeyedTable(
            spark, f"{output_dir}/ledger", ["movie_id"], self.LEDGER
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        request_stats = stream.groupBy("movie_id").agg(
            count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
        return request_stats.writeStream.outputMode("update").foreachBatch(self.store)

    def store(self, request_stats: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay reuses the run id, so its films stay ``saved``."""
        statuses = self.ledger.read(before=batch_id).select("movie_id", "status")
        run_id = f"{self.output_dir}#{batch_id}"
        with temporary_steps():
            batch = materialize(request_stats.join(statuses, "movie_id", "left"))
            new_requests = batch.filter(col("status").isNull()).drop("status")
            repeat_requests = batch.filter(col("status").isNotNull())
            processed = land_missing(
                new_requests, self.details, self.credits, self.zone, run_id
            )
            self.ledger.merge(processed.unionByName(repeat_requests), version=batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()


class FileLoading(StreamJob):
    """Appends each new file to the Bronze table or its quarantine exactly once."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.bronze = BronzeStore(spark, f"{output_dir}/bronze")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = parse_files(stream).writeStream.format("parquet").partitionBy("outcome")
        return sink.option("path", self.bronze.path)

    def result(self) -> DataFrame:
        """Return counts of ingested files by UTC landing date."""
        is_loaded = col("outcome") == LOADED
        return (
            self.bronze.files()
            .groupBy(date_of_instant(col("modified_at")).alias("landing_date"))
            .agg(
                count_if(is_loaded).alias("n_loaded"),
                count_if(~is_loaded).alias("n_quarantined"),
                count_if(is_loaded & col("credits").isNull()).alias(
                    "n_without_credits"
                ),
            )
        )


class EmptyFileMonitor(StreamJob):
    """Records zero-byte files in ``folder``, which trigger a micro-batch but produce no rows."""

    def __init__(self, spark: SparkSession, output_dir: str, folder: str) -> None:
        super().__init__(spark, output_dir)
        self.folder = folder
        self.noted = AppendOnlyTable(spark, f"{output_dir}/files", LANDED_FILE)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append the empty files that are not yet recorded. The batch itself is never read."""
        empty = list_folder(self.spark, self.folder).filter(
            (col("n_bytes") == 0) & ~is_hidden()
        )
        with temporary_steps():
            new_files, n_new = materialize_with_count(
                empty.join(self.result(), "file_name", "left_anti")
            )
            if n_new:
                self.noted.append(new_files.withColumn("body", lit("")))

    def result(self) -> DataFrame:
        return self.noted.read()


class FolderLoading:
    """Runs :class:`FileLoading` on a file system folder, also quarantining its empty files."""

    def __init__(
        self, spark: SparkSession, output_dir: str, folder: str, multiline: bool = True
    ) -> None:
        self.loading = FileLoading(spark, output_dir)
        self._watch = EmptyFileMonitor(spark, f"{output_dir}/empty_files", folder)
        self._filled = stream_json_folder(spark, folder, multiline=multiline)
        self._all = self._filled.union(self._watch.noted.follow(file_stream(spark)))

    def start(self, **trigger: bool | str) -> list[StreamingQuery]:
        """Start the empty-file monitor and the load job in the background."""
        jobs = [(self._watch, self._filled), (self.loading, self._all)]
        return [job.start(stream, **trigger) for job, stream in jobs]

    def catch_up(self) -> DataFrame:
        """Load all available files, then stop and return the daily counts."""
        self._watch.catch_up(self._filled)
        return self.loading.catch_up(self._all)
