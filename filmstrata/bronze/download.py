"""Download requested films into a response log, which feeds the landing step."""

from __future__ import annotations

import logging
import math
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filmstrata.bronze.responses import NOT_FOUND, has_usable_details
from filmstrata.operators.ordering import number_rows
from filmstrata.schemas import RESPONSE
from filmstrata.sources.append_only import AppendOnlyTable
from filmstrata.sources.service import CALL, UNAUTHORIZED, FilmService
from filmstrata.workspace import materialize, materialize_with_count, temporary_steps

log = logging.getLogger(__name__)


class ResponseLog(AppendOnlyTable):
    """Log of all API calls, including failures, stored under ``path`` in batches (``waves``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CALL, part="calls")
        self.waves = self.batches

    def calls(self) -> DataFrame:
        """Read all logged calls, including their ``endpoint``."""
        return self.read()

    def responses(self, endpoint: str) -> DataFrame:
        """Read the ``details`` or ``credits`` responses in the schema that landing expects."""
        return self.calls().filter(col("endpoint") == endpoint).select(RESPONSE.names)


def get_pending_requests(requests: DataFrame, details: DataFrame) -> DataFrame:
    """Return ids that have received neither usable details nor a 404 since their latest request."""
    latest_requests = requests.groupBy("movie_id").agg(
        F.max("requested_at").alias("requested_at")
    )
    resolved = (
        details.filter((col("http_status") == NOT_FOUND) | has_usable_details())
        .groupBy("movie_id")
        .agg(F.max("received_at").alias("answered_at"))
    )
    is_pending = col("answered_at").isNull() | (
        col("answered_at") < col("requested_at")
    )
    return (
        latest_requests.join(resolved, "movie_id", "left")
        .filter(is_pending)
        .select(latest_requests.columns)
    )


def download(
    requests: DataFrame,
    service: FilmService,
    response_log: ResponseLog,
    *,
    workers: int = 8,
    films_per_task: int = 2_000,
) -> int:
    """Fetch each pending request once, log the calls and return the number of films attempted.

    Requests run in batches of ``workers`` tasks. This caps API concurrency regardless of cluster
    size, and a lost executor refetches at most ``films_per_task`` films. Each batch is logged on
    completion, so a rerun attempts only requests that are still pending. If the service rejects the
    API key, ``PermissionError`` is raised after that batch.
    """
    pending = get_pending_requests(requests, response_log.responses("details"))
    queue, n_films = materialize_with_count(
        number_rows(pending, [col("movie_id")], "turn")
    )
    # XOR with a random per-run mask keeps ids unique within a run and varies them across runs.
    fetch_id = col("movie_id").bitwiseXOR(lit(secrets.randbits(63)))

    batch_size = workers * films_per_task
    n_batches = math.ceil(n_films / batch_size)
    for batch in range(n_batches):
        films = queue.filter(
            col("turn").between(batch * batch_size + 1, (batch + 1) * batch_size)
        )
        fetches = films.withColumn("fetch_id", fetch_id).repartition(
            workers, "movie_id"
        )
        with temporary_steps():
            calls = materialize(service.fetch_all(fetches))
            response_log.append(calls)
            if not calls.filter(col("http_status") == UNAUTHORIZED).isEmpty():
                raise PermissionError(f"{service.base_url} refuses the key")
        log.info("downloaded wave %d of %d", batch + 1, n_batches)
    return n_films
