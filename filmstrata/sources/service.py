"""An HTTP client for the remote film service, called from Spark tasks."""

from __future__ import annotations

import json
import logging
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from filmstrata.schemas import RESPONSE, TEXT, extend

# Pickle this module by value so that Python workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

CALL = extend(RESPONSE, endpoint=TEXT)
# Endpoint path templates, relative to the base URL.
ENDPOINT_PATHS = {"details": "movie/{}", "credits": "movie/{}/credits"}
UNAUTHORIZED = 401
# HTTP statuses that signal rate limiting or overload.
_RETRYABLE_STATUSES = (429, 503)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, even for HTTP error statuses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FilmService:
    """A throttled film API client. Each task sleeps for ``pause_seconds`` after every film.

    HTTP 429 and 503 are retried up to ``n_retries`` times with exponential backoff starting at
    ``backoff_seconds``. ``parameters``, such as a language, are added to every query string.
    """

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.25
    get: Callable[[str, float], tuple[int, str]] = http_get
    parameters: Mapping[str, str] = field(default_factory=dict)
    n_retries: int = 4
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError(
                f"the base URL must be an HTTP or HTTPS address, not {self.base_url}"
            )

    def fetch_all(self, fetches: DataFrame) -> DataFrame:
        """Fetch the film for each ``fetch_id, movie_id`` row and return one ``CALL`` row per call.

        Calls are sequential within a partition, and every Spark action repeats them. A partition
        stops as soon as the API key is rejected.
        """
        schema = to_arrow_schema(CALL)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    calls = [row | call for call in self.fetch(row["movie_id"])]
                    yield pa.RecordBatch.from_pylist(calls, schema)
                    if calls[-1]["http_status"] == UNAUTHORIZED:
                        return

        return fetches.select("fetch_id", "movie_id").mapInArrow(fetch_partition, CALL)

    def fetch(self, movie_id: int) -> list[dict]:
        """Fetch a film's details and, if that succeeds, its credits."""
        calls = [self._call("details", movie_id)]
        if _has_content(calls[0]):
            calls.append(self._call("credits", movie_id))
        time.sleep(self.pause_seconds)
        return calls

    def _call(self, endpoint: str, movie_id: int) -> dict:
        endpoint_url = (
            f"{self.base_url.rstrip('/')}/{ENDPOINT_PATHS[endpoint].format(movie_id)}"
        )
        encoded_key = quote_plus(self.api_key)
        url = (
            f"{endpoint_url}?{urlencode({**self.parameters, 'api_key': self.api_key})}"
        )
        status, body, failure = self._ask(url)
        for retry in range(self.n_retries):
            if status in _RETRYABLE_STATUSES:
                time.sleep(self.backoff_seconds * 2**retry)
                status, body, failure = self._ask(url)

        if failure or status >= 400:
            # Exception messages and error pages may echo the API key, so neither is kept verbatim.
            log.warning("call to %s failed: %s", endpoint_url, failure or status)
            if body and self.api_key:
                body = body.replace(encoded_key, "***").replace(self.api_key, "***")
        return {
            "endpoint": endpoint,
            "received_at": time.time_ns() // 1_000,
            "http_status": status,
            "failure": failure,
            "body": body,
        }

    def _ask(self, url: str) -> tuple[int | None, str | None, str | None]:
        """Send one request and return ``(status, body, None)`` or ``(None, None, failure_type)``."""
        try:
            return *self.get(url, self.timeout_seconds), None
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return None, None, "timeout" if timed_out else "connection"
        except Exception as error:
            log.error("a call raised an unexpected %s", type(error).__name__)
            return None, None, "unexpected"


def _has_content(call: dict) -> bool:
    if call["failure"] or call["http_status"] >= 400:
        return False
    try:
        payload = json.loads(call["body"])
    except (ValueError, RecursionError):
        return False
    return isinstance(payload, dict) and bool(payload)
