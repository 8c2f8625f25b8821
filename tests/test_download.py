"""Tests for the film API client and downloads. All HTTP calls are stubbed and the key is fake."""

from __future__ import annotations

import io
import json
import logging
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import count, count_distinct

from filmstrata.bronze.documents import BronzeStore
from filmstrata.bronze.download import ResponseLog, download
from filmstrata.bronze.refetch import BundleHistory
from filmstrata.plans.medallion import download_and_run
from filmstrata.plans.queries import refetch_run
from filmstrata.plans.refresh import refetch_and_rebuild
from filmstrata.silver.queries import refetch_list
from filmstrata.sources import service as service_module
from filmstrata.sources.service import FilmService
from tests.builders import (
    START,
    details,
    landed,
    request,
    make_response,
    table,
    write_tables,
)
from tests.support import assert_same_rows, rows

API_KEY = "made up/key"


def make_stub_service(responses: dict, **options) -> FilmService:
    """Build a service that returns or raises the entry for each path, defaulting to a 404."""

    def get(url: str, timeout: float) -> tuple[int, str]:
        response = responses.get(url.split("/movie/")[1].split("?")[0], (404, "{}"))
        if isinstance(response, Exception):
            raise response
        return response

    defaults = {"pause_seconds": 0, "backoff_seconds": 0, "get": get}
    return FilmService("https://films.invalid/", API_KEY, **(defaults | options))


def get_call_outcomes(calls: list[dict]) -> list[tuple]:
    return [(call["endpoint"], call["http_status"], call["failure"]) for call in calls]


@pytest.mark.parametrize(
    "answer, expected",
    [
        ((200, '{"id": 1}'), [("details", 200, None), ("credits", 404, None)]),
        ((200, "{}"), [("details", 200, None)]),
        ((200, "<html>"), [("details", 200, None)]),
        ((500, '{"id": 1}'), [("details", 500, None)]),
        (TimeoutError(), [("details", None, "timeout")]),
        (URLError(TimeoutError()), [("details", None, "timeout")]),
        (ConnectionResetError(), [("details", None, "connection")]),
        (KeyError(), [("details", None, "unexpected")]),
    ],
)
def test_credits_are_requested_only_after_valid_details(answer, expected):
    assert get_call_outcomes(make_stub_service({"1": answer}).fetch(1)) == expected


def test_fetch_passes_api_key_and_timeout_and_pauses_after_each_film(monkeypatch):
    events = []
    monkeypatch.setattr(service_module.time, "sleep", events.append)

    def get(url: str, timeout: float) -> tuple[int, str]:
        events.append((url, timeout))
        return 200, '{"id": 5}'

    FilmService("https://films.invalid/v1/", API_KEY, get=get).fetch(5)
    assert events == [
        ("https://films.invalid/v1/movie/5?api_key=made+up%2Fkey", 30),
        ("https://films.invalid/v1/movie/5/credits?api_key=made+up%2Fkey", 30),
        0.25,
    ]


def test_api_key_is_redacted_from_logs_and_stored_failures(caplog):
    service = make_stub_service(
        {"1": (401, f"bad {API_KEY} or made+up%2Fkey"), "2": OSError(API_KEY)}
    )
    with caplog.at_level(logging.DEBUG, logger="filmstrata"):
        calls = service.fetch(1) + service.fetch(2)
    assert (
        "movie/1 failed: 401" in caplog.text
        and "movie/2 failed: connection" in caplog.text
    )
    assert "made" not in caplog.text + repr(calls) + repr(service)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO("später".encode()))

    monkeypatch.setattr(service_module, "urlopen", raise_http_error)
    assert service_module.http_get("https://films.invalid", 1) == (429, "später")


def test_download_runs_in_batches_and_retries_only_pending_films(spark, tmp_path):
    log = ResponseLog(spark, str(tmp_path))
    requests = table(spark, "movie_requests", map(request, [1, 1, 2, 3, 4, 5]))
    responses = {
        "1": (200, '{"id": 1}'),
        "1/credits": (200, "{}"),
        "2": TimeoutError(),
        "3": (429, ""),
    }

    assert (
        download(
            requests, make_stub_service(responses), log, workers=2, films_per_task=1
        )
        == 5
    )
    assert len(log.waves.numbers()) == 3
    logged = rows(log.responses("details").select("movie_id", "http_status"))
    assert_same_rows(logged, [(1, 200), (2, None), (3, 429), (4, 404), (5, 404)])

    assert download(requests, make_stub_service({}), log) == 2
    assert download(requests, make_stub_service({}), log) == 0
    assert log.calls().agg(count("*"), count_distinct("fetch_id")).first() == (8, 7)


def test_pipeline_skips_download_of_already_landed_films(spark, tmp_path):
    responses = {str(n): (200, json.dumps(details(n, revenue=n * 1e6))) for n in (1, 2)}
    landed_df = table(
        spark, "landed_files", [landed("movie_id=1.json", {"movie": details(1)})]
    )
    requests = table(spark, "movie_requests", map(request, [0, 1, 2]))

    rankings_df = download_and_run(
        requests, make_stub_service(responses), landed_df, str(tmp_path)
    )

    top_revenue = rankings_df.filter("kpi = 'top_revenue'").select(
        "place", "id", "metric_value"
    )
    assert_same_rows(rows(top_revenue), [(1, 1, 50.0), (2, 2, 2.0)])
    calls_df = ResponseLog(spark, str(tmp_path / "responses")).calls()
    assert {row.movie_id for row in calls_df.collect()} == {0, 2}


def test_transient_errors_are_retried_with_exponential_backoff(monkeypatch):
    delays, statuses = [], iter([429, 503, 429, 404])
    monkeypatch.setattr(service_module.time, "sleep", delays.append)

    def get(url: str, timeout: float) -> tuple[int, str]:
        assert url == "https://films.invalid/movie/5?language=de+DE&api_key=k"
        return next(statuses), "{}"

    service = FilmService(
        "https://films.invalid", "k", get=get, parameters={"language": "de DE"}
    )
    assert get_call_outcomes(service.fetch(5)) == [("details", 404, None)]
    assert delays == [1, 2, 4, 0.25]


def test_download_fails_fast_on_rejected_api_key(spark, tmp_path):
    log = ResponseLog(spark, str(tmp_path))
    requests = table(spark, "movie_requests", map(request, range(100)))
    service = make_stub_service({str(n): (401, "") for n in range(100)})
    with pytest.raises(PermissionError, match="refuses the key"):
        download(requests, service, log, workers=2, films_per_task=9)
    assert rows(log.calls().select("http_status")) == [(401,), (401,)]


def test_refetch_backfills_cast_after_failed_credits_request(spark, tmp_path):
    out = str(tmp_path)
    requests = table(spark, "movie_requests", [request(1)])
    responses = {"1": (200, json.dumps(details(1))), "1/credits": (429, "")}

    def read_state() -> tuple[list[tuple], dict]:
        films = spark.read.parquet(f"{out}/silver/movies.parquet").select(
            "id", "cast_names"
        )
        return rows(films), {f: f.read_bytes() for f in tmp_path.glob("landing/*/*/*")}

    download_and_run(requests, make_stub_service(responses), None, out)
    films, documents = read_state()
    assert films == [(1, None)] and documents

    bronze = BronzeStore(spark, f"{out}/bronze")
    bronze.bundles().write.parquet(f"{out}/bundles.parquet")
    assert rows(refetch_list(spark, out, out).select("reason")) == [("no_credits",)]
    healthy_service = make_stub_service(
        responses | {"1/credits": (200, '{"cast": [{"name": "Ann"}]}')}
    )
    refetch_and_rebuild(
        bronze, healthy_service, out, spark.read.parquet(f"{out}/refetch_requests")
    )
    assert read_state() == ([(1, "Ann")], documents)

    download_and_run(requests, healthy_service, None, out)
    assert read_state() == ([(1, "Ann")], documents)


def test_refetch_updates_only_due_films_and_is_idempotent(spark, tmp_path):
    now = int(START.timestamp())
    folder = write_tables(
        tmp_path / "data",
        landed_files=[
            landed("movie_id=1.json", {"movie": details(1), "fetched_at": now}),
            landed(
                "movie_id=2.json",
                {"movie": details(2), "credits": {}, "fetched_at": now},
            ),
            landed("movie_id=3.json", {"movie": details(3), "credits": {}}),
        ],
        detail_responses=[
            make_response(10, 1, details(1, title="Same second"), 0.9),
            make_response(11, 1, details(1, title="Next second"), 1),
            make_response(12, 1, details(1, title="Later"), 2),
            make_response(20, 2, details(2, title="Not due"), 5),
        ],
    )
    for _ in range(2):
        result = refetch_run(spark, folder, f"{tmp_path}/out")
        assert sorted(row[:5] for row in rows(result)) == [
            (1, "no_credits", True, now + 1, "Next second"),
            (3, "stale", False, 0, "Film 3"),
        ]
        assert BundleHistory(spark, f"{tmp_path}/out").read().count() == 4
