"""Test data builders with sensible defaults. All films, people and responses are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from filmstrata.schemas import (
    BUNDLE,
    LANDED_FILE,
    LONG,
    REQUEST,
    RESPONSE,
    SILVER,
    TEXT,
    struct_of,
)

START = datetime(2024, 3, 1, tzinfo=timezone.utc)

TABLES = {
    "movie_requests": REQUEST,
    "detail_responses": RESPONSE,
    "credit_responses": RESPONSE,
    "landed_files": LANDED_FILE,
    "bundles": BUNDLE,
    "movies": SILVER,
    "saved_searches": struct_of(
        search_id=LONG,
        genres=ArrayType(TEXT),
        actor=TEXT,
        director_text=TEXT,
        min_votes=LONG,
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def details(film_id: int | None, **fields) -> dict:
    """Build a details payload for a released film with enough fields to enter the catalogue."""
    return {
        "id": film_id,
        "title": f"Film {film_id}",
        "release_date": "2010-05-01",
        "original_language": "xx",
        "genres": [{"id": 1, "name": "Drama"}],
        "budget": 20e6,
        "revenue": 50e6,
        "runtime": 100.0,
        "vote_count": 40,
        "vote_average": 7.0,
        "popularity": 3.0,
        "status": "Released",
    } | fields


def make_bundle(
    movie_id: int, fetched_at: int = 1, credits: dict | None = None, **fields
) -> dict:
    movie = fields.pop("movie") if "movie" in fields else details(movie_id, **fields)
    return {
        "movie_id": movie_id,
        "fetched_at": fetched_at,
        "movie": movie,
        "credits": credits,
    }


def film(film_id: int, **fields) -> dict:
    """Build a catalogue row; unspecified columns other than the title are null."""
    return {"id": film_id, "title": f"Film {film_id}"} | fields


def make_dated_film(film_id: int, year: int, **fields) -> dict:
    return film(film_id, release_date=date(year, 6, 1), **fields)


def request(movie_id: int, seconds: float = 0) -> dict:
    return {"movie_id": movie_id, "requested_at": at(seconds)}


def make_response(
    fetch_id: int, movie_id: int, body, seconds: float = 0, status=200, failure=None
):
    return {
        "fetch_id": fetch_id,
        "movie_id": movie_id,
        "received_at": at(seconds),
        "http_status": status,
        "failure": failure,
        "body": _serialize_body(body),
    }


def landed(file_name: str, body, seconds: float = 0) -> dict:
    return {
        "file_name": file_name,
        "modified_at": at(seconds),
        "body": _serialize_body(body),
    }


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(rows, TABLES[name]), TABLES[name])


def add_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to the named table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLES[name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path; unspecified tables are empty."""
    for name in TABLES:
        add_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _serialize_body(body) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body
