"""Streaming jobs produce the same tables regardless of batch boundaries, failures and restarts."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from filmstrata.bronze.landing import build_inventory
from filmstrata.jobs import discover_jobs
from filmstrata.sources.json_folder import stream_json_folder
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sql_text import load_sql
from filmstrata.streaming import queries
from filmstrata.streaming.catalogue import PopularityBoard
from filmstrata.streaming.landing import FileLoading
from tests.builders import add_file, make_bundle, request, make_response, write_tables
from tests.support import assert_matches_sql, assert_same_rows, rows, stopping
from tests.unruly_tables import write_dirty_tables

STREAMED_TABLES = {
    "stream_bronze_landing": ["movie_requests"],
    "stream_bronze_files": ["landed_files"],
    "stream_bundle_join": ["detail_responses", "credit_responses"],
    "stream_fetch_failures": ["detail_responses"],
    "stream_silver_upsert": ["bundles"],
    "stream_popularity_board": ["bundles"],
    "stream_franchise_totals": ["bundles"],
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def piecewise_runs(spark, tmp_path_factory):
    """Run each job one input file at a time, restarting after each and replaying the second."""
    source_dir = Path(write_dirty_tables(tmp_path_factory.mktemp("source"), seed=1))

    def run_job(name: str, folder: Path) -> None:
        data_dir = folder / "data"
        output_dir = folder / "output"
        streamed = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
        shutil.copytree(
            source_dir,
            data_dir,
            ignore=lambda path, files: files if Path(path).name in streamed else [],
        )
        for part in range(3):
            for table in streamed:
                shutil.copy(source_dir / table / f"{part}.parquet", data_dir / table)
            if part == 2:
                delete_last_commit(output_dir)
            result_df = discover_jobs()[name](spark, str(data_dir), str(output_dir))
            assert_matches_sql(result_df, load_sql(name), str(data_dir))

    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
    with ThreadPoolExecutor(max_workers=len(folders)) as pool:
        return {
            name: pool.submit(run_job, name, folder) for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_sql_across_batches_restarts_and_replays(piecewise_runs, name):
    piecewise_runs[name].result()


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input rows, runs a job incrementally and returns its result."""
    data_dir = write_tables(tmp_path / "data")

    def append_and_run(job, **rows_by_table):
        for name, new_rows in rows_by_table.items():
            add_file(Path(data_dir), name, new_rows)
        return job(spark, data_dir, str(tmp_path / "output"))

    return append_and_run


def test_canceled_film_is_removed_from_leaderboard_and_not_restored_by_late_bundle(
    feed,
):
    def update_leaderboard(bundles: list[dict]) -> list[int]:
        return [
            row.id
            for row in feed(queries.stream_popularity_board, bundles=bundles).collect()
        ]

    assert update_leaderboard(
        [make_bundle(n, 10, popularity=float(n)) for n in range(1, 8)]
    ) == [7, 6, 5, 4, 3]
    updates = [
        make_bundle(7, 20, status="Canceled"),
        make_bundle(6, 20, popularity=0.5),
    ]
    assert update_leaderboard(updates) == [5, 4, 3, 2, 1]
    assert update_leaderboard([make_bundle(7, 15, popularity=99.0)]) == [5, 4, 3, 2, 1]


def test_reassigned_film_is_removed_from_old_collection_after_crash_recovery(feed):
    def make_collection_bundle(film_id: int, fetched_at: int, collection: str) -> dict:
        return make_bundle(
            film_id, fetched_at, belongs_to_collection={"name": collection}
        )

    job = queries.stream_franchise_totals
    initial_df = feed(
        job,
        bundles=[
            make_collection_bundle(1, 1, "A"),
            make_collection_bundle(2, 1, "A"),
            make_collection_bundle(3, 1, "B"),
        ],
    )
    assert rows(initial_df) == [("A", 2, 40.0, 100.0, 7.0)]
    with stopping(KeyedTable, "merge", after_calls=1):
        feed(job, bundles=[make_collection_bundle(2, 2, "B")])
    assert rows(feed(job)) == [("B", 2, 40.0, 100.0, 7.0)]


def test_crash_before_ledger_update_lands_document_once_with_saved_status(
    spark, feed, tmp_path
):
    job = queries.stream_bronze_landing
    with stopping(KeyedTable, "merge"):
        feed(
            job,
            movie_requests=map(request, [1, 2]),
            detail_responses=[make_response(1, 1, {"id": 1})],
        )
    feed(job)
    ledger_df = feed(
        job,
        movie_requests=map(request, [1, 2]),
        detail_responses=[make_response(2, 2, {"id": 2})],
    )

    statuses_df = ledger_df.select("movie_id", "status", "n_requests")
    assert_same_rows(rows(statuses_df), [(1, "saved", 2), (2, "not_found", 2)])
    inventory_df = build_inventory(
        LandingZone(spark, str(tmp_path / "output" / "landing"))
    )
    assert rows(inventory_df.select("movie_id", "n_documents")) == [(1, 1)]


def test_ingests_new_files_from_directory_incrementally(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    job = FileLoading(spark, str(tmp_path / "output"))
    # The second file is intentionally truncated.
    bodies = {"movie_id=1.json": '{"movie":\n {"id": "1"}}', "movie_id=2.json": "{"}
    for name, body in bodies.items():
        (folder / name).write_text(body)
        job.catch_up(stream_json_folder(spark, str(folder)))
    assert rows(job.bronze.bundles().select("file_name", "movie.id")) == [
        ("movie_id=1.json", 1)
    ]
    assert rows(job.bronze.quarantine().select("file_name", "body")) == [
        ("movie_id=2.json", "{")
    ]


def test_full_scan_runs_only_when_too_few_candidates_remain(feed, monkeypatch):
    monkeypatch.setattr(PopularityBoard, "N_CONTENDERS", 6)
    original_read, scans = KeyedTable.read, []

    def spy_read(table: KeyedTable, before: int | None = None):
        scans.extend([table.keys] * (table.keys == ["id"]))
        return original_read(table, before)

    def update_leaderboard(*bundles: dict) -> tuple[list[int], int]:
        top_films = feed(queries.stream_popularity_board, bundles=bundles).collect()
        return [row.id for row in top_films], len(scans)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    assert update_leaderboard(
        *[make_bundle(n, 1, popularity=float(n)) for n in range(10)]
    ) == ([9, 8, 7, 6, 5], 1)
    assert update_leaderboard(make_bundle(9, 2, popularity=2.5)) == ([8, 7, 6, 5, 4], 1)
    nulled = make_bundle(8, 2, popularity=None)
    increased = make_bundle(0, 2, popularity=2.9)
    assert update_leaderboard(nulled, increased) == ([7, 6, 5, 4, 3], 2)


def test_bundle_is_written_once_regardless_of_response_order(spark, feed, tmp_path):
    def join_responses(detail_ids: list[int], credit_ids: list[int]) -> list[tuple]:
        result_df = feed(
            queries.stream_bundle_join,
            detail_responses=[make_response(n, n, {"id": n}) for n in detail_ids],
            credit_responses=[
                make_response(n, n, {}, seconds=15 * n) for n in credit_ids
            ],
        )
        return sorted(rows(result_df.select("fetch_id", "has_credits")))

    assert join_responses([1, 3, 4], [2]) == [(1, False), (3, False), (4, False)]
    with stopping(KeyedTable, "merge"):
        join_responses([1, 2], [1, 3])
    assert join_responses([2], [1, 2]) == [(1, True), (2, True), (3, False), (4, False)]
    written_df = spark.read.parquet(f"{tmp_path}/output/bundles/v*/rows").select(
        "fetch_id"
    )
    assert sorted(rows(written_df)) == [(1,), (2,), (3,)]
