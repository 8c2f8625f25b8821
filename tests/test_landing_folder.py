"""Test that every landing file is accounted for. Files are synthetic, some deliberately corrupt."""

from __future__ import annotations

import json

import pytest

from filmstrata import cli
from filmstrata.bronze.documents import BronzeStore
from filmstrata.bronze.reconcile import reconcile_folder
from filmstrata.plans.medallion import DOCUMENT_RULES
from filmstrata.silver.catalogue import build_catalogue
from filmstrata.sources.json_folder import read_json_folder
from filmstrata.streaming.landing import FolderLoading
from tests.builders import details, request, table
from tests.support import assert_same_rows, rows

FILES = {
    "movie_id=1.json": '{"movie":{}}',
    "movie_id=1 (12).json": "é",
    "movie_id=2.json": "",
    "movie_id=3.json": '{"movie":',
    ".tmp_movie_id=4.json": "{",
    "_synced_1": "",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a b").mkdir()
    for name, body in FILES.items():
        (tmp_path / "a b" / name).write_text(body, encoding="utf-8")
    return tmp_path / "a b"


@pytest.mark.parametrize("multiline", [True, False])
def test_empty_file_is_quarantined(spark, folder, tmp_path, multiline):
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    files = read_json_folder(spark, str(folder), multiline=multiline)
    assert store.load(files, str(folder)) == {"loaded": 1, "quarantined": 3}
    assert ("movie_id=2.json", "") in rows(
        store.quarantine().select("file_name", "body")
    )


def test_stream_quarantines_each_empty_file_once(spark, folder, tmp_path):
    def ingest_and_list_quarantined() -> list[str]:
        job = FolderLoading(spark, f"{tmp_path}/out", str(folder))
        job.catch_up()
        return sorted(
            row.file_name for row in job.loading.bronze.quarantine().collect()
        )

    assert ingest_and_list_quarantined() == [
        "movie_id=1 (12).json",
        "movie_id=2.json",
        "movie_id=3.json",
    ]
    (folder / "movie_id=5.json").touch()
    assert ingest_and_list_quarantined()[1:] == [
        "movie_id=2.json",
        "movie_id=3.json",
        "movie_id=5.json",
    ]


def test_folder_audit_counts_empty_and_hidden_files(spark, folder, tmp_path):
    cli.main(["audit", "--files", str(folder), "--csv", f"{tmp_path}/audit"])
    assert sorted(
        rows(spark.read.csv(f"{tmp_path}/audit", header=True, inferSchema=True))
    ) == [
        ("empty", 1, 1, 0),
        ("hidden", 2, 1, 1),
        ("malformed", 2, 2, 11),
        ("no_credits", 1, 1, 12),
    ]


def test_reconciliation_covers_every_file_and_requested_id(spark, folder, tmp_path):
    for invalid_name in (
        "movie_id=01.json",
        f"movie_id={2**63}.json",
        "a:b*[é].gz",
        "movie_id=1.json\n",
    ):
        (folder / invalid_name).write_text("x")
    files_before = sorted(folder.iterdir())
    requests = table(spark, "movie_requests", map(request, [1, 1, 2, 4, 9]))
    assert_same_rows(
        rows(reconcile_folder(requests, str(folder), f"{tmp_path}/out")),
        [
            (1, True, "landed", 2, 14),
            (2, True, "empty", 1, 0),
            (3, False, "broken", 1, 9),
            (4, True, "leftover", 1, 1),
            (9, True, "missing", 0, 0),
            (None, False, "stray", 5, 4),
        ],
    )
    unlanded = rows(spark.read.parquet(f"{tmp_path}/out/unlanded_ids"))
    assert sorted(unlanded) == [(2, "empty"), (4, "leftover"), (9, "missing")]
    assert sorted(folder.iterdir()) == files_before


def test_bundle_tie_break_is_independent_of_line_order(spark, tmp_path):
    lines = [
        json.dumps({"movie": details(1, title=title), "fetched_at": 5})
        for title in "AB"
    ]

    def load_titles(folder: str, json_lines: list[str]) -> list[tuple]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "all.jsonl").write_text("\n".join(json_lines))
        store = BronzeStore(spark, f"{tmp_path}/bronze")
        store.load(
            read_json_folder(spark, f"{tmp_path}/{folder}", multiline=False), folder
        )
        return rows(build_catalogue(store.bundles(), ["title"], DOCUMENT_RULES))

    assert load_titles("forwards", lines) == load_titles("backwards", lines[::-1])
