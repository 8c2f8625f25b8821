"""Tests for bronze landing, loading and compaction. Malformed files and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from filmstrata.bronze import audit, compaction, landing
from filmstrata.bronze.documents import BronzeStore
from filmstrata.bronze.responses import assemble_bundles, count_films_by_attempts
from filmstrata.operators.skew import HOT_KEY_ROWS
from filmstrata.sources.json_folder import read_json_folder
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.versions import VersionedFolder
from tests.builders import (
    START,
    make_bundle,
    details,
    landed,
    request,
    make_response,
    table,
)
from tests.support import assert_same_rows, rows, settings, stopping

START_EPOCH_SECONDS = int(START.timestamp())
MULTILINE_JSON = json.dumps(
    {"id": 2, "title": "Zwei\nZeilen é", "odd": [1.10]}, indent=2, ensure_ascii=False
)


@pytest.fixture
def inputs(spark):
    """Build requests, details and credits for a landed, a new, a partially landed and a missing film."""
    return (
        table(spark, "movie_requests", map(request, [1, 2, 2, 3, 0])),
        table(
            spark,
            "detail_responses",
            [
                make_response(10, 1, {"id": 1}),
                make_response(20, 2, MULTILINE_JSON, 1.9),
                make_response(30, 3, {"id": 3}),
                make_response(40, 0, {"problem": 404}, status=404),
                make_response(50, 5, {"id": 5}),
            ],
        ),
        table(
            spark,
            "credit_responses",
            [make_response(20, 2, {"cast": []}), make_response(30, 3, "{")],
        ),
    )


@pytest.fixture
def zone(spark, tmp_path):
    names = [
        "movie_id=1.json",
        ".tmp_movie_id=3.json",
        "movie_id=3 (1).json",
        "movie_id=03.json",
    ]
    existing_files = table(spark, "landed_files", [landed(name, "") for name in names])
    return LandingZone(spark, str(tmp_path / "landing"), existing_files)


def documents(tmp_path) -> dict[str, bytes]:
    return {
        str(p): p.read_bytes() for p in tmp_path.glob("landing/v*/documents/part-*")
    }


def test_uses_earliest_valid_fetch_and_ignores_credits_from_other_fetches(spark):
    responses = [
        make_response(1, 7, "{}", 0),
        make_response(5, 7, {"n": 5}, 9),
        make_response(4, 7, {"n": 4}, 9),
    ]
    credits = [make_response(5, 7, {"cast": []}), make_response(6, 8, {"cast": []})]
    bundles = assemble_bundles(
        table(spark, "detail_responses", responses * 2),
        table(spark, "credit_responses", credits),
    )
    assert rows(bundles) == [(7, 4, START_EPOCH_SECONDS + 9, '{"n": 4}', None)]


def test_counts_attempts_up_to_first_success(spark):
    retried = [
        make_response(3, 1, None, 0, status=None),
        make_response(2, 1, {"id": 1}, 5),
    ]
    polled = [make_response(n, 2, {"id": 2}, n) for n in (10, 11, 12)]
    failed = [make_response(20, 3, "{}"), make_response(21, 3, "", status=500)]
    responses = table(spark, "detail_responses", (retried + polled + failed) * 2)
    assert_same_rows(
        rows(count_films_by_attempts(responses)),
        [(True, 2, 1), (True, 1, 1), (False, 2, 1)],
    )


def test_landing_stores_raw_responses(inputs, zone, tmp_path):
    ledger = landing.run_landing(*inputs, zone, str(tmp_path))

    assert dict(rows(ledger)) == {
        1: "skipped_exists",
        2: "saved",
        3: "saved",
        0: "not_found",
    }
    stored = [
        json.loads(line)
        for text in documents(tmp_path).values()
        for line in text.splitlines()
    ]
    assert sorted(stored, key=lambda d: d["movie_id"]) == [
        {
            "movie_id": 2,
            "movie": json.loads(MULTILINE_JSON),
            "credits": {"cast": []},
            "fetched_at": START_EPOCH_SECONDS + 1,
        },
        {
            "movie_id": 3,
            "movie": {"id": 3},
            "credits": None,
            "fetched_at": START_EPOCH_SECONDS,
        },
    ]
    (counts_file,) = tmp_path.glob("status_counts/*.csv")
    assert set(counts_file.read_text().split()) == {
        "status,n_ids",
        "saved,2",
        "skipped_exists,1",
        "not_found,1",
    }


def test_landing_is_idempotent(inputs, zone, tmp_path):
    landing.run_landing(*inputs, zone, str(tmp_path))
    files_before = documents(tmp_path)
    ledger = landing.run_landing(*inputs, zone, str(tmp_path))
    assert dict(rows(landing.status_counts(ledger))) == {
        "skipped_exists": 3,
        "not_found": 1,
    }
    assert documents(tmp_path) == files_before


def test_failed_run_commits_nothing_and_retry_lands_exactly_once(
    inputs, zone, tmp_path
):
    with stopping(VersionedFolder, "publish"):
        landing.run_landing(*inputs, zone, str(tmp_path))
    assert rows(landing.build_inventory(zone)) == [(1, "existing", None, 1)]

    landing.run_landing(*inputs, zone, str(tmp_path))
    expected = [
        (1, "existing", None, 1),
        (2, "saved", START_EPOCH_SECONDS + 1, 1),
        (3, "saved", START_EPOCH_SECONDS, 1),
    ]
    assert_same_rows(rows(landing.build_inventory(zone)), expected)


def test_unwritable_response_does_not_block_other_films(inputs, zone, tmp_path):
    requests, responses, credits = inputs
    invalid_utf8 = lit(b'{"title": "\xff"}').cast("string")
    responses = responses.withColumn(
        "body", when(col("movie_id") == 3, invalid_utf8).otherwise(col("body"))
    )
    statuses = dict(
        rows(landing.run_landing(requests, responses, credits, zone, str(tmp_path)))
    )
    assert (statuses[2], statuses[3]) == ("saved", "error")


@pytest.mark.parametrize("multiline", [True, False])
def test_loads_json_folder_and_quarantines_invalid_files(spark, tmp_path, multiline):
    folder = tmp_path / "files"
    folder.mkdir()
    document = {
        "fetched_at": "9",
        "movie": details(4, runtime="120", budget="n/a"),
        "credits": {},
    }
    (folder / "movie_id=40.json").write_text(
        json.dumps(document, indent=2 if multiline else None)
    )
    (folder / "cut.json").write_text('{"movie": {"id": 5')
    (folder / "movie_id=6.json").write_text('{"movie": null}')

    store = BronzeStore(spark, str(tmp_path / "bronze"))
    counts = store.load(
        read_json_folder(spark, str(folder), multiline=multiline), str(folder)
    )

    assert counts == {"loaded": 1, "quarantined": 2}
    loaded_df = store.bundles().select(
        "movie_id", "fetched_at", "movie.id", "movie.runtime", "movie.budget"
    )
    assert rows(loaded_df) == [(40, 9, 4, 120.0, None)]
    quarantined = dict(rows(store.quarantine().select("file_name", "body")))
    assert quarantined == {
        "cut.json": '{"movie": {"id": 5',
        "movie_id=6.json": '{"movie": null}',
    }


def test_loading_empty_folder_raises_and_preserves_table(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    store.load(
        table(spark, "landed_files", [landed("a.json", {"movie": {}})]), "first load"
    )
    empty_folder = tmp_path / "nothing-here"
    empty_folder.mkdir()
    with pytest.raises(ValueError, match="nothing-here"):
        store.load(read_json_folder(spark, str(empty_folder)), str(empty_folder))
    assert store.bundles().count() == 1


def test_schema_report_uses_raw_json_types_and_last_duplicate_key(spark):
    long_text = json.dumps('x\\"' * 50_000)
    bodies = [
        '{"movie": {"a": 1, "a": "1", "b": {"deep": 1, "deep": 2}, "": true, "\\u00e9": null}}',
        '{"movie": {"a": 1e999, "b": "{}", "c": ' + long_text + "}}",
        '{"movie": {}}',
        '{"movie": "{\\"a\\": 1}"}',
    ]
    files = table(
        spark, "landed_files", [landed(f"{n}.json", b) for n, b in enumerate(bodies)]
    )
    assert_same_rows(
        rows(audit.schema_report(files)),
        [
            ("a", "string", 1, 1),
            ("a", "number", 1, 1),
            ("b", "object", 1, 1),
            ("b", "string", 1, 1),
            ("c", "string", 1, 2),
            ("", "boolean", 1, 2),
            ("é", "null", 1, 2),
        ],
    )


def test_compaction_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    february = [make_bundle(1, START_EPOCH_SECONDS - 1)] * 2
    march = [
        make_bundle(1, START_EPOCH_SECONDS),
        make_bundle(2, START_EPOCH_SECONDS, movie=None),
    ]
    compaction.compact_bundles(table(spark, "bundles", february + march), str(tmp_path))
    february_files = set(tmp_path.glob("fetch_month=2024-02-01/*"))

    rerun_bundles = table(spark, "bundles", march * 3)
    compacted_df = compaction.compact_bundles(rerun_bundles, str(tmp_path))

    assert set(tmp_path.glob("fetch_month=2024-02-01/*")) == february_files
    assert_same_rows(
        rows(compacted_df.drop("fetch_month")),
        rows(table(spark, "bundles", february[:1] + march)),
    )
    assert rows(compaction.compaction_report(rerun_bundles, compacted_df)) == [
        (date(2024, 3, 1), 2, 2, 2, 4)
    ]


def test_compaction_splits_large_partition_and_deduplicates_hot_key(spark, tmp_path):
    march = table(
        spark,
        "bundles",
        [make_bundle(n, START_EPOCH_SECONDS + n) for n in range(300)] * 2,
    )
    hot_key_bundles = table(
        spark, "bundles", [make_bundle(7, START_EPOCH_SECONDS)] * HOT_KEY_ROWS
    )
    february = table(
        spark, "bundles", [make_bundle(n, START_EPOCH_SECONDS - 1) for n in range(50)]
    )
    bundles = march.union(hot_key_bundles).union(february)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        compacted_df = compaction.compact_bundles(
            bundles, str(tmp_path), rows_per_file=1_000
        )

    assert len(list(tmp_path.glob("fetch_month=2024-02-01/*.parquet"))) == 1
    assert len(list(tmp_path.glob("fetch_month=2024-03-01/*.parquet"))) > 1
    assert_same_rows(rows(compacted_df.drop("fetch_month")), rows(bundles.distinct()))
