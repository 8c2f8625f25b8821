"""Test the silver catalogue's cleaning rules, merges and history on handwritten bundles."""

from __future__ import annotations

from datetime import date

import pytest

from filmstrata.bronze.download import get_pending_requests
from filmstrata.schemas import SILVER
from filmstrata.silver import history, merge, quality
from filmstrata.silver.catalogue import (
    CatalogueRules,
    build_catalogue,
    publish_catalogue,
)
from filmstrata.sources.keyed_table import KeyedTable
from tests.builders import START, make_bundle, film, make_response, table
from tests.support import assert_same_rows, data_dir, rows

SECONDS_PER_DAY = 86_400


def catalogue(spark, bundles, *columns, rules=CatalogueRules()):
    return rows(build_catalogue(table(spark, "bundles", bundles), columns, rules))


def test_full_bundle_produces_one_cleaned_row(any_mode):
    credits = {
        "cast": [{"name": f"P{n}", "order": -n} for n in range(31)],
        "crew": [{"name": "Dee", "job": "Director"}, None],
    }
    bundle = make_bundle(
        1,
        credits=credits,
        title=" Padded ",
        tagline=" TBD",
        overview="Plot",
        poster_path="",
        belongs_to_collection={"name": " "},
        genres=[{"name": "A|B"}, None, {"name": None}, {"name": "C"}],
        spoken_languages=[{"name": "Suomi", "english_name": "Finnish"}],
        production_countries=[],
        budget=5.0,
        revenue=0.0,
        vote_count=0,
    )
    (row,) = build_catalogue(table(any_mode, "bundles", [bundle])).collect()
    assert list(row.asDict()) == SILVER.names
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "id": 1,
        "title": " Padded ",
        "release_date": date(2010, 5, 1),
        "genres": "A|B|C",
        "original_language": "xx",
        "budget_musd": 5e-6,
        "vote_count": 0,
        "popularity": 3.0,
        "runtime": 100.0,
        "overview": "Plot",
        "spoken_languages": "Finnish",
        "poster_path": "",
        "cast_names": "|".join(f"P{n}" for n in range(30)),
        "cast_size": 31,
        "director": "Dee",
        "crew_size": 2,
    }


def test_latest_titled_bundle_takes_precedence_even_if_it_excludes_the_film(spark):
    bundles = [
        *[
            make_bundle(1, 1, title="old"),
            make_bundle(1, 2, title="new"),
            make_bundle(1, 3, title=" "),
        ]
        * 2,
        make_bundle(2, 5, title="own id"),
        make_bundle(99, 5, id=2, title="higher requested id"),
        make_bundle(3, 1),
        make_bundle(3, 2, status="Canceled"),
        make_bundle(4, id=None),
    ]
    assert_same_rows(
        catalogue(spark, bundles, "id", "title"),
        [(1, "new"), (2, "higher requested id")],
    )


def test_catalogue_requires_ten_non_null_values_counting_amounts_twice(spark):
    sparse_fields = {
        "title": "t",
        "status": "Released",
        "budget": 1.0,
        "revenue": 1.0,
        "runtime": 1.0,
        "vote_count": 0,
    }
    bundles = [
        make_bundle(1, movie={"id": 1, **sparse_fields}),
        make_bundle(2, movie={"id": 2, "poster_path": "", **sparse_fields}),
    ]
    assert catalogue(spark, bundles, "id") == [(2,)]
    assert_same_rows(
        catalogue(spark, bundles, "id", rules=CatalogueRules(min_known=9)), [(1,), (2,)]
    )


def test_build_catalogue_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="credits, movie$"):
        build_catalogue(table(spark, "bundles", []).drop("movie", "credits"))


def test_rerun_overwrites_silver_table(spark, tmp_path):
    for movie_id in (1, 2):
        publish_catalogue(
            table(spark, "bundles", [make_bundle(movie_id)]), str(tmp_path)
        )
    silver_df = spark.read.parquet(str(tmp_path))
    assert silver_df.schema == SILVER and rows(silver_df.select("id")) == [(2,)]


def test_every_distinct_bundle_is_accepted_or_rejected_unmodified(spark):
    bundles_df = spark.read.parquet(f"{data_dir('sf0.01')}/bundles.parquet")
    rejected_df = quality.rejected_bundles(bundles_df)
    assert (
        rejected_df.count() + build_catalogue(bundles_df).count()
        == bundles_df.distinct().count()
    )
    assert rejected_df.drop("reason").subtract(bundles_df).isEmpty()


def test_merge_reports_actions_and_is_idempotent(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"], SILVER)
    target.replace(table(spark, "movies", [film(1, tagline="old"), film(2), film(3)]))
    new_bundles = [
        make_bundle(1),
        make_bundle(2, status="Canceled"),
        make_bundle(3, title=""),
        make_bundle(4),
        make_bundle(5, status=None),
    ]
    bundles_df = table(spark, "bundles", new_bundles)

    result = merge.merge_bundles(target, bundles_df)

    assert result.counts == {"inserted": 1, "updated": 1, "deleted": 1, "kept": 1}
    expected = [(1, None, "updated"), (3, None, "kept"), (4, None, "inserted")]
    assert_same_rows(rows(result.catalogue.select("id", "tagline", "action")), expected)
    merge.merge_bundles(target, bundles_df)
    assert_same_rows(rows(target.read()), rows(result.catalogue.drop("action")))


def test_merge_rejects_duplicate_ids(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"], SILVER)
    target.replace(table(spark, "movies", [film(1), film(1)]))
    with pytest.raises(ValueError, match="not unique"):
        merge.merge_bundles(target, table(spark, "bundles", [make_bundle(2)]))
    assert target.versions.numbers() == [0]


def test_status_periods_span_weeks_and_recurring_status_starts_new_period(spark):
    status_by_day = {
        0: None,
        1: "Planned",
        2: "Planned",
        30: "Planned",
        60: "Planned",
        61: None,
        90: None,
    }
    bundles = [
        make_bundle(1, day * SECONDS_PER_DAY, status=status)
        for day, status in status_by_day.items()
    ]
    periods_df = history.status_periods(
        table(spark, "bundles", [*bundles * 2, make_bundle(1, 5, movie=None)])
    )
    assert_same_rows(
        rows(periods_df),
        [
            (1, 1, None, 0, SECONDS_PER_DAY, 1),
            (1, 2, "Planned", SECONDS_PER_DAY, 61 * SECONDS_PER_DAY, 4),
            (1, 3, None, 61 * SECONDS_PER_DAY, None, 2),
        ],
    )


def test_month_end_states_carry_forward_and_skip_months_without_fetches(spark):
    bundles = [
        make_bundle(1, 0),
        make_bundle(2, SECONDS_PER_DAY),
        make_bundle(2, 100 * SECONDS_PER_DAY, status="Canceled"),
    ]
    assert_same_rows(
        rows(
            history.month_end_states(
                table(
                    spark,
                    "bundles",
                    [*bundles, make_bundle(3, 200 * SECONDS_PER_DAY, movie=None)],
                )
            )
        ),
        [(date(1970, 1, 1), 2, 2, 100.0, 80), (date(1970, 4, 1), 2, 1, 50.0, 40)],
    )


def test_stale_film_is_requested_again_despite_existing_response(spark):
    start_ts = int(START.timestamp())
    bundles = [
        make_bundle(1, start_ts, {}),
        make_bundle(2, start_ts + 1, {}),
        make_bundle(3, start_ts + 90 * SECONDS_PER_DAY + 1, {}),
    ]
    refetch_df = history.films_to_refetch(table(spark, "bundles", bundles))
    assert rows(refetch_df) == [(1, start_ts, "stale")]
    old_response_df = table(
        spark, "detail_responses", [make_response(1, 1, {"id": 1}, 0.5)]
    )
    assert (
        get_pending_requests(history.as_requests(refetch_df), old_response_df).count()
        == 1
    )
