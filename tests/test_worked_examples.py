"""Report tests on small synthetic inputs, with hand-computed results for nulls, ties and bounds."""

from __future__ import annotations

import pytest

from filmstrata.gold.warehouse import validate_star_schema
from filmstrata.jobs import discover_jobs
from tests.builders import make_bundle, make_dated_film, film, landed, write_tables
from tests.support import assert_same_rows, rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, *args, **rows_by_table) -> list[tuple]:
        return rows(
            discover_jobs()[name](spark, write_tables(tmp_path, **rows_by_table), *args)
        )

    return run_report


def make_film_with_financials(
    film_id: int, budget: float | None, revenue: float | None, **fields
) -> dict:
    return film(film_id, budget_musd=budget, revenue_musd=revenue, **fields)


def test_null_profile_counts_all_rows_after_cleaning(report):
    blank_bundle = make_bundle(
        2, title="", poster_path="", tagline=" no DATA ", budget=0.0, vote_count=0
    )
    actual = report(
        "null_profile",
        bundles=[
            make_bundle(1),
            make_bundle(1),
            blank_bundle,
            make_bundle(3, movie=None),
        ],
    )
    assert len(actual) == 25 and {n_rows for *_, n_rows in actual} == {4}
    expected = {
        "id": 1,
        "title": 1,
        "poster_path": 3,
        "tagline": 4,
        "budget": 2,
        "budget_musd": 2,
    }
    expected |= {"revenue": 1, "vote_count": 1, "vote_average": 2, "cast_size": 4}
    assert {
        column: n_nulls for column, n_nulls, _ in actual if column in expected
    } == expected


def test_each_funnel_stage_filters_previous_stage_output(report):
    stub = {"id": 4, "title": "Stub", "status": "Released"}
    bundles = [
        make_bundle(1),
        make_bundle(1),
        make_bundle(2, title="  "),
        make_bundle(3, movie=None),
    ]
    bundles += [
        make_bundle(4, 1),
        make_bundle(4, 2, movie=stub),
        make_bundle(5, status="released"),
    ]
    assert report("silver_row_funnel", bundles=bundles) == [
        (1, "bronze", 7, 4),
        (2, "identified", 5, 3),
        (3, "deduplicated", 3, 3),
        (4, "complete", 2, 2),
        (5, "released", 1, 1),
    ]


def test_file_audit_classifies_by_first_matching_rule_and_counts_bytes(report):
    bodies = {
        "_a.json": "",
        "b.json": "",
        "c.JSON": "é",
        "d": "[]",
        "e.json": '{"movie":1}',
    }
    bodies |= {"f": '{"movie":{},"credits":[]}', "g": '{"movie":{},"credits":{}}'}
    actual = report(
        "bronze_file_audit", landed_files=[landed(*file) for file in bodies.items()]
    )
    assert sorted(actual) == [
        ("complete", 1, 0, 25),
        ("empty", 1, 1, 0),
        ("hidden", 1, 1, 0),
        ("malformed", 2, 0, 4),
        ("no_credits", 1, 0, 25),
        ("no_movie", 1, 1, 11),
    ]


def test_tokens_are_counted_verbatim_and_ties_do_not_exceed_limit(report):
    movies = [film(1, genres="z|z||a| a"), film(2, genres="b|c|d|e|f|g|h|Z"), film(3)]
    token_counts = [("z", 2), *[(token, 1) for token in ["", " a", "Z", *"abcdef"]]]
    expected = [
        ("genres", rank, *entry) for rank, entry in enumerate(token_counts, start=1)
    ]
    assert sorted(report("attribute_token_counts", movies=movies)) == expected


def test_mean_roi_is_grouped_by_unnormalized_primary_genre(report):
    movies = [
        make_film_with_financials(1, 1.0, 8.0, genres="War|X"),
        make_film_with_financials(2, 2.0, -2.0, genres="War"),
    ]
    movies += [
        make_film_with_financials(3, 4.0, 2.0, genres="|War"),
        make_film_with_financials(4, 1.0, 1.0, genres=" War"),
    ]
    movies += [
        make_film_with_financials(5, 0.0, 9.0, genres="War"),
        make_film_with_financials(6, 1.0, None, genres="X"),
    ]
    movies.append(make_film_with_financials(7, 1.0, 1.0))
    actual = report("roi_by_primary_genre", movies=movies)
    assert actual == [("", 1, 0.5), (" War", 1, 1.0), ("War", 2, 3.5)]


def test_under_five_times_budget_excludes_exact_threshold(report):
    movies = [
        make_film_with_financials(1, 2.0, 10.0),
        make_film_with_financials(2, 2.0, 9.5),
        make_film_with_financials(3, 0.0, -1.0),
    ]
    movies += [
        make_film_with_financials(4, None, 1.0),
        make_film_with_financials(5, 1.0, None),
        make_film_with_financials(6, 0.0, 0.0),
    ]
    assert sorted(report("under_five_times_budget", movies=movies)) == [
        (2, "Film 2", 2.0, 9.5, 7.5, 4.75),
        (3, "Film 3", 0.0, -1.0, -1.0, None),
    ]


def test_top_ten_ranks_null_profits_last_and_breaks_ties_by_id(report):
    movies = [
        make_film_with_financials(30, 1.0, 4.0),
        make_film_with_financials(20, 2.0, 5.0),
        make_film_with_financials(40, 9.0, 1.0),
        *map(film, range(9)),
    ]
    top_films = [(20, 3.0), (30, 3.0), (40, -8.0), *[(n, None) for n in range(7)]]
    expected = [
        (rank, n, f"Film {n}", profit) for rank, (n, profit) in enumerate(top_films, 1)
    ]
    assert report("chart_top_profit", movies=movies) == expected


def test_director_totals_break_ties_by_name_and_default_to_zero(report):
    revenues = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.3),
        ("A", None),
        ("c", -1.0),
        (None, 9.0),
    ]
    movies = [
        film(n, director=director, revenue_musd=revenue)
        for n, (director, revenue) in enumerate(revenues)
    ]
    expected = [(1, "a", 0.3), (2, "b", 0.3), (3, "A", 0.0), (4, "c", -1.0)]
    assert_same_rows(report("director_total_revenue", movies=movies), expected)


def test_outliers_are_strictly_outside_per_group_iqr_fences(report):
    # For these 13 values Q1 is 10 and Q3 is 12, so the 1.5 * IQR fences are 7 and 15.
    revenues = [6.5, 7, 10, 10, 11, 11, 11, 11, 12, 12, 15, 16, 16]
    movies = [
        film(n, revenue_musd=float(revenue)) for n, revenue in enumerate(revenues)
    ]
    movies += [film(20), film(21, revenue_musd=900.0, belongs_to_collection="Saga")]
    assert sorted(report("revenue_box_outliers", movies=movies)) == [
        (0, "Film 0", False, 6.5, "low"),
        (11, "Film 11", False, 16.0, "high"),
        (12, "Film 12", False, 16.0, "high"),
    ]


def test_track_record_includes_only_strictly_earlier_non_null_revenues(report):
    movies = [
        make_dated_film(1, 2000, revenue_musd=10.0, director="D", cast_names="A|B|A"),
        make_dated_film(2, 2000, revenue_musd=30.0, director="D", cast_names="A"),
        make_dated_film(3, 2001, director="A", cast_names="C|D"),
        make_dated_film(4, 2002, revenue_musd=1.0, director="D", cast_names="A|B|C| "),
        film(5, revenue_musd=99.0, director="D", cast_names="C"),
    ]
    assert sorted(report("talent_track_record", movies=movies)) == [
        (1, 10.0, 0, None, 0, None),
        (2, 30.0, 0, None, 0, None),
        (3, None, 0, None, 0, None),
        (4, 1.0, 2, 20.0, 2, 15.0),
    ]


def test_dimension_members_are_keyed_by_id_and_use_most_frequent_name(
    spark, report, tmp_path
):
    def make_people(*entries: tuple) -> list[dict]:
        return [{"id": person_id, "name": name} for person_id, name in entries]

    overlapping_credits = {
        "cast": make_people((7, "ann"), (8, "Ann"), (None, "Bo")),
        "crew": make_people((7, "ann")),
    }
    bundles = [
        make_bundle(
            1, credits=overlapping_credits, belongs_to_collection={"id": 7, "name": " "}
        ),
        make_bundle(
            2,
            credits={"cast": [None], "crew": make_people((7, "Ann"))},
            revenue=0.0,
            genres=None,
        ),
        make_bundle(3, credits={"cast": make_people((7, "ann"))}, status="Planned"),
    ]
    assert sorted(report("gold_star_schema", f"{tmp_path}/out", bundles=bundles)) == [
        ("collection", 7, None, 1, 50.0),
        ("genre", 1, "Drama", 1, 50.0),
        ("person", 7, "Ann", 2, 50.0),
        ("person", 8, "Ann", 1, 50.0),
    ]
    paths = [
        f"{tmp_path}/out/warehouse/{name}" for name in ("films", "links", "members")
    ]
    facts_df, links_df, members_df = map(spark.read.parquet, paths)
    assert (
        sorted(rows(facts_df.select("id", "roi"))) == [(1, 2.5), (2, None)]
        and links_df.count() == 5
    )
    with pytest.raises(ValueError, match="a link has no film"):
        validate_star_schema(facts_df.filter("id = 1"), links_df, members_df)
