"""Gold-layer tests beyond SQL comparison: row order, output files, parameters and error bounds."""

from __future__ import annotations

import csv
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_date

from filmstrata.gold import (
    charts,
    groups,
    queries,
    rankings,
    returns,
    search,
    sketches,
    statistics,
    trends,
)
from filmstrata.gold.table import publish_gold, with_measures
from filmstrata.schemas import GOLD
from filmstrata.sources.keyed_table import DELETED, KeyedTable
from tests.builders import make_bundle, make_dated_film, film, table
from tests.support import assert_same_rows, data_dir, rows, run_sql, settings


@pytest.fixture(scope="module")
def movies(spark):
    return spark.read.parquet(f"{data_dir('sf0.1')}/movies.parquet")


@pytest.mark.parametrize(
    "job, column, descending",
    [
        (queries.top_franchises, "total_revenue_musd", True),
        (queries.top_directors, "total_revenue_musd", True),
        (queries.franchise_vs_standalone, "is_franchise", True),
        (queries.director_mean_revenue, "mean_revenue_musd", False),
        (queries.roi_by_primary_genre, "mean_roi", False),
        (queries.yearly_revenue, "release_year", False),
        (queries.search_genres_actor, "place", False),
        (queries.chart_top_profit, "place", False),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, job, column, descending):
    values = [row[column] for row in job(spark, data_dir("sf0.01")).collect()]
    non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert len(non_null) > 1 and values[: len(non_null)] == non_null


@pytest.mark.parametrize(
    "report",
    [
        with_measures,
        groups.compare_franchise_films,
        groups.franchise_summary,
        groups.director_summary,
        lambda df: rankings.rank_all(df, rankings.MONEY_RANKINGS),
        lambda df: search.find_films(
            df, search.SearchCriteria(), search.order_by_runtime_asc(), ["budget_musd"]
        ),
    ],
)
def test_reports_raise_error_naming_missing_columns(movies, report):
    with pytest.raises(ValueError, match="budget_musd"):
        report(movies.drop("budget_musd"))


def test_rerun_overwrites_gold_table(spark, tmp_path):
    for film_id in (1, 2):
        publish_gold(table(spark, "movies", [film(film_id)]), str(tmp_path))
    gold_df = spark.read.parquet(str(tmp_path))
    assert gold_df.schema == GOLD and rows(gold_df.select("id", "is_franchise")) == [
        (2, False)
    ]


def test_each_ranking_is_written_to_one_csv_in_rank_order(spark, movies, tmp_path):
    headers = {
        "top_revenue": "title revenue_musd budget_musd profit_musd",
        "top_budget": "title budget_musd revenue_musd profit_musd",
        "top_profit": "title profit_musd revenue_musd budget_musd",
        "low_profit": "title profit_musd revenue_musd budget_musd",
        "top_roi": "title roi revenue_musd budget_musd profit_musd",
        "low_roi": "title roi revenue_musd budget_musd profit_musd",
        "votes": "title vote_count vote_average",
        "Rates/top_rates": "title vote_average vote_count",
        "Rates/least_rated_movie": "title vote_average vote_count",
        "popularity": "title popularity vote_average vote_count",
    }
    all_rankings = rankings.MONEY_RANKINGS + rankings.AUDIENCE_RANKINGS
    for films in (movies, table(spark, "movies", [film(1, popularity=1.0)])):
        ranked_rows = rankings.publish_rankings(
            with_measures(films), all_rankings, str(tmp_path)
        ).collect()
        for folder, header in headers.items():
            (part_file,) = (tmp_path / folder).glob("*.csv")
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                csv_header, *csv_rows = csv.reader(csv_file)
            expected = sorted(
                (r.place, r.title, r.metric_value)
                for r in ranked_rows
                if folder.endswith(r.kpi)
            )
            assert csv_header == header.split()
            assert [
                (n, row[0], float(row[1])) for n, row in enumerate(csv_rows, 1)
            ] == expected


def test_search_criteria_are_configurable(spark):
    films = [
        film(
            1, genres="Noir|ÉTÉ", cast_names="Ann|ann", vote_count=5, vote_average=9.0
        ),
        film(2, genres="été|noir", cast_names="ANN", vote_count=50),
        film(3, genres="Noir|Été", cast_names=" Ann|Anna", vote_count=50),
        film(4, genres="Noir", cast_names="Ann"),
    ]

    def run_search(**criteria) -> list[tuple]:
        columns = ["id", "vote_average", "vote_count"]
        criteria = search.SearchCriteria(["Été", "NOIR"], "Ann", **criteria)
        matches = search.find_films(
            table(spark, "movies", films),
            criteria,
            search.order_by_rating_desc(),
            columns,
        )
        return rows(matches.select("place", "id"))

    assert run_search() == [(1, 1), (2, 2)]
    assert run_search(min_votes=10) == [(1, 2)]


def test_minimum_film_count_includes_films_with_null_metrics(spark):
    films = [
        film(1, director="A", revenue_musd=3.0),
        film(2, director="A"),
        film(3, director="B"),
        film(4),
    ]
    movies = table(spark, "movies", films)
    assert rows(groups.director_summary(movies)) == [("A", 2, 3.0, None, None)]
    assert [row.director for row in groups.director_summary(movies, 1).collect()] == [
        "A",
        "B",
    ]


@pytest.mark.parametrize("accuracy", [None, 10_000])
def test_median_roi_uses_lower_median(spark, accuracy):
    films = [film(n, budget_musd=1.0, revenue_musd=float(n)) for n in (1, 2, 3, 10)]
    films += [
        film(20, budget_musd=0.0, revenue_musd=1.0),
        film(21, belongs_to_collection="C"),
    ]
    comparison = groups.compare_franchise_films(table(spark, "movies", films), accuracy)
    assert rows(comparison.select("is_franchise", "n_movies", "median_roi")) == [
        (True, 1, None),
        (False, 5, 2.0),
    ]


def test_boxplot_whiskers_never_end_inside_the_box(spark):
    films = [
        film(n, revenue_musd=revenue)
        for n, revenue in enumerate([0.0, 0.0, 0.0, 100.0])
    ]
    assert rows(charts.revenue_boxplot_stats(table(spark, "movies", films))) == [
        (False, 4, 0, 0, 25, 0, 25, 1)
    ]


def test_correlation_is_null_for_constant_column(any_mode):
    films = [
        film(n, budget_musd=0.1, revenue_musd=n**3 * 1.0, popularity=-n * 1.0)
        for n in range(7)
    ]
    result = statistics.correlations(table(any_mode, "movies", films))
    by_pair = {(a, b): stats for a, b, *stats in rows(result)}
    assert by_pair["budget_musd", "revenue_musd"] == [7, None, None]
    assert by_pair["budget_musd", "vote_average"] == [0, None, None]
    assert by_pair["popularity", "revenue_musd"] == pytest.approx(
        [7, -0.9065, -1], abs=1e-3
    )


def test_yearly_refresh_replaces_only_changed_years(spark, tmp_path):
    movies = table(
        spark,
        "movies",
        [make_dated_film(n, 2000 + n, revenue_musd=50.0) for n in range(1, 6)],
    )
    updates = [
        make_bundle(2, release_date="2002-01-01"),
        make_bundle(3, release_date="2003-06-01", revenue=70e6),
        make_bundle(4, release_date="2010-06-01"),
        make_bundle(5, status="Canceled"),
    ]
    totals_table = KeyedTable(
        spark, str(tmp_path), ["release_year"], trends.YEARLY_TOTALS_SCHEMA
    )
    totals_table.replace(trends.yearly_totals(movies))
    for _ in range(2):
        changes = trends.refresh_yearly_totals(
            totals_table, movies, table(spark, "bundles", updates)
        )
        deleted_by_year = dict(rows(changes.select("release_year", DELETED)))
        assert deleted_by_year == {2003: False, 2004: True, 2005: True, 2010: False}
        expected = [(2001, 1, 50.0), (2002, 1, 50.0), (2003, 1, 70.0), (2010, 1, 50.0)]
        assert_same_rows(rows(totals_table.read()), expected)


def test_sample_is_deterministic_weighted_and_representative(movies):
    sample = charts.sample_points(movies).toPandas()
    population = charts.sample_points(movies, size=10**6).toPandas()
    assert set(population.weight) == {1.0}
    for is_franchise, group in population.groupby("is_franchise"):
        sampled = sample[sample.is_franchise == is_franchise]
        assert sampled.id.nunique() == len(sampled) == 200
        assert sampled.weight.sum() == pytest.approx(len(group))
        for column in ("id", "budget_musd", "revenue_musd"):
            median = group[column].median()
            assert (
                abs(
                    (sampled[column] <= median).mean()
                    - (group[column] <= median).mean()
                )
                < 0.15
            )
    assert set(charts.sample_points(movies.repartition(7)).toPandas().id) == set(
        sample.id
    )
    assert set(charts.sample_points(movies, seed=1).toPandas().id) != set(sample.id)


def test_approx_quartiles_have_rank_error_within_two_percent(spark):
    n = 300_000
    films = spark.range(n, numPartitions=12).select(
        make_date(1988 + col("id") % 15, lit(1), lit(1)).alias("release_date"),
        (F.pow(col("id") / 1000, 2) * (col("id") % 15 + 1)).alias("revenue_musd"),
    )
    incomplete_df = table(
        spark,
        "movies",
        [film(1, revenue_musd=1.0), film(2, release_date=date(1900, 1, 1))],
    )
    yearly = sketches.yearly_revenue_sketches(
        films.union(incomplete_df.select(films.columns))
    )
    assert yearly.agg(F.max(length("revenues"))).first()[0] < 30_000

    ids = np.arange(n)
    revenues = (ids / 1000) ** 2 * (ids % 15 + 1)
    decades = (1988 + ids % 15) // 10 * 10
    estimates = rows(sketches.revenue_quartiles(yearly))
    assert {row[0] for row in estimates} == {"1980", "1990", "2000", "all"}
    for period, n_movies, *quartiles in estimates:
        values = revenues if period == "all" else revenues[decades == int(period)]
        assert n_movies == len(values)
        assert [(values <= q).mean() for q in quartiles] == pytest.approx(
            [0.25, 0.5, 0.75], abs=0.02
        )


def test_approx_distinct_counts_are_within_five_percent(spark, tmp_path):
    exact_sql = """
        WITH periods AS (
            SELECT *, unnest([strftime(make_timestamp(fetched_at * 1000000), '%Y-%m'), 'all'])
                       AS period
            FROM bundles
        )
        SELECT period, count(*), count(DISTINCT movie_id), list_unique(flatten(list(
            list_concat([e.id FOR e IN credits."cast"], [e.id FOR e IN credits.crew])
        )))
        FROM periods GROUP BY period
    """
    exact = {
        period: counts for period, *counts in run_sql(exact_sql, data_dir("sf0.1"))[1]
    }
    estimates = rows(
        queries.approx_distinct_counts(spark, data_dir("sf0.1"), str(tmp_path))
    )
    assert len(estimates) == len(exact)
    for period, n_rows, *distinct in estimates:
        assert n_rows == exact[period][0]
        assert distinct == pytest.approx(exact[period][1:], rel=0.05)

    bundles = spark.read.parquet(f"{data_dir('sf0.1')}/bundles.parquet")
    doubled = sketches.monthly_distinct_sketches(bundles.union(bundles).repartition(5))
    assert_same_rows(
        rows(sketches.estimate_distinct_counts(doubled)),
        [(p, 2 * n, *d) for p, n, *d in estimates],
    )


def test_distinct_people_count_is_zero_for_month_without_credits(spark):
    bundles = table(
        spark, "bundles", [make_bundle(1), make_bundle(2, credits={"cast": [None, {}]})]
    )
    counts = sketches.estimate_distinct_counts(
        sketches.monthly_distinct_sketches(bundles)
    )
    assert_same_rows(rows(counts), [("1970-01", 2, 2, 0), ("all", 2, 2, 0)])
    empty_counts = sketches.estimate_distinct_counts(
        sketches.monthly_distinct_sketches(bundles.limit(0))
    )
    assert rows(empty_counts) == [("all", 0, 0, 0)]


def test_weighted_rating_discounts_scores_with_few_votes(spark):
    films = [
        film(1, vote_average=10.0, vote_count=10),
        film(2, vote_average=8.5, vote_count=5_000),
        film(3, vote_average=5.0, vote_count=20_000),
        film(4, vote_average=10.0, vote_count=0),
    ]
    ranked = rankings.top_by_weighted_rating(table(spark, "movies", films))
    assert rows(ranked.select("place", "id")) == [(1, 2), (2, 1), (3, 3)]


def test_tiny_budgets_are_excluded_only_when_min_budget_is_set(spark):
    amounts = [(2e-6, 90.0), (0.5, 0.25), (0.5, 2.5), (10.0, 10.0), (30.0, None)]
    films = [film(n, budget_musd=b, revenue_musd=r) for n, (b, r) in enumerate(amounts)]
    movies = table(spark, "movies", films)
    assert [tier[:2] for tier in rows(returns.returns_by_budget_tier(movies))] == [
        (0, 3),
        (10, 1),
    ]
    tiers = returns.returns_by_budget_tier(movies, min_budget_musd=0.001)
    assert rows(tiers) == [(0.0, 2, 2.75, 0.5, 0.5, 0.5), (10.0, 1, 1.0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_correlation_is_null_for_constant_columns_despite_rounding_error(
    spark, coalescing
):
    films = spark.range(0, 250_003, 1, 7).selectExpr(
        "id",
        "12.3D AS popularity",
        "double(id % 1009) AS revenue_musd",
        "7.9D AS vote_average",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalescing}):
        result = rows(statistics.correlations(films, films.columns[1:]))
    assert [row[2:] for row in result] == [(250_003, None, None)] * 3
