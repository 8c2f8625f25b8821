"""Gold layer queries over a directory of input tables.

Jobs write any output under ``output_dir``, by default a new directory on shared cluster storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from filmstrata.gold import (
    charts,
    groups,
    rankings,
    returns,
    search,
    sketches,
    statistics,
    table,
    trends,
    warehouse,
)
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import token_counts, value_counts
from filmstrata.operators.top import rank_by
from filmstrata.silver.catalogue import NAME_FIELDS
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.tables import read_table, write_table
from filmstrata.workspace import checkpoint, new_scratch_path

# Number of most frequent tokens to report for each multi-valued column.
TOKEN_LIST_LENGTHS = {
    "genres": 10,
    "spoken_languages": 20,
    "production_countries": 20,
    "production_companies": 10,
}

_FILM_COLUMNS = ("id", "title", "release_date")


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def gold_kpi_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue with profit, ROI and the franchise flag."""
    output_dir = output_dir or new_scratch_path(spark, "gold")
    return table.publish_gold(
        _read_movies(spark, data_dir), f"{output_dir}/gold"
    ).select(
        "id",
        "title",
        "budget_musd",
        "revenue_musd",
        "profit_musd",
        "roi",
        "is_franchise",
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a star schema keyed by id: movie facts, people, companies, genres and collections."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    bundles = read_table(spark, data_dir, "bundles")
    return warehouse.publish_star_schema(bundles, f"{output_dir}/warehouse")


def gold_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all movies as CSV and read back the columns most prone to round-trip errors."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    movies = _read_movies(spark, data_dir)
    return table.export_csv(
        movies, f"{output_dir}/gold_csv", single_file=single_file
    ).select(
        "id",
        "title",
        "tagline",
        "release_date",
        "production_companies",
        "overview",
        "poster_path",
        "vote_count",
        "profit_musd",
        "roi",
    )


def kpi_money_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six revenue, budget, profit and ROI rankings as CSV."""
    output_dir = output_dir or new_scratch_path(spark, "rankings")
    movies = _read_movies(spark, data_dir)
    require_columns(
        movies, ["id", "title", "budget_musd", "revenue_musd"], "the money rankings"
    )
    enriched = table.with_measures(movies)
    ranked = rankings.publish_rankings(
        enriched, rankings.MONEY_RANKINGS, f"{output_dir}/kpis"
    )
    return ranked.drop("metric_value")


def kpi_audience_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four vote count, rating and popularity rankings as CSV."""
    output_dir = output_dir or new_scratch_path(spark, "rankings")
    movies = _read_movies(spark, data_dir)
    ranked = rankings.publish_rankings(
        movies, rankings.AUDIENCE_RANKINGS, f"{output_dir}/kpis"
    )
    return ranked.drop("metric_value")


def top_films(
    spark: SparkSession,
    data_dir: str,
    measure: str = "revenue_musd",
    length: int = 10,
    ascending: bool = False,
    filters: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Rank the movies that match the given SQL filters by any measure."""
    movies = table.with_measures(_read_movies(spark, data_dir))
    return rank_by(
        movies, measure, length, ascending=ascending, filters=filters, columns=columns
    )


def top_weighted_ratings(
    spark: SparkSession,
    data_dir: str,
    length: int = 10,
    prior_votes: int = rankings.PRIOR_VOTES,
) -> DataFrame:
    """Return the top movies by Bayesian average rating, which accounts for vote count."""
    return rankings.top_by_weighted_rating(
        _read_movies(spark, data_dir), length, prior_votes
    )


def search_genres_actor(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = ("Science Fiction", "Action"),
    actor: str = "Brannoc Veltharis",
    min_votes: int | None = None,
) -> DataFrame:
    """Find movies with all the given genres and the given actor, highest rated first."""
    return search.find_films(
        _read_movies(spark, data_dir),
        search.SearchCriteria(genres=genres, actor=actor, min_votes=min_votes),
        search.order_by_rating_desc(),
        [
            *_FILM_COLUMNS,
            "genres",
            "cast_names",
            "vote_average",
            "vote_count",
            "popularity",
        ],
    )


def search_actor_director(
    spark: SparkSession,
    data_dir: str,
    actor: str = "Ysmera Quolden",
    director_text: str = "Tovrik Ashmundel",
) -> DataFrame:
    """Find movies with the given actor and director, shortest runtime first."""
    return search.find_films(
        _read_movies(spark, data_dir),
        search.SearchCriteria(actor=actor, director_text=director_text),
        search.order_by_runtime_asc(),
        [
            *_FILM_COLUMNS,
            "runtime",
            "director",
            "cast_names",
            "vote_average",
            "vote_count",
        ],
    )


def saved_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one batch and return the ten highest-rated matches for each."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.run_saved_searches(_read_movies(spark, data_dir), searches)


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare franchise and standalone movies on financials, exact median ROI and reception."""
    return groups.compare_franchise_films(_read_movies(spark, data_dir))


def approx_median_roi(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median ROI of franchise and standalone movies in a single pass."""
    medians = groups.median_roi_by_franchise(_read_movies(spark, data_dir), accuracy)
    return medians.withColumnRenamed("n_values", "n_movies")


def top_franchises(
    spark: SparkSession, data_dir: str, min_movies: int = 2
) -> DataFrame:
    """Aggregate budget, revenue and rating per franchise with at least ``min_movies`` movies."""
    return groups.franchise_summary(_read_movies(spark, data_dir), min_movies)


def top_directors(spark: SparkSession, data_dir: str, min_movies: int = 2) -> DataFrame:
    """Aggregate revenue, ROI and rating per director with at least ``min_movies`` movies."""
    return groups.director_summary(_read_movies(spark, data_dir), min_movies)


def all_directors_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate director metrics by person id, including co-directors the catalogue omits."""
    return groups.directing_credits_summary(read_table(spark, data_dir, "bundles"))


def attribute_value_counts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("belongs_to_collection", *NAME_FIELDS),
    length: int = 20,
    drop_nulls: bool = False,
) -> DataFrame:
    """Count the most common unsplit values per flattened attribute, including nulls by default."""
    counts = value_counts(
        _read_movies(spark, data_dir), columns, length, drop_nulls=drop_nulls
    )
    return counts.withColumnsRenamed({"value": "attr_value", "n": "n_movies"})


def attribute_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the most common individual genres, languages, countries and companies."""
    counts = token_counts(_read_movies(spark, data_dir), TOKEN_LIST_LENGTHS)
    return counts.withColumnsRenamed({"value": "token", "n": "n_uses"})


def attribute_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genres, languages, countries and companies on revenue, median ROI and rating."""
    return groups.attribute_summary(_read_movies(spark, data_dir))


def budget_tier_returns(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[float] = returns.BUDGET_TIERS,
    min_budget_musd: float = 0.0,
) -> DataFrame:
    """Report ROI and the frequency of losses and hits by budget tier."""
    return returns.returns_by_budget_tier(
        _read_movies(spark, data_dir), tiers, min_budget_musd
    )


def release_month_returns(
    spark: SparkSession, data_dir: str, min_budget_musd: float = 0.0
) -> DataFrame:
    """Report ROI by calendar month of release."""
    return returns.returns_by_release_month(
        _read_movies(spark, data_dir), min_budget_musd
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals and subtotals by release year, primary genre and franchise flag."""
    return groups.dashboard_cube(_read_movies(spark, data_dir))


def chart_revenue_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points, 5x reference line and axis limit for the revenue vs. budget chart."""
    return charts.revenue_vs_budget(_read_movies(spark, data_dir))


def under_five_times_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that earned less than five times their budget."""
    return charts.filter_below_budget_multiple(_read_movies(spark, data_dir))


def budget_revenue_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin revenue vs. budget into a density grid that scales to any number of movies."""
    return charts.density_grid(_read_movies(spark, data_dir))


def chart_point_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of franchise and standalone movies for scatter plots."""
    return charts.sample_points(_read_movies(spark, data_dir), size, seed)


def chart_popularity_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the popularity vs. rating bubble chart."""
    return charts.popularity_vs_rating(_read_movies(spark, data_dir))


def roi_by_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ROI per primary (first listed) genre."""
    return charts.mean_roi_by_genre(_read_movies(spark, data_dir))


def chart_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable movies."""
    return charts.most_profitable(_read_movies(spark, data_dir))


def director_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-grossing directors."""
    return charts.top_grossing_directors(_read_movies(spark, data_dir))


def director_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's mean revenue per movie, which does not favour prolific directors."""
    return charts.mean_revenue_by_director(_read_movies(spark, data_dir))


def revenue_box_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue box plot statistics for franchise and standalone movies."""
    return charts.revenue_boxplot_stats(_read_movies(spark, data_dir))


def revenue_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that are revenue outliers in their group's box plot."""
    return charts.revenue_outliers(_read_movies(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total box office revenue by release year."""
    return (
        trends.yearly_totals(_read_movies(spark, data_dir))
        .drop("n_movies")
        .orderBy("release_year")
    )


def gold_yearly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the yearly totals affected by new bundles and return the values before and after."""
    output_dir = output_dir or new_scratch_path(spark, "yearly")
    movies = _read_movies(spark, data_dir)
    path = f"{output_dir}/yearly_totals"
    totals_table = KeyedTable(
        spark, path, ["release_year"], trends.YEARLY_TOTALS_SCHEMA
    )
    before = checkpoint(trends.yearly_totals(movies))
    if not totals_table.versions.numbers():
        totals_table.replace(before)
    trends.refresh_yearly_totals(
        totals_table, movies, read_table(spark, data_dir, "bundles")
    )
    comparison = before.alias("before").join(
        totals_table.read().alias("after"), "release_year", "full"
    )
    return comparison.select(
        "release_year",
        zeroifnull("before.n_movies").alias("n_before"),
        zeroifnull("after.n_movies").alias("n_after"),
        zeroifnull("before.total_revenue_musd").alias("revenue_before_musd"),
        zeroifnull("after.total_revenue_musd").alias("revenue_after_musd"),
    )


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each primary genre's yearly revenue, share of the yearly total and growth."""
    return trends.genre_trend(_read_movies(spark, data_dir))


def top_revenue_by_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three highest-grossing movies per release year and genre."""
    return trends.top_grossing_by_year_and_genre(_read_movies(spark, data_dir))


def franchise_sequel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue across consecutive movies in each franchise."""
    return trends.sequel_trend(_read_movies(spark, data_dir))


def movie_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's exact rank by revenue, ROI, rating and popularity."""
    return statistics.film_ranks(_read_movies(spark, data_dir))


def director_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's rank change when ranked by mean instead of total revenue."""
    return statistics.director_rank_shifts(_read_movies(spark, data_dir))


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between budget, revenue, popularity and rating."""
    return statistics.correlations(_read_movies(spark, data_dir))


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of revenue on budget for each primary genre."""
    return statistics.fit_revenue_regressions(_read_movies(spark, data_dir))


def approx_revenue_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly revenue sketches and use them to estimate quartiles per decade and overall."""
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    yearly = sketches.yearly_revenue_sketches(_read_movies(spark, data_dir))
    return sketches.revenue_quartiles(
        write_table(yearly, f"{output_dir}/revenue_sketches")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per fetch month and use them to estimate distinct movie and person counts."""
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    monthly = sketches.monthly_distinct_sketches(read_table(spark, data_dir, "bundles"))
    return sketches.estimate_distinct_counts(
        write_table(monthly, f"{output_dir}/reach_sketches")
    )
