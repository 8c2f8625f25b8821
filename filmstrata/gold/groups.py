"""Aggregate movie metrics by franchise, director and multi-valued attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    grouping_id,
    size,
    try_divide,
    when,
)

from filmstrata.functions.cleaning import zero_to_null
from filmstrata.functions.credits import director_ids
from filmstrata.functions.measures import (
    to_millions,
    is_franchise,
    primary_genre,
    release_year,
    roi,
)
from filmstrata.functions.names import distinct_names
from filmstrata.operators.bands import with_bands
from filmstrata.operators.columns import require_columns, stack_columns
from filmstrata.operators.counting import summarize
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.operators.quantiles import (
    approximate_median,
    band_histogram,
    lower_median,
)
from filmstrata.schemas import BUNDLE
from filmstrata.silver.catalogue import NAME_FIELDS, is_released
from filmstrata.workspace import materialize

_METRIC_COLUMNS = ("budget_musd", "revenue_musd", "vote_average")


def median_roi_by_franchise(
    movies: DataFrame, accuracy: int | None = None
) -> DataFrame:
    """Return ``is_franchise, n_values, median_roi``: exact, or within n / ``accuracy`` ranks."""
    require_columns(
        movies, ["belongs_to_collection", "budget_musd", "revenue_musd"], "the median"
    )
    movie_roi = movies.select(is_franchise(), roi().alias("roi"))
    if accuracy is None:
        return lower_median(movie_roi, "roi", ["is_franchise"], "median_roi")
    return approximate_median(
        movie_roi, "roi", ["is_franchise"], "median_roi", accuracy
    )


def compare_franchise_films(
    movies: DataFrame, median_accuracy: int | None = None
) -> DataFrame:
    """Compare franchise and standalone movies; the median is exact unless an accuracy is given."""
    require_columns(
        movies,
        ["belongs_to_collection", "popularity", *_METRIC_COLUMNS],
        "the comparison",
    )
    enriched = movies.withColumns({"is_franchise": is_franchise(), "roi": roi()})
    agg_exprs = _additive_aggregates("popularity", *_METRIC_COLUMNS)
    if median_accuracy is None:
        enriched = with_bands(enriched, "roi", keep_nulls=True)
        partial_aggs = materialize(
            band_histogram(enriched, "roi", ["is_franchise"], *agg_exprs)
        )
        with_roi = enriched.filter(col("roi").isNotNull())
        medians = lower_median(
            with_roi, "roi", ["is_franchise"], "median_roi", histogram=partial_aggs
        )
    else:
        partial_aggs = enriched.groupBy("is_franchise").agg(*agg_exprs)
        medians = median_roi_by_franchise(movies, median_accuracy)
    return (
        partial_aggs.unionByName(medians, allowMissingColumns=True)
        .groupBy("is_franchise")
        .agg(
            F.sum("n_movies").alias("n_movies"),
            _mean_from_totals("revenue_musd").alias("mean_revenue_musd"),
            F.max("median_roi").alias("median_roi"),
            _mean_from_totals("budget_musd").alias("mean_budget_musd"),
            _mean_from_totals("popularity").alias("mean_popularity"),
            _mean_from_totals("vote_average").alias("mean_rating"),
        )
        .orderBy(desc("is_franchise"))
    )


def _additive_aggregates(*columns: str) -> list[Column]:
    """Build additive aggregates: the row count, plus each column's sum and non-null count."""
    sums = [F.sum(name).alias(name) for name in columns]
    return [
        count("*").alias("n_movies"),
        *sums,
        *[count(c).alias(f"n_{c}") for c in columns],
    ]


def _mean_from_totals(column: str) -> Column:
    return try_divide(F.sum(column), F.sum(f"n_{column}"))


def franchise_summary(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Aggregate metrics per collection with at least ``min_movies``, highest revenue first."""
    require_columns(
        movies, ["belongs_to_collection", *_METRIC_COLUMNS], "the franchise summary"
    )
    measures = {
        "total_budget_musd": F.sum("budget_musd"),
        "mean_budget_musd": avg("budget_musd"),
        "total_revenue_musd": F.sum("revenue_musd"),
        "mean_revenue_musd": avg("revenue_musd"),
        "mean_rating": avg("vote_average"),
    }
    summary = summarize(
        movies, ["belongs_to_collection"], measures, min_rows=min_movies
    )
    return summary.orderBy(desc_nulls_last("total_revenue_musd"))


def director_summary(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Aggregate metrics per director with at least ``min_movies``, highest revenue first."""
    require_columns(movies, ["director", *_METRIC_COLUMNS], "the director summary")
    measures = {
        "total_revenue_musd": F.sum("revenue_musd"),
        "mean_roi": avg(roi()),
        "mean_rating": avg("vote_average"),
    }
    summary = summarize(movies, ["director"], measures, min_rows=min_movies)
    return summary.orderBy(desc_nulls_last("total_revenue_musd"))


def directing_credits_summary(bundles: DataFrame) -> DataFrame:
    """Aggregate released movies per director, with revenue in full and split among co-directors."""
    require_columns(bundles, BUNDLE.names, "the summary of all directors")
    person_ids = director_ids(col("credits.crew"))
    fetches = bundles.filter(col("movie.id").isNotNull()).select(
        "movie.id",
        "fetched_at",
        "movie_id",
        when(is_released("movie.status"), person_ids).alias("people"),
        to_millions(zero_to_null(col("movie.revenue"))).alias("revenue"),
    )
    director_credits = latest_per_key(
        fetches, ["id"], ["fetched_at", "movie_id"]
    ).select(
        explode("people").alias("person_id"),
        size("people").alias("n_people"),
        "revenue",
    )
    measures = {
        "n_codirected": count_if(col("n_people") > 1),
        "total_revenue_musd": F.sum("revenue"),
        "shared_revenue_musd": F.sum(col("revenue") / col("n_people")),
    }
    return summarize(director_credits, ["person_id"], measures)


def attribute_summary(
    movies: DataFrame, columns: Sequence[str] = tuple(NAME_FIELDS)
) -> DataFrame:
    """Aggregate revenue, exact median ROI and rating per token; a movie counts in full for each."""
    require_columns(movies, [*columns, *_METRIC_COLUMNS], "the attribute summary")
    keys = ["attribute", "token"]

    def explode_tokens(df: DataFrame) -> DataFrame:
        unpivoted = df.select(
            "*", stack_columns({c: col(c) for c in columns}, "attribute", "joined")
        )
        return unpivoted.withColumn("token", explode(distinct_names(col("joined"))))

    token_roi = explode_tokens(with_bands(movies.withColumn("roi", roi()), "roi"))
    measures = {
        "total_revenue_musd": F.sum("revenue_musd"),
        "mean_rating": avg("vote_average"),
    }
    return (
        summarize(explode_tokens(movies), keys, measures)
        .join(lower_median(token_roi, "roi", keys, "median_roi"), keys, "left")
        .select(*keys, "n_movies", "total_revenue_musd", "median_roi", "mean_rating")
    )


def dashboard_cube(movies: DataFrame) -> DataFrame:
    """Build a cube of totals over release year, primary genre and franchise flag.

    The ``rolled_up`` grouping id (bits 4, 2 and 1, respectively) separates subtotals from nulls.
    """
    required = [
        "release_date",
        "genres",
        "belongs_to_collection",
        "director",
        *_METRIC_COLUMNS,
    ]
    require_columns(movies, required, "the cube")
    dimensions = ["release_year", "primary_genre", "is_franchise"]
    cube = (
        movies.select(
            release_year(),
            primary_genre(),
            is_franchise(),
            "director",
            *_METRIC_COLUMNS,
        )
        .groupBy(*dimensions, "director")
        .agg(*_additive_aggregates(*_METRIC_COLUMNS))
        .cube(*dimensions)
        .agg(
            F.sum("n_movies").alias("n_movies"),
            count_distinct("director").alias("n_directors"),
            F.sum("budget_musd").alias("total_budget_musd"),
            F.sum("revenue_musd").alias("total_revenue_musd"),
            _mean_from_totals("vote_average").alias("mean_rating"),
            grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return cube.select("rolled_up", *cube.columns[:-1])
