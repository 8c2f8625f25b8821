"""Chart datasets, computed on the cluster so that plotting tools receive only what they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from filmstrata.functions.measures import (
    HIT_MULTIPLE,
    is_below_budget_multiple,
    is_franchise,
    primary_genre,
)
from filmstrata.gold.table import with_measures
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import sum_or_zero, summarize
from filmstrata.operators.quantiles import interpolated_quantiles
from filmstrata.operators.top import RankingSpec, top_rows_per_ranking, top_rows

# Bubble area per million dollars of revenue.
BUBBLE_SCALE = 0.15
# Distance from the quartiles to the box plot's outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

_AMOUNT_COLUMNS = ("budget_musd", "revenue_musd")
_QUARTILES = {"q1": 0.25, "median_revenue": 0.5, "q3": 0.75}


def _drop_nulls(movies: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    require_columns(movies, columns, "the chart")
    for name in columns:
        movies = movies.filter(col(name).isNotNull())
    return movies


def revenue_vs_budget(movies: DataFrame, multiple: float = HIT_MULTIPLE) -> DataFrame:
    """Return a point per movie, with the ``multiple`` reference line and the maximum budget."""
    return _drop_nulls(movies, *_AMOUNT_COLUMNS).select(
        "id",
        *_AMOUNT_COLUMNS,
        (col("budget_musd") * multiple).alias("line_revenue_musd"),
        movies.agg(F.max("budget_musd")).scalar().alias("max_budget_musd"),
    )


def filter_below_budget_multiple(
    movies: DataFrame, multiple: float = HIT_MULTIPLE
) -> DataFrame:
    """Return the movies that earned less than ``multiple`` times their budget."""
    below_threshold = with_measures(movies).filter(is_below_budget_multiple(multiple))
    return below_threshold.select("id", "title", *_AMOUNT_COLUMNS, "profit_musd", "roi")


def density_grid(
    movies: DataFrame, budget_step: int = 10, revenue_step: int = 50
) -> DataFrame:
    """Aggregate the :func:`revenue_vs_budget` points into 2D bins keyed by their lower bounds."""

    def get_bin_start(column: str, step: int) -> Column:
        return floor(col(column) / step) * step

    bins = {
        "budget_from_musd": get_bin_start("budget_musd", budget_step),
        "revenue_from_musd": get_bin_start("revenue_musd", revenue_step),
    }
    measures = {
        "n_under_line": count_if(is_below_budget_multiple()),
        "mean_rating": avg("vote_average"),
    }
    return summarize(
        _drop_nulls(movies, *_AMOUNT_COLUMNS).withColumns(bins), list(bins), measures
    )


def sample_points(movies: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a weighted, stratified sample of ``size`` franchise and ``size`` standalone movies.

    Movies with the highest seeded id hash are selected, so the sample is independent of row order.
    """
    points = _drop_nulls(movies, *_AMOUNT_COLUMNS).select(
        "id", is_franchise(), *_AMOUNT_COLUMNS
    )
    id_hash = xxhash64(lit(seed), "id")
    franchise_flag = col("is_franchise")
    specs = {
        "franchise": RankingSpec(when(franchise_flag, id_hash), size),
        "standalone": RankingSpec(when(~franchise_flag, id_hash), size),
    }
    weights = points.groupBy(franchise_flag).agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    sampled = top_rows_per_ranking(points, specs, "draw", "id")
    return sampled.join(weights, "is_franchise").select(*points.columns, "weight")


def popularity_vs_rating(movies: DataFrame) -> DataFrame:
    """Return rating, popularity and revenue per movie; revenue sets bubble size and colour."""
    chart_columns = ["vote_average", "popularity", "revenue_musd"]
    bubble_size = (col("revenue_musd") * BUBBLE_SCALE).alias("bubble_size")
    return _drop_nulls(movies, *chart_columns).select("id", *chart_columns, bubble_size)


def mean_roi_by_genre(movies: DataFrame) -> DataFrame:
    """Return the mean ROI per primary genre in ascending order."""
    movie_roi = _drop_nulls(with_measures(movies), "genres", "roi").select(
        primary_genre(), "roi"
    )
    return summarize(movie_roi, ["primary_genre"], {"mean_roi": avg("roi")}).orderBy(
        "mean_roi"
    )


def most_profitable(movies: DataFrame, length: int = 10) -> DataFrame:
    """Return the top ``length`` movies by profit, with null profits sorted last."""
    profits = with_measures(movies).select("id", "title", "profit_musd")
    return top_rows(profits, [desc_nulls_last("profit_musd"), asc("id")], length)


def top_grossing_directors(movies: DataFrame, length: int = 10) -> DataFrame:
    """Return the top ``length`` directors by total revenue."""
    total = sum_or_zero("revenue_musd").alias("total_revenue_musd")
    totals = _drop_nulls(movies, "director").groupBy("director").agg(total)
    # Round to the nearest dollar so that floating-point summation order cannot break ties.
    return top_rows(
        totals, [F.round("total_revenue_musd", 6).desc(), asc("director")], length
    )


def mean_revenue_by_director(movies: DataFrame) -> DataFrame:
    """Return the mean non-null revenue per director in ascending order, nulls last."""
    mean = avg("revenue_musd").alias("mean_revenue_musd")
    means = _drop_nulls(movies, "director").groupBy("director").agg(mean)
    return means.orderBy(asc_nulls_last("mean_revenue_musd"))


def revenue_boxplot_stats(movies: DataFrame) -> DataFrame:
    """Compute exact revenue quartiles, whiskers and outlier counts by franchise flag."""
    inlier_revenue = when(col("side").isNull(), col("revenue_musd"))
    return (
        _flag_outliers(movies)
        .groupBy("is_franchise", col("n_values").alias("n_movies"), *_QUARTILES)
        .agg(
            least(F.min(inlier_revenue), "q1").alias("whisker_low"),
            greatest(F.max(inlier_revenue), "q3").alias("whisker_high"),
            count("side").alias("n_outliers"),
        )
    )


def revenue_outliers(movies: DataFrame) -> DataFrame:
    """Return the outliers counted by :func:`revenue_boxplot_stats`; ``side`` is low or high."""
    outliers = _flag_outliers(movies).filter(col("side").isNotNull())
    return outliers.select("id", "title", "is_franchise", "revenue_musd", "side")


def _flag_outliers(movies: DataFrame) -> DataFrame:
    """Add group quartiles and an outlier ``side`` (null for inliers) to movies with revenue."""
    with_revenue = _drop_nulls(movies, "revenue_musd").withColumn(
        "is_franchise", is_franchise()
    )
    quartiles = interpolated_quantiles(
        with_revenue, "revenue_musd", ["is_franchise"], _QUARTILES
    )
    revenue = col("revenue_musd")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = IQR_MULTIPLIER * (q3 - q1)
    side = when(revenue < q1 - iqr_margin, "low").when(
        revenue > q3 + iqr_margin, "high"
    )
    return with_revenue.join(broadcast(quartiles), "is_franchise").withColumn(
        "side", side
    )
