"""Exact global ranks, correlations and regressions over the catalogue's measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    regr_count,
    regr_intercept,
    regr_r2,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from filmstrata.functions.measures import (
    has_rankable_budget,
    has_rankable_rating,
    primary_genre,
    roi,
    whole_dollars,
)
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import summarize
from filmstrata.operators.ranks import competition_ranks, count_greater_and_equal
from filmstrata.workspace import materialize

CORRELATED_MEASURES = ("budget_musd", "popularity", "revenue_musd", "vote_average")


def film_ranks(movies: DataFrame) -> DataFrame:
    """Rank every movie by revenue, ROI, rating and popularity. Ranks are null where ineligible."""
    require_columns(
        movies, ["id", "vote_count", *CORRELATED_MEASURES], "ranking all films"
    )
    measures = {
        "revenue_rank": col("revenue_musd"),
        "roi_rank": when(has_rankable_budget(), roi()),
        "rating_rank": when(has_rankable_rating(), col("vote_average")),
        "popularity_rank": col("popularity"),
    }
    unranked = movies.filter(coalesce(*measures.values()).isNull()).select("id")
    return competition_ranks(movies, "id", measures).unionByName(
        unranked, allowMissingColumns=True
    )


def director_rank_shifts(movies: DataFrame) -> DataFrame:
    """Rank directors by total and mean revenue, summing whole dollars so that ties are exact."""
    require_columns(movies, ["director", "revenue_musd"], "ranking directors")
    total = F.sum(whole_dollars(col("revenue_musd")).cast("bigint"))
    measures = {"total_revenue_usd": total, "mean_revenue_usd": total / count("*")}
    with_revenue = movies.filter(col("revenue_musd").isNotNull())
    directors = materialize(summarize(with_revenue, ["director"], measures))
    by_total = competition_ranks(
        directors, "director", {"total_rank": col("total_revenue_usd")}
    )
    by_mean = competition_ranks(
        directors, "director", {"mean_rank": col("mean_revenue_usd")}
    )
    return (
        directors.join(by_total, "director")
        .join(by_mean, "director")
        .withColumn("places_gained", col("total_rank") - col("mean_rank"))
    )


def correlations(
    movies: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of measures.

    Nulls are excluded pairwise, so a value has a separate rank for each pair. All ranks come from
    a single sort per measure, by counting only the rows where the other measure is non-null.
    """
    require_columns(movies, ["id", *measures], "correlating measures")
    rank_counts = count_greater_and_equal(
        movies,
        "id",
        measures={name: col(name) for name in measures},
        rivals={f"with_{name}": col(name).isNotNull() for name in measures},
    )

    def pivot(measure: str, column: Column) -> Column:
        return F.max(when(col("measure") == measure, column))

    def mean_rank(other: str) -> Column:
        return col(f"with_{other}_above") + (col(f"with_{other}_tied") + 1) / 2

    pivoted = rank_counts.groupBy("id").agg(
        *[pivot(name, col("value")).alias(name) for name in measures],
        *[
            pivot(a, mean_rank(b)).alias(f"{a}_among_{b}")
            for a, b in permutations(measures, 2)
        ],
    )

    def correlate_pair(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            regr_count(a, b).alias("n_movies"),
            _pearson(a, b).alias("pearson"),
            _pearson(f"{a}_among_{b}", f"{b}_among_{a}").alias("spearman"),
        )

    pairs = array(*[correlate_pair(a, b) for a, b in combinations(sorted(measures), 2)])
    return pivoted.agg(pairs.alias("pairs")).select(inline("pairs"))


def _pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Constant columns are detected by comparing min and max. Variance is unreliable for this because
    merging partial aggregates introduces floating-point error.
    """

    def varies(name: str, other: str) -> Column:
        paired = when(col(other).isNotNull(), col(name))
        return F.min(paired) < F.max(paired)

    coefficient = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(varies(x, y) & varies(y, x), coefficient)


def fit_revenue_regressions(movies: DataFrame, min_movies: int = 3) -> DataFrame:
    """Fit a least-squares regression of log revenue on log budget for each primary genre."""
    require_columns(
        movies, ["genres", "budget_musd", "revenue_musd"], "fitting revenue to budget"
    )
    points = movies.filter("budget_musd > 0 AND revenue_musd > 0").select(
        primary_genre(), log("budget_musd").alias("x"), log("revenue_musd").alias("y")
    )
    measures = {
        "intercept": regr_intercept("y", "x"),
        "slope": regr_slope("y", "x"),
        "r_squared": regr_r2("y", "x"),
        "varies": (F.min("x") < F.max("x")) & (F.min("y") < F.max("y")),
    }
    fits = summarize(points, ["primary_genre"], measures, min_rows=min_movies)
    return fits.filter("varies").drop("varies")
