"""Mergeable sketches of bounded size, for aggregating any set of periods without a rescan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    format_string,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
    zeroifnull,
)

from filmstrata.bronze.compaction import add_fetch_month
from filmstrata.functions.measures import release_year
from filmstrata.operators.columns import require_columns
from filmstrata.session import task_group

# A KLL sketch of this size has a rank error well under 1%.
QUANTILE_SKETCH_SIZE = 800
# A theta sketch with 2^14 entries has a standard error of 0.8% and is exact below that cardinality.
DISTINCT_SKETCH_BITS = 14


def _group_by_period_and_task_group(df: DataFrame, period: Column | str) -> GroupedData:
    return df.withColumn("_task_group", task_group()).groupBy(period, "_task_group")


def _explode_period_and_total(period: Column) -> Column:
    return explode(array(period, lit("all")))


def yearly_revenue_sketches(movies: DataFrame) -> DataFrame:
    """Build yearly quantile sketches of non-null revenue: ``release_year, n_movies, revenues``."""
    require_columns(movies, ["release_date", "revenue_musd"], "sketching revenue")
    eligible = movies.filter("release_date IS NOT NULL AND revenue_musd IS NOT NULL")
    partial_sketches = _group_by_period_and_task_group(eligible, release_year()).agg(
        count("*").alias("n_movies"),
        kll_sketch_agg_double("revenue_musd", QUANTILE_SKETCH_SIZE).alias("revenues"),
    )
    return _merge_revenue_sketches(partial_sketches, "release_year")


def revenue_quartiles(sketches: DataFrame) -> DataFrame:
    """Estimate quartiles per decade and overall (``all``) from :func:`yearly_revenue_sketches`."""
    decade = (floor(col("release_year") / 10) * 10).cast("string")
    periods = sketches.withColumn("period", _explode_period_and_total(decade))
    quartiles = {"q1": 0.25, "median_revenue": 0.5, "q3": 0.75}
    estimates = [
        kll_sketch_get_quantile_double("revenues", lit(fraction)).alias(name)
        for name, fraction in quartiles.items()
    ]
    return _merge_revenue_sketches(periods, "period").select(
        "period", "n_movies", *estimates
    )


def _merge_revenue_sketches(sketches: DataFrame, key: str) -> DataFrame:
    return sketches.groupBy(key).agg(
        F.sum("n_movies").alias("n_movies"),
        kll_merge_agg_double("revenues", QUANTILE_SKETCH_SIZE).alias("revenues"),
    )


def monthly_distinct_sketches(bundles: DataFrame) -> DataFrame:
    """Build distinct-count sketches per fetch month: ``fetch_month, n_rows, movies, people``."""
    require_columns(bundles, ["movie_id", "fetched_at", "credits"], "sketching fetches")
    person_ids = concat(
        coalesce("credits.cast.id", array()), coalesce("credits.crew.id", array())
    )
    exploded = add_fetch_month(bundles).select(
        "fetch_month", "movie_id", posexplode_outer(person_ids).alias("at", "person_id")
    )
    first_row_movie_id = when(zeroifnull("at") == 0, col("movie_id"))
    partial_sketches = _group_by_period_and_task_group(exploded, "fetch_month").agg(
        count(first_row_movie_id).alias("n_rows"),
        theta_sketch_agg(first_row_movie_id, DISTINCT_SKETCH_BITS).alias("movies"),
        theta_sketch_agg("person_id", DISTINCT_SKETCH_BITS).alias("people"),
    )
    return _merge_distinct_sketches(partial_sketches, "fetch_month")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct movies and people per month and overall (``all``).

    ``sketches`` is the output of :func:`monthly_distinct_sketches`.
    """
    month = format_string("%04d-%02d", year("fetch_month"), F.month("fetch_month"))
    periods = sketches.withColumn("period", _explode_period_and_total(month))
    default_total = sketches.sparkSession.sql("SELECT 'all' AS period, 0L AS n_rows")
    periods = periods.unionByName(default_total, allowMissingColumns=True)
    return _merge_distinct_sketches(periods, "period").select(
        "period",
        "n_rows",
        theta_sketch_estimate("movies").alias("approx_movies"),
        theta_sketch_estimate("people").alias("approx_people"),
    )


def _merge_distinct_sketches(sketches: DataFrame, key: str) -> DataFrame:
    return sketches.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"),
        theta_union_agg("movies", DISTINCT_SKETCH_BITS).alias("movies"),
        theta_union_agg("people", DISTINCT_SKETCH_BITS).alias("people"),
    )
