"""Historical revenue statistics for each film's director and cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, unix_date, zeroifnull

from filmstrata.network.casts import extract_casts, explode_casts
from filmstrata.operators.columns import require_columns
from filmstrata.operators.skew import hot_keys, join_group_table
from filmstrata.workspace import materialize


def track_records(movies: DataFrame) -> DataFrame:
    """Return each dated film's revenue with the prior mean revenues of its director and cast.

    Only strictly earlier films count, and acting and directing histories are kept separate. The
    cast value is the unweighted mean over the actors who have prior revenue.
    """
    require_columns(
        movies, ["id", "release_date", "revenue_musd", "director"], "track records"
    )
    dated = movies.filter(col("release_date").isNotNull())
    director_credits = dated.select("id", "release_date", "revenue_musd", "director")
    director_stats = _with_prior_stats(
        director_credits.filter(col("director").isNotNull()), "director"
    ).select("id", col("n_prior"), col("prior_mean").alias("director_prior_mean_musd"))
    cast_stats = (
        _with_prior_stats(
            explode_casts(extract_casts(dated, "release_date", "revenue_musd")), "actor"
        )
        .groupBy("id")
        .agg(
            count("*").alias("n_actors"),
            avg("prior_mean").alias("cast_prior_mean_musd"),
        )
    )
    return (
        dated.join(director_stats, "id", "left")
        .join(cast_stats, "id", "left")
        .select(
            "id",
            "revenue_musd",
            zeroifnull("n_prior").alias("director_prior_movies"),
            "director_prior_mean_musd",
            zeroifnull("n_actors").cast("int").alias("n_actors_with_record"),
            "cast_prior_mean_musd",
        )
    )


def _with_prior_stats(credits: DataFrame, person: str) -> DataFrame:
    """Add ``n_prior`` and ``prior_mean``, dropping credits with no prior revenue.

    Credits are partitioned by person in one shuffle. Hot keys are pre-aggregated by day instead.
    """
    is_hot = col(person).isin(hot_keys(credits, person))
    regular_stats = _prior_stats_by_film(credits.filter(~is_hot), person)
    hot_stats = _prior_stats_by_day(credits.filter(is_hot), person)
    return regular_stats.union(hot_stats.select(regular_stats.columns))


def _prior_stats_by_film(credits: DataFrame, person: str) -> DataFrame:
    """Compute prior stats over a per-person window that ends the day before each release."""
    window = Window.partitionBy(person).orderBy(unix_date("release_date"))
    window = window.rangeBetween(Window.unboundedPreceding, -1)
    n_prior = count("revenue_musd").over(window).alias("n_prior")
    prior_mean = avg("revenue_musd").over(window).alias("prior_mean")
    return credits.select("*", n_prior, prior_mean).filter("n_prior > 0")


def _prior_stats_by_day(credits: DataFrame, person: str) -> DataFrame:
    """Compute prior stats from daily totals, limiting each person's window to one row per day."""
    keys = [person, "release_date"]
    daily_totals = credits.groupBy(*keys).agg(
        count("*").alias("n_credits"),
        count("revenue_musd").alias("n_known"),
        F.sum("revenue_musd").alias("total"),
    )
    window = Window.partitionBy(person).orderBy("release_date")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    n_prior = F.sum("n_known").over(window)
    prior_mean = try_divide(F.sum("total").over(window), n_prior).alias("prior_mean")
    stats = daily_totals.select(
        *keys, "n_credits", n_prior.alias("n_prior"), prior_mean
    )
    return join_group_table(
        credits, materialize(stats.filter("n_prior > 0")), keys, "n_credits"
    )
