"""Derive each film's history from its repeated fetches.

A frequently polled film can be a hot key with a large share of all bundles. To limit skew, no
window spans all of a film's fetches: they are pre-aggregated by month or week, and per-film
windows run only over those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    timestamp_seconds,
    when,
)

from filmstrata.bronze.compaction import add_fetch_month
from filmstrata.functions.measures import to_millions
from filmstrata.functions.utc import SECONDS_PER_DAY, month_of_epoch
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import sum_or_zero
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.operators.top import top_rows_per_group
from filmstrata.schemas import BUNDLE
from filmstrata.silver.catalogue import is_released

STALE_AFTER_DAYS = 90

_FETCH_WITH_DETAILS = ("movie_id", "fetched_at", "movie")
_SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def status_periods(bundles: DataFrame) -> DataFrame:
    """Build each id's SCD Type 2 production status history, with versions and validity intervals.

    Runs of the same status are detected within each week, which holds at most one distinct fetch
    per second, and are then merged across week boundaries where the status is unchanged.
    """
    require_columns(bundles, _FETCH_WITH_DETAILS, "building the status history")
    fetches = (
        bundles.filter(col("movie").isNotNull())
        .select("movie_id", "fetched_at", "movie.status")
        .distinct()
        .withColumn("week", floor(col("fetched_at") / _SECONDS_PER_WEEK))
    )
    week_window = Window.partitionBy("movie_id", "week").orderBy("fetched_at")
    is_run_start = (row_number().over(week_window) == 1) | ~col("status").eqNullSafe(
        lag("status").over(week_window)
    )
    runs = (
        fetches.withColumns(
            {"starts": is_run_start, "next_at": lead("fetched_at").over(week_window)}
        )
        .withColumn("run_no", count_if("starts").over(week_window))
        .groupBy("movie_id", "week", "run_no", "status")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_at", "fetched_at").alias("valid_to"),
            count("*").alias("n_fetches"),
        )
    )
    return (
        runs.join(_compute_week_boundaries(runs), ["movie_id", "week"])
        .groupBy(
            "movie_id",
            (col("runs_before") + col("run_no")).alias("version_no"),
            "status",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_week_from"), "week").alias("valid_to"),
            F.sum("n_fetches").alias("n_fetches"),
        )
    )


def _compute_week_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the run number offset and the next week's first fetch time for each id and week."""
    weeks = runs.groupBy("movie_id", "week").agg(
        count("*").alias("n_runs"),
        F.min("valid_from").alias("week_from"),
        min_by("status", "run_no").alias("first_status"),
        max_by("status", "run_no").alias("last_status"),
    )
    movie_window = Window.partitionBy("movie_id").orderBy("week")
    is_continuation = (row_number().over(movie_window) > 1) & col(
        "first_status"
    ).eqNullSafe(lag("last_status").over(movie_window))
    return weeks.withColumn(
        "n_new", col("n_runs") - is_continuation.cast("int")
    ).select(
        "movie_id",
        "week",
        (F.sum("n_new").over(movie_window) - col("n_runs")).alias("runs_before"),
        lead("week_from").over(movie_window).alias("next_week_from"),
    )


def month_end_states(bundles: DataFrame) -> DataFrame:
    """Compute summary metrics as of the end of each month that has a fetch.

    An id's last bundle in a month is valid until the month of its next one. Ids are aggregated by
    validity interval first, so forward-filling explodes a few totals instead of every film.
    """
    require_columns(bundles, _FETCH_WITH_DETAILS, "rebuilding month-end figures")
    released = is_released("movie.status")
    fetches = add_fetch_month(bundles.filter(col("movie").isNotNull())).select(
        "movie_id",
        "fetch_month",
        "fetched_at",
        released.alias("released"),
        when(released, col("movie.revenue")).alias("revenue"),
        when(released, col("movie.vote_count")).alias("votes"),
    )
    next_month = lead("fetch_month").over(
        Window.partitionBy("movie_id").orderBy("fetch_month")
    )
    interval_totals = (
        latest_per_key(fetches, ["movie_id", "fetch_month"], ["fetched_at"])
        .withColumn("last_month", add_months(next_month, -1))
        .groupBy(col("fetch_month").alias("first_month"), "last_month")
        .agg(
            count("*").alias("n_movies"),
            count_if("released").alias("n_released"),
            F.sum("revenue").alias("revenue"),
            F.sum("votes").alias("votes"),
        )
    )
    final_month = bundles.agg(month_of_epoch(F.max("fetched_at"))).scalar()
    months = sequence("first_month", "last_month", expr("INTERVAL 1 MONTH"))
    return (
        interval_totals.withColumn("last_month", coalesce("last_month", final_month))
        .withColumn("fetch_month", explode(months))
        .groupBy("fetch_month")
        .agg(
            F.sum("n_movies").alias("n_movies"),
            F.sum("n_released").alias("n_released"),
            to_millions(sum_or_zero("revenue")).alias("total_revenue_musd"),
            sum_or_zero("votes").alias("total_votes"),
            F.max("first_month").alias("last_fetched"),
        )
        .filter(col("last_fetched") == col("fetch_month"))
        .drop("last_fetched")
    )


def top_vote_gains(bundles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` ids that gained the most votes in each month.

    The deltas between fetches sum to the month's last count minus the last count before the
    month, or minus its first count if the id is new, so intermediate fetches need no sorting.
    """
    require_columns(bundles, _FETCH_WITH_DETAILS, "ranking vote gains")
    votes = col("movie.vote_count")
    monthly_votes = (
        add_fetch_month(bundles.filter(votes.isNotNull()))
        .groupBy("movie_id", "fetch_month")
        .agg(
            min_by(votes, "fetched_at").alias("opening"),
            max_by(votes, "fetched_at").alias("closing"),
        )
    )
    prev_closing = lag("closing").over(
        Window.partitionBy("movie_id").orderBy("fetch_month")
    )
    gains = monthly_votes.withColumn(
        "vote_gain", col("closing") - coalesce(prev_closing, "opening")
    )
    top_gains = top_rows_per_group(
        gains.filter(col("vote_gain") > 0),
        ["fetch_month"],
        [desc("vote_gain"), asc("movie_id")],
        top_n,
    )
    return top_gains.select("fetch_month", "place", "movie_id", "vote_gain")


def films_to_refetch(
    bundles: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return the ids whose latest bundle is incomplete, unreleased or stale, with the ``reason``.

    Age is relative to the table's latest fetch, not wall-clock time, so reruns are deterministic.
    """
    require_columns(bundles, BUNDLE.names, "listing films to refetch")
    issue = (
        when(col("movie").isNull(), "no_details")
        .when(col("credits").isNull(), "no_credits")
        .when(~is_released("movie.status"), "unreleased")
    )
    latest = bundles.groupBy("movie_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        max_by(issue, "fetched_at").alias("reason"),
    )
    age = bundles.agg(F.max("fetched_at")).scalar() - col("last_fetched_at")
    reason = coalesce("reason", when(age > stale_after_days * SECONDS_PER_DAY, "stale"))
    return latest.withColumn("reason", reason).filter(col("reason").isNotNull())


def as_requests(candidates: DataFrame) -> DataFrame:
    """Convert :func:`films_to_refetch` rows to requests timestamped just after the last fetch."""
    return candidates.withColumn(
        "requested_at", timestamp_seconds(col("last_fetched_at") + 1)
    )


def id_redirects(bundles: DataFrame) -> DataFrame:
    """Return the requested ids that redirect, based on their latest response with a film id."""
    require_columns(bundles, _FETCH_WITH_DETAILS, "finding retired ids")
    responses = bundles.filter(col("movie.id").isNotNull()).select(
        "movie_id",
        col("movie.id").alias("current_id"),
        col("fetched_at").alias("seen_at"),
    )
    return latest_per_key(responses, ["movie_id"], ["seen_at"]).filter(
        "movie_id != current_id"
    )
