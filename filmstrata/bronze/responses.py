"""Assemble logged API responses into raw bundles and report on call outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    json_array_length,
    lit,
    struct,
    unix_seconds,
    when,
)

from filmstrata.functions.json_text import (
    is_filled_json_object,
    is_json_object,
    top_level_fields,
)
from filmstrata.functions.utc import date_of_instant
from filmstrata.operators.columns import require_columns
from filmstrata.operators.membership import bloom_prefilter
from filmstrata.operators.skew import hot_keys, salted_join, with_group_totals
from filmstrata.workspace import materialize

FIRST_ERROR_STATUS = 400
NOT_FOUND = 404
RATE_LIMITED = 429

_RESPONSE_COLUMNS = ("fetch_id", "movie_id", "received_at", "body")


def has_usable_details() -> Column:
    """Check whether a details call succeeded and returned a non-empty JSON object."""
    return (col("http_status") < FIRST_ERROR_STATUS) & is_filled_json_object(
        col("body")
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a non-error HTTP status, without validating bodies or deduplicating."""
    require_columns(responses, [*_RESPONSE_COLUMNS, "http_status"], "reading responses")
    return responses.filter(col("http_status") < FIRST_ERROR_STATUS).select(
        *_RESPONSE_COLUMNS
    )


def assemble_bundles(
    details: DataFrame,
    credits: DataFrame,
    requested_ids: DataFrame | None = None,
    after: str | None = None,
) -> DataFrame:
    """Combine each film's earliest usable details with the credits from the same fetch, if any.

    Returns ``movie_id, fetch_id, fetched_at, movie, credits``, the last two as raw response text.
    ``requested_ids`` is a materialized table of distinct ``movie_id`` values to restrict the result
    to. ``after`` names an epoch-seconds column in it; only details from a later second are used.

    Fetches are selected on a narrow projection, so only their bodies are shuffled, and only once.
    """
    earliest_fetches = materialize(
        _get_earliest_fetches(
            filter_successful_responses(details), requested_ids, after
        )
    )
    bodies = (
        filter_successful_responses(details)
        .select("fetch_id", col("body").alias("movie"))
        .unionByName(
            filter_successful_responses(credits).select(
                "fetch_id", col("body").alias("credits")
            ),
            allowMissingColumns=True,
        )
    )
    bodies_by_fetch = (
        bloom_prefilter(bodies, earliest_fetches, "fetch_id")
        .groupBy("fetch_id")
        .agg(
            *[
                first(name, ignorenulls=True).alias(name)
                for name in ("movie", "credits")
            ]
        )
    )
    valid_credits = when(is_json_object(col("credits")), col("credits"))
    bundles = earliest_fetches.join(bodies_by_fetch, "fetch_id")
    return bundles.select(
        *earliest_fetches.columns, "movie", valid_credits.alias("credits")
    )


def _get_earliest_fetches(
    responses: DataFrame, requested_ids: DataFrame | None, after: str | None
) -> DataFrame:
    """Return ``movie_id, fetch_id, fetched_at`` for each film's earliest usable fetch.

    Responses are prefiltered to the requested films before parsing.
    """
    if requested_ids is not None:
        responses = bloom_prefilter(responses, requested_ids, "movie_id")
    sort_key = when(
        is_filled_json_object(col("body")), struct("received_at", "fetch_id")
    )
    candidates = responses.select("movie_id", sort_key.alias("turn"))
    fetched_at = unix_seconds("turn.received_at")
    if after:
        candidates = salted_join(
            candidates, requested_ids, "movie_id", hot_keys(responses, "movie_id")
        )
        candidates = candidates.filter(fetched_at > col(after))
    earliest = candidates.groupBy("movie_id").agg(F.min("turn").alias("turn")).dropna()
    if requested_ids is not None:
        earliest = earliest.join(requested_ids, "movie_id", "left_semi")
    return earliest.select("movie_id", "turn.fetch_id", fetched_at.alias("fetched_at"))


def describe_bundles(raw_bundles: DataFrame) -> DataFrame:
    """Extract the title, cast size and crew size of each bundle from :func:`assemble_bundles`."""
    parsed = raw_bundles.withColumn(
        "_lists", top_level_fields(col("credits"), "cast", "crew")
    )
    return parsed.select(
        "movie_id",
        "fetch_id",
        "fetched_at",
        top_level_fields(col("movie"), "title")["title"].alias("title"),
        col("credits").isNotNull().alias("has_credits"),
        json_array_length("_lists.cast").alias("cast_size"),
        json_array_length("_lists.crew").alias("crew_size"),
    )


def count_daily_outcomes(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Count deduplicated calls and distinct films per UTC day, endpoint and outcome."""
    status = col("http_status")
    outcome = (
        when(status.isNull() & (col("failure") == "timeout"), "timeout")
        .when(status.isNull(), "connection")
        .when(status == NOT_FOUND, "not_found")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(is_filled_json_object(col("body")), "ok")
        .otherwise("bad_body")
    )

    def classify_calls(responses: DataFrame, endpoint: str) -> DataFrame:
        return responses.select(
            date_of_instant(col("received_at")).alias("fetch_date"),
            lit(endpoint).alias("endpoint"),
            outcome.alias("outcome"),
            "fetch_id",
            "movie_id",
        )

    return (
        classify_calls(details, "details")
        .union(classify_calls(credits, "credits"))
        .distinct()
        .groupBy("fetch_date", "endpoint", "outcome")
        .agg(count("*").alias("n_calls"), count_distinct("movie_id").alias("n_movies"))
    )


def count_films_by_attempts(details: DataFrame) -> DataFrame:
    """Count films by attempts up to the first usable response, or total attempts if all failed."""
    require_columns(details, [*_RESPONSE_COLUMNS, "http_status"], "counting attempts")
    is_usable = has_usable_details().alias("usable")
    calls = materialize(
        details.select("movie_id", "received_at", "fetch_id", is_usable).distinct()
    )
    sort_key = struct("received_at", "fetch_id")
    first_success = {"first_success": F.min(when(col("usable"), sort_key))}
    return (
        with_group_totals(calls, ["movie_id"], first_success)
        .withColumn("succeeded", col("first_success").isNotNull())
        .filter(~col("succeeded") | (sort_key <= col("first_success")))
        .groupBy("movie_id", "succeeded")
        .agg(count("*").alias("n_attempts"))
        .groupBy("succeeded", "n_attempts")
        .agg(count("*").alias("n_movies"))
    )
