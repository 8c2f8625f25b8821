"""Full cast and crew credits; the catalogue keeps only the leading cast and one director."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from filmstrata.functions.cleaning import blank_to_null
from filmstrata.functions.credits import credit_columns
from filmstrata.operators.columns import require_columns
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.schemas import BUNDLE


def backfill_credits(bundles: DataFrame) -> DataFrame:
    """Combine each id's latest details with its latest credits, which may be from another fetch.

    Both are selected in one aggregation, which avoids join fan-out on repeated fetches.
    """
    require_columns(bundles, BUNDLE.names, "backfilling credits")
    credit_exprs = credit_columns(col("credits"))
    fetches = bundles.select(
        "movie_id",
        "movie.title",
        when(col("movie").isNotNull(), col("fetched_at")).alias("details_at"),
        when(col("credits").isNotNull(), col("fetched_at")).alias("credits_at"),
        struct(*[value.alias(name) for name, value in credit_exprs.items()]).alias(
            "facts"
        ),
    )
    return (
        fetches.groupBy("movie_id")
        .agg(
            max_by("title", "details_at").alias("title"),
            F.max("details_at").alias("details_at"),
            F.max("credits_at").alias("credits_at"),
            max_by("facts", "credits_at").alias("facts"),
        )
        .filter(col("details_at").isNotNull())
        .select("movie_id", "title", "details_at", "credits_at", "facts.*")
        .withColumns(
            {name: blank_to_null(col(name)) for name in ("director", "cast_names")}
        )
    )


def unnest_credits(bundles: DataFrame) -> DataFrame:
    """Explode each id's latest credits into one row per cast or crew entry, with its position."""
    require_columns(bundles, ["movie_id", "fetched_at", "credits"], "unnesting credits")
    fetched_credits = bundles.filter(col("credits").isNotNull()).select(
        "movie_id", "fetched_at", "credits.cast", "credits.crew"
    )

    def build_credit_array(
        credit_type: str, role_field: str, has_billing: bool
    ) -> Column:
        def build_credit(entry: Column, position: Column) -> Column:
            row = struct(
                lit(credit_type).alias("credit_type"),
                (position + 1).alias("entry_no"),
                entry["id"].alias("person_id"),
                entry["name"].alias("person_name"),
                entry[role_field].alias("role_name"),
                (entry["order"] if has_billing else lit(None))
                .cast("int")
                .alias("billing"),
            )
            return when(entry.isNotNull(), row)

        return coalesce(array_compact(transform(credit_type, build_credit)), array())

    all_credits = concat(
        build_credit_array("cast", role_field="character", has_billing=True),
        build_credit_array("crew", role_field="job", has_billing=False),
    )
    latest = latest_per_key(fetched_credits, ["movie_id"], ["fetched_at"])
    return latest.select("movie_id", inline(all_credits))
