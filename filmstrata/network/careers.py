"""Per-actor career statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.functions.names import distinct_names
from filmstrata.network.casts import extract_casts, explode_casts
from filmstrata.operators.counting import summarize
from filmstrata.workspace import materialize

# Counters in each sketch row, per actor that could reach the frequency threshold.
_COUNTERS_PER_CANDIDATE = 16
_SKETCH_ROWS = 2


def career_summary(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Aggregate career span, revenue, rating and highest-grossing film per actor.

    Actors with fewer than ``min_movies`` films are excluded.
    """
    revenue = col("revenue_musd")
    aggs = {
        "first_release": F.min("release_date"),
        "last_release": F.max("release_date"),
        "total_revenue_musd": F.sum(revenue),
        "mean_rating": avg("vote_average"),
        "top_movie_id": min_by("id", when(revenue.isNotNull(), struct(-revenue, "id"))),
    }
    roles = explode_casts(
        extract_casts(movies, "release_date", "revenue_musd", "vote_average")
    )
    return summarize(roles, ["actor"], aggs, min_rows=min_movies)


def frequent_actors(movies: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return ``actor, n_movies`` for actors who appear in at least ``min_share`` of all films.

    A count-min sketch, sized by ``min_share`` rather than by actor cardinality, prunes nearly all
    other actors. Only those whose counters all reach the threshold are then counted exactly.
    """
    if min_share <= 0:
        raise ValueError(f"min_share must be above 0, not {min_share}")
    roles = explode_casts(extract_casts(movies))
    cast_size = size(distinct_names(col("cast_names")))
    n_films, n_roles = movies.agg(count("*"), zeroifnull(F.sum(cast_size))).first()
    max_candidates = int(n_roles / max(min_share * n_films, 1)) + 1
    width = _COUNTERS_PER_CANDIDATE * max_candidates
    buckets = [
        row * width + pmod(xxhash64(lit(row), "actor"), lit(width))
        for row in range(_SKETCH_ROWS)
    ]
    is_frequent = try_divide("n_movies", lit(n_films)) >= min_share

    sketch = summarize(roles.select(explode(array(*buckets)).alias("at")), ["at"], {})
    frequent_buckets = materialize(sketch.filter(is_frequent).select("at"))
    for bucket in buckets:
        roles = roles.join(frequent_buckets, bucket == col("at"), "left_semi")
    return summarize(roles, ["actor"], {}).filter(is_frequent)
