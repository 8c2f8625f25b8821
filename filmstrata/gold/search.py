"""Search by genre, actor and director. Matching ignores case and does not trim whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    zeroifnull,
)

from filmstrata.functions.names import contains_name, contains_ignore_case, pieces
from filmstrata.operators.columns import require_columns, stack_columns
from filmstrata.operators.ordering import number_rows
from filmstrata.operators.skew import hot_keys, salted_join
from filmstrata.operators.top import top_rows_per_group
from filmstrata.workspace import materialize

# Director searches are indexed by the leading character n-gram of the search text.
_NGRAM_LENGTH = 3
# Broadcast threshold for saved searches, in characters of serialised conditions.
MAX_BROADCAST_CHARS = 2**24


@dataclass(frozen=True)
class SearchCriteria:
    """Filters combined with AND. Genres and actor match full names; director is a substring."""

    genres: Sequence[str] = ()
    actor: str | None = None
    director_text: str | None = None
    min_votes: int | None = None

    def conditions(self) -> list[tuple[str, Column]]:
        """Return a ``(column name, predicate)`` pair for each filter."""
        filters = [
            ("genres", contains_name(col("genres"), genre)) for genre in self.genres
        ]
        if self.min_votes is not None:
            filters.append(("vote_count", col("vote_count") >= self.min_votes))
        if self.director_text is not None:
            filters.append(
                ("director", contains_ignore_case(col("director"), self.director_text))
            )
        if self.actor is not None:
            filters.append(("cast_names", contains_name(col("cast_names"), self.actor)))
        return filters


def order_by_rating_desc() -> list[Column]:
    """Return sort keys for descending rating, then vote count, with nulls last."""
    return [desc_nulls_last("vote_average"), desc_nulls_last("vote_count"), asc("id")]


def order_by_runtime_asc() -> list[Column]:
    """Return sort keys for ascending runtime, with nulls first."""
    return [asc_nulls_first("runtime"), asc("id")]


def find_films(
    movies: DataFrame,
    criteria: SearchCriteria,
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``place`` and ``columns`` for all matching movies.

    ``order`` must reference only ``columns`` and must not produce ties.
    """
    conditions = criteria.conditions()
    require_columns(movies, [*columns, *(name for name, _ in conditions)], "the search")
    for _, condition in conditions:
        movies = movies.filter(condition)
    # Sorting scans its input twice, so materialize the matches to avoid rescanning the catalogue.
    return number_rows(materialize(movies.select(*columns)), order)


def run_saved_searches(
    movies: DataFrame, searches: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top-rated matches and the total match count for each saved search.

    To avoid a cross join, each search is indexed by one join key that every match must have, taken
    from its most selective condition. A movie is only compared with searches that share a key.
    """
    result_cols = ["id", "title", "vote_average", "vote_count"]
    require_columns(
        movies, [*result_cols, "genres", "cast_names", "director"], "saved searches"
    )
    normalized = movies.select(
        *result_cols,
        pieces(lower("genres")).alias("genres"),
        lower("director").alias("director"),
        "cast_names",
    )
    n_missing_genres = array_size(array_except("other_genres", "genres"))
    has_genres = (size("other_genres") == 0) | (n_missing_genres == 0)
    has_director = col("text").isNull() | col("director").contains(col("text"))
    has_min_votes = col("min_votes").isNull() | (col("vote_count") >= col("min_votes"))
    join_key = concat_ws(":", "kind", "key")
    keyed_movies = (
        normalized.select("*", stack_columns(_film_join_keys(), "kind", "keys"))
        .withColumn("key", explode(array_distinct("keys")))
        .select(*result_cols, "genres", "director", join_key.alias("label"))
    )
    search_index = (
        _index_searches(searches).withColumn("label", join_key).drop("kind", "key")
    )
    n_chars = search_index.agg(
        zeroifnull(F.sum(F.length(to_json(struct("*")))))
    ).first()[0]
    if n_chars <= MAX_BROADCAST_CHARS:
        candidates = keyed_movies.join(broadcast(search_index), "label")
    else:
        candidates = salted_join(
            keyed_movies, search_index, "label", hot_keys(keyed_movies, "label")
        )
    filtered = candidates.filter(has_min_votes & has_director & has_genres)
    matches = materialize(filtered.select("search_id", *result_cols))
    match_counts = matches.groupBy("search_id").agg(count("*").alias("n_matches"))
    top_matches = top_rows_per_group(
        matches, ["search_id"], order_by_rating_desc(), length
    )
    return top_matches.join(match_counts, "search_id").select(
        "search_id", "place", "id", "title", "vote_average", "n_matches"
    )


def _index_searches(searches: DataFrame) -> DataFrame:
    """Return each search's join key and residual filters. An actor, if given, is always the key."""
    genres = coalesce(transform(array_compact("genres"), lower), array())
    text = lower("director_text")
    prefix = when(F.length(text) >= _NGRAM_LENGTH, substring(text, 1, _NGRAM_LENGTH))
    keys_by_priority = {
        "actor": lower("actor"),
        "director": prefix,
        "genre": get(genres, 0),
        "any": lit(""),
    }
    kind = coalesce(
        *[when(key.isNotNull(), name) for name, key in keys_by_priority.items()]
    )
    key = coalesce(*keys_by_priority.values())
    other_genres = when(kind == "genre", array_remove(genres, key)).otherwise(genres)
    return searches.select(
        "search_id", kind, key, other_genres, text, "min_votes"
    ).toDF("search_id", "kind", "key", "other_genres", "text", "min_votes")


def _film_join_keys() -> dict[str, Column]:
    ngram_pattern = lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))")
    return {
        "actor": pieces(lower("cast_names")),
        "director": regexp_extract_all("director", ngram_pattern),
        "genre": col("genres"),
        "any": array(lit("")),
    }
