"""Cast extraction and the film-actor graph. Actors are non-blank cast names, matched exactly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, monotonically_increasing_id

from filmstrata.functions.names import distinct_names
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import summarize
from filmstrata.operators.skew import join_group_table
from filmstrata.workspace import materialize


def extract_casts(movies: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``columns`` and an array of distinct ``actors`` for films with a cast."""
    require_columns(movies, ["id", "cast_names", *columns], "reading casts")
    with_cast = movies.filter(col("cast_names").rlike("[^ |]"))
    return with_cast.select(
        "id", *columns, distinct_names(col("cast_names")).alias("actors")
    )


def explode_casts(film_casts: DataFrame) -> DataFrame:
    """Explode the output of :func:`extract_casts` to one row per film and ``actor``."""
    # Casts are never empty. explode_outer only stops Spark from inferring a non-empty filter
    # that would split the names a second time.
    return film_casts.withColumn("actor", explode_outer("actors")).drop("actors")


@dataclass(frozen=True)
class CastGraph:
    """Materialized film-actor graph with numeric actor ids, which are cheaper to shuffle.

    ``actors`` has ``actor, actor_no, n_movies``. ``links`` has a row per film and actor, with the
    film's columns, ``actor_no`` and ``n_movies``.
    """

    actors: DataFrame
    links: DataFrame


def build_cast_graph(film_casts: DataFrame, min_movies: int = 1) -> CastGraph:
    """Build the graph of actors in at least ``min_movies`` films from :func:`extract_casts`."""
    roles = explode_casts(film_casts)
    film_counts = summarize(roles, ["actor"], {}, min_rows=min_movies)
    actors = materialize(
        film_counts.withColumn("actor_no", monotonically_increasing_id())
    )
    links = join_group_table(roles, actors, ["actor"], "n_movies").drop("actor")
    return CastGraph(actors, materialize(links))
