"""Degrees of separation from a source actor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from filmstrata.network.casts import build_cast_graph, extract_casts
from filmstrata.operators.paths import shortest_distances
from filmstrata.operators.skew import HOT_KEY_ROWS
from filmstrata.workspace import keeps_only_its_result, materialize


@keeps_only_its_result
def degrees_of_separation(
    movies: DataFrame, star: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return each actor's ``distance`` from ``star`` and their lowest-id film on a shortest path.

    The search runs on the bipartite film-actor graph, so it never generates actor pairs. It visits
    only actors who connect films; every actor's distance is then derived from their nearest film.
    """
    films = materialize(
        extract_casts(movies).withColumn("node", -1 - monotonically_increasing_id())
    )
    graph = build_cast_graph(films)
    source = graph.actors.filter(col("actor") == star).first()
    if source is None:
        return graph.actors.selectExpr(
            "actor", "int(NULL) distance", "bigint(NULL) via_movie_id"
        )

    is_source = col("actor_no") == source.actor_no
    n_movies = col("n_movies")
    # Deduplicate actors who appear only in the same two films; one is enough to connect them.
    bridges = (
        graph.links.filter((n_movies == 2) & ~is_source)
        .groupBy("actor_no")
        .agg(F.min("node").alias("one"), F.max("node").alias("other"))
        .groupBy("one", "other")
        .agg(F.min("actor_no").alias("actor_no"))
        .select("actor_no", explode(array("one", "other")))
    )
    edges = (
        graph.links.filter((n_movies > 2) | is_source)
        .select("actor_no", "node")
        .union(bridges)
    )
    distances = shortest_distances(
        materialize(edges.toDF("a", "b")), source.actor_no, hot_key_rows
    )

    nearest_films = (
        graph.links.filter(~is_source)
        .join(distances, "node")
        .groupBy("actor_no")
        .agg(F.min(struct("distance", "id")).alias("film"))
    )
    n_hops = when(is_source, 0).otherwise(expr("(film.distance + 1) DIV 2"))
    return graph.actors.join(nearest_films, "actor_no", "left").select(
        "actor",
        n_hops.cast("int").alias("distance"),
        col("film.id").alias("via_movie_id"),
    )
