"""Actor PageRank on the bipartite film-actor graph, using an actor-film-actor random walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from filmstrata.network.casts import build_cast_graph, extract_casts
from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import materialize

DAMPING = 0.85
ITERATIONS = 20
# Actors with more films than this are sharded across several tasks.
FILMS_PER_SHARD = 50_000

_CHECKPOINT_INTERVAL = 4


def actor_scores(
    movies: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    films_per_shard: int = FILMS_PER_SHARD,
) -> DataFrame:
    """Compute PageRank and return ``actor, n_movies, score``; the scores sum to 1.

    Adjacency lists with numeric ids are partitioned and cached once, by actor and by film, so each
    iteration shuffles only partial sums. Scores are checkpointed every few iterations, which bounds
    both the plan size and the recomputation after an executor is lost.
    """
    graph = build_cast_graph(extract_casts(movies))
    actors = graph.actors
    n_actors, max_films = actors.agg(count("*"), zeroifnull(F.max("n_movies"))).first()
    uniform_score = 1.0 / max(n_actors, 1)

    n_shards = ceil(col("n_movies") / films_per_shard)
    actor_key = ["actor_no", "shard"] if max_films > films_per_shard else ["actor_no"]
    links = graph.links.withColumn("shard", pmod(xxhash64("id"), n_shards))
    films_by_actor = _cache_adjacency_lists(links, actor_key, "id")
    actors_by_film = _cache_adjacency_lists(links, ["id"], "actor_no")

    try:
        scores = actors.select(
            "actor_no", "n_movies", lit(uniform_score).alias("score")
        )
        for iteration in range(1, iterations + 1):
            per_shard = scores.withColumn(
                "shard", explode(sequence(lit(0), n_shards - 1))
            )
            film_scores = (
                films_by_actor.join(per_shard, actor_key)
                .withColumn("id", explode("members"))
                .groupBy("id")
                .agg(F.sum(col("score") / col("n_movies")).alias("total"))
            )
            incoming_score = F.sum(col("total") / col("cast_size"))
            scores = (
                actors_by_film.join(film_scores, "id")
                .withColumn("cast_size", size("members"))
                .withColumn("actor_no", explode("members"))
                .groupBy("actor_no")
                .agg(
                    count("*").alias("n_movies"),
                    ((1 - damping) * uniform_score + damping * incoming_score).alias(
                        "score"
                    ),
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        films_by_actor.unpersist()
        actors_by_film.unpersist()
    return actors.select("actor", "actor_no").join(scores, "actor_no").drop("actor_no")


def _cache_adjacency_lists(
    links: DataFrame, key: list[str], member_col: str
) -> DataFrame:
    """Collect ``members`` per ``key`` and cache the result, partitioned for joins on that key."""
    partitioned = links.repartition(get_shuffle_partitions(links.sparkSession), *key)
    adjacency = (
        partitioned.groupBy(*key)
        .agg(collect_list(member_col).alias("members"))
        .persist()
    )
    # Populate the cache: the planner only knows its partitioning once it has been computed.
    adjacency.count()
    return adjacency
