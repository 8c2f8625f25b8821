"""Recurring actor-director and co-star partnerships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.network.casts import build_cast_graph, extract_casts, explode_casts
from filmstrata.operators.columns import add_column_suffix
from filmstrata.operators.counting import summarize
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.operators.skew import hot_keys, salted_join, tiled_join
from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import materialize

# Casts with more actors than this are treated as large. The catalogue normally keeps 30.
LARGE_CAST_SIZE = 40
# Shuffle partition multiplier for partner lists, which are exploded after the shuffle.
_WIDENING = 3


def director_partnerships(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Aggregate revenue and rating per actor-director pair with at least ``min_movies`` films."""
    roles = explode_casts(
        extract_casts(movies, "director", "revenue_musd", "vote_average")
    )
    aggs = {
        "total_revenue_musd": F.sum("revenue_musd"),
        "mean_rating": avg("vote_average"),
    }
    return summarize(roles, ["actor", "director"], aggs, min_rows=min_movies)


def recurring_costars(
    movies: DataFrame, large_cast_size: int = LARGE_CAST_SIZE
) -> DataFrame:
    """Return all actor pairs sharing two or more films, with the Jaccard index of their films.

    Actors with a single film are filtered out first. A regular cast then yields a bounded number of
    rows. A large cast does not, so each actor's largest such cast is skipped. This omits at most
    one shared film per pair, which is added back afterwards, so the result is exact.
    """
    film_casts = extract_casts(movies, "revenue_musd").withColumn(
        "cast_size", size("actors")
    )
    graph = build_cast_graph(film_casts, min_movies=2)
    large_cast_links = materialize(
        graph.links.filter(col("cast_size") > large_cast_size)
    )
    skipped_links = latest_per_key(
        large_cast_links.select("actor_no", "cast_size", "id"),
        ["actor_no"],
        ["cast_size", "id"],
    )
    regular_pairs = _pairs_in_regular_casts(
        graph.links.filter(col("cast_size") <= large_cast_size)
    )
    large_cast_pairs = _pairs_in_large_casts(
        large_cast_links.join(skipped_links, ["actor_no", "id"], "left_anti")
    )
    hot_actors = hot_keys(graph.links, "actor_no")
    pair_counts = _count_pairs(regular_pairs.unionByName(large_cast_pairs), hot_actors)
    pairs = _add_skipped_shared_film(
        pair_counts, skipped_links, large_cast_links, hot_actors
    ).filter(col("n_movies") >= 2)
    union_size = col("n_movies_a") + col("n_movies_b") - col("n_movies")
    # Actors are evenly partitioned, so a shuffle hash join needs less memory than sort-merge.
    return _join_actor_attributes(
        pairs, graph.actors.hint("shuffle_hash"), hot_actors
    ).select(
        least("actor_a", "actor_b").alias("actor_a"),
        greatest("actor_a", "actor_b").alias("actor_b"),
        "n_movies",
        "total_revenue_musd",
        (col("n_movies") / union_size).alias("overlap"),
    )


def _pairs_in_regular_casts(links: DataFrame) -> DataFrame:
    """For each actor in a regular cast, list co-stars with a lower ``actor_no`` as ``partners``."""
    return (
        links.groupBy("id", "revenue_musd")
        .agg(sort_array(collect_list("actor_no")).alias("members"))
        .select("*", posexplode("members").alias("n_before", "actor_no_b"))
        .filter(col("n_before") > 0)
        .withColumn("partners", F.slice("members", 1, col("n_before")))
        .select(lit(1).alias("n_movies"), "revenue_musd", "actor_no_b", "partners")
    )


def _pairs_in_large_casts(links: DataFrame) -> DataFrame:
    """Pair actors in casts of any size with a tiled self-join; ``partners`` has one element."""
    left = add_column_suffix(links, "a", ["actor_no"])
    right = add_column_suffix(
        links.select("id", "cast_size", "actor_no"), "b", ["actor_no"]
    )
    return (
        tiled_join(left, right, "id", "cast_size", spread_by="actor_no_b")
        .filter(col("actor_no_a") < col("actor_no_b"))
        # Pre-aggregate so a large cast that recurs does not shuffle all its pairs once per film.
        .groupBy("actor_no_a", "actor_no_b")
        .agg(count("*").alias("n_movies"), F.sum("revenue_musd").alias("revenue_musd"))
        .select(
            "n_movies",
            "revenue_musd",
            "actor_no_b",
            array("actor_no_a").alias("partners"),
        )
    )


def _count_pairs(partner_lists: DataFrame, hot_actors: list) -> DataFrame:
    """Aggregate the shared film count and revenue for each actor and each of their ``partners``.

    Most pairs occur only once, so map-side aggregation would save very little. The lists are
    instead repartitioned by actor and exploded after the shuffle. Hot keys would skew that shuffle,
    so their lists are exploded first and their partial sums are shuffled by pair.
    """

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("actor_no_a", explode("partners"))
        return exploded.groupBy("actor_no_a", "actor_no_b").agg(
            F.sum("n_movies").alias("n_movies"),
            F.sum("revenue_musd").alias("total_revenue_musd"),
        )

    is_hot = col("actor_no_b").isin(hot_actors)
    n_partitions = _WIDENING * get_shuffle_partitions(partner_lists.sparkSession)
    pairs = aggregate_pairs(
        partner_lists.filter(~is_hot).repartition(n_partitions, "actor_no_b")
    )
    return (
        pairs.unionByName(aggregate_pairs(partner_lists.filter(is_hot)))
        if hot_actors
        else pairs
    )


def _join_actor_attributes(
    pairs: DataFrame, actors: DataFrame, hot_actors: list
) -> DataFrame:
    """Left-join ``actors`` to both sides of each pair, salting hot keys to avoid skew."""
    # Pairs were partitioned by ``actor_no_b`` for counting, so join that side first.
    for side in "ba":
        pairs = salted_join(
            pairs,
            add_column_suffix(actors, side),
            f"actor_no_{side}",
            hot_actors,
            "left",
        )
    return pairs


def _add_skipped_shared_film(
    pairs: DataFrame,
    skipped_links: DataFrame,
    large_cast_links: DataFrame,
    hot_actors: list,
) -> DataFrame:
    """Add the skipped film with the smaller cast to a pair's totals if both actors appear in it.

    They cannot share the larger one, or it would have been the skipped film for both of them.
    """
    skipped_casts = skipped_links.select(
        "actor_no", struct("cast_size", "id").alias("crowd")
    )
    use_cast_a = col("crowd_a") <= col("crowd_b")
    join_keys = {
        "id": when(use_cast_a, col("crowd_a.id")).otherwise(col("crowd_b.id")),
        "actor_no": when(use_cast_a, col("actor_no_b")).otherwise(col("actor_no_a")),
    }
    # Pairs that need no lookup get evenly distributed, non-matching keys to avoid null-key skew.
    skip_lookup = use_cast_a.isNull()
    join_keys["id"] = when(skip_lookup, xxhash64("actor_no_a", "actor_no_b")).otherwise(
        join_keys["id"]
    )
    join_keys["actor_no"] = when(~skip_lookup, join_keys["actor_no"])
    total = col("total_revenue_musd")
    film_revenue = col("revenue_musd")
    members = large_cast_links.select(
        "id", "actor_no", film_revenue, lit(1).alias("n_hidden")
    )
    return (
        _join_actor_attributes(pairs, skipped_casts, hot_actors)
        # Pairs counted once need a skipped film. Spark pushes this filter between the two joins.
        .filter((col("n_movies") >= 2) | col("crowd_b").isNotNull())
        .withColumns(join_keys)
        .join(members, list(join_keys), "left")
        .select(
            "actor_no_a",
            "actor_no_b",
            (col("n_movies") + zeroifnull("n_hidden")).alias("n_movies"),
            coalesce(total + film_revenue, total, film_revenue).alias(
                "total_revenue_musd"
            ),
        )
    )
