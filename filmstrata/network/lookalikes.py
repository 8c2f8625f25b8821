"""Find films with similar casts.

An exact set-similarity join with prefix and position filters (Xiao, Wang, Lin and Yu, WWW 2008).
With casts sorted by ascending actor frequency, two similar casts must share an actor in their
prefixes. Only prefix actors are used as join keys, which avoids pairing a prolific actor's films.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    greatest,
    least,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from filmstrata.functions.names import join_names
from filmstrata.network.casts import extract_casts, explode_casts
from filmstrata.operators.columns import add_column_suffix
from filmstrata.operators.skew import (
    hot_keys,
    join_group_table,
    salted_join,
    tiled_join,
    with_group_totals,
)
from filmstrata.workspace import materialize


def similar_cast_pairs(
    movies: DataFrame, min_similarity: float = 0.5, min_actors: int = 5
) -> DataFrame:
    """Find film pairs whose casts have a Jaccard similarity of at least ``min_similarity``.

    Returns ``id_a, id_b, n_shared, similarity``. Identical casts are deduplicated before comparison
    and expanded back to films at the end.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    films = extract_casts(movies).select("id", sort_array("actors").alias("actors"))
    films = films.filter(size("actors") >= min_actors)
    unique_casts = materialize(
        films.groupBy("actors").agg(
            F.min("id").alias("cast_id"), F.count("*").alias("n_films")
        )
    )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    self_pairs = unique_casts.filter(col("n_films") > 1).select("cast_id", "cast_id")
    pairs = candidates = materialize(
        _find_candidate_pairs(unique_casts, threshold).union(self_pairs)
    )
    for side in "ab":
        key = f"cast_id_{side}"
        pairs = salted_join(
            pairs, add_column_suffix(unique_casts, side), key, hot_keys(candidates, key)
        )

    n_shared = size(array_intersect("actors_a", "actors_b"))
    union_size = size("actors_a") + size("actors_b") - n_shared
    pairs = (
        pairs.withColumns({"n_shared": n_shared, "similarity": n_shared / union_size})
        .filter(col("similarity") >= min_similarity)
        .drop("actors_a", "actors_b")
    )

    film_to_cast = materialize(_map_films_to_casts(films, unique_casts))
    for side in "ab":
        pairs = tiled_join(
            pairs,
            add_column_suffix(film_to_cast, side),
            f"cast_id_{side}",
            f"n_films_{side}",
            f"id_{side}",
        )
    return pairs.filter("cast_id_a != cast_id_b OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "n_shared",
        "similarity",
    )


def _map_films_to_casts(films: DataFrame, unique_casts: DataFrame) -> DataFrame:
    """Return ``id, cast_id, n_films`` per film, joining duplicate casts on a fixed-size digest."""

    def hash_cast(df: DataFrame) -> DataFrame:
        digest = unhex(sha2(join_names(col("actors")), 256))
        return df.withColumn("digest", digest).drop("actors")

    is_duplicate = col("n_films") > 1
    singletons = unique_casts.filter(~is_duplicate).select(
        col("cast_id").alias("id"), "cast_id", "n_films"
    )
    shared_casts = hash_cast(unique_casts.filter(is_duplicate))
    duplicates = join_group_table(hash_cast(films), shared_casts, ["digest"], "n_films")
    return singletons.unionByName(duplicates.drop("digest"))


def _find_candidate_pairs(unique_casts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``cast_id_a, cast_id_b`` pairs that could meet ``threshold``, smaller cast first."""
    ranked = (
        with_group_totals(
            explode_casts(unique_casts.select("cast_id", "actors")),
            ["actor"],
            size="n_casts",
        )
        .groupBy("cast_id")
        .agg(sort_array(collect_list(struct("n_casts", "actor"))).alias("by_rarity"))
        .select("cast_id", size("by_rarity").alias("size"), posexplode("by_rarity"))
        # ``rest`` is an upper bound on the overlap of two casts whose first match is this actor.
        .select("cast_id", "size", (col("size") - col("pos")).alias("rest"), "col.*")
    )
    prefixes = materialize(
        ranked.filter(
            (col("n_casts") > 1) & _meets_min_share(col("rest"), threshold, col("size"))
        )
    )

    # Similar casts overlap by at least this fraction of the sum of their sizes.
    min_share = threshold / (1 + threshold)
    side_cols = ("cast_id", "size", "rest")
    smaller = add_column_suffix(
        prefixes.filter(_meets_min_share(col("rest"), min_share, 2 * col("size"))),
        "a",
        side_cols,
    )
    return (
        tiled_join(
            smaller,
            add_column_suffix(prefixes, "b", side_cols),
            "actor",
            "n_casts",
            "cast_id_b",
        )
        .filter("size_a < size_b OR (size_a = size_b AND cast_id_a < cast_id_b)")
        .filter(
            _meets_min_share(
                least("rest_a", "rest_b"), min_share, col("size_a") + col("size_b")
            )
        )
        .select("cast_id_a", "cast_id_b")
        .distinct()
    )


def _meets_min_share(count: Column, share: Fraction, total: Column) -> Column:
    """Test ``count >= share * total`` in integer arithmetic so rounding cannot drop a pair."""
    return (
        count.cast("bigint") * share.denominator
        >= total.cast("bigint") * share.numerator
    )
