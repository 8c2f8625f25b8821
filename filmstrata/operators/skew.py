"""Skew-resistant joins and shuffles for data in which a few keys hold a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it detects skew by input bytes. That misses joins of rows to their own group's aggregate, and joins
whose output is much larger than their input. These operators cover those cases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import materialize

# Minimum row count for a key to be treated as hot.
HOT_KEY_ROWS = 20_000
# Maximum number of keys to broadcast. Any key past the limit has under 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 20_000
# Target number of right-side rows per key that one task handles in a tiled join.
TILE_ROWS = 1_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 20


def join_group_table(
    rows: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    size: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner-join ``rows`` to a materialized table with one narrow row per key.

    ``size`` names the row count column of ``group_stats``. Hot keys use a broadcast join of
    bounded size; only rows with other keys are shuffled.
    """
    keys = list(keys)
    if (
        hot_groups := _broadcast_hot_groups(group_stats, keys, size, hot_key_rows)
    ) is None:
        return rows.join(group_stats, keys)
    return rows.join(hot_groups, keys).unionByName(
        rows.join(hot_groups, keys, "left_anti").join(group_stats, keys)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    *,
    size: str = "group_size",
    min_size: int = 1,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the group size and ``totals`` to every row without shuffling a hot group into one task.

    Rows with a null key and groups with fewer than ``min_size`` rows are dropped. ``rows`` is
    evaluated more than once, so it should be cheap to compute.
    """
    agg_exprs = [total.alias(name) for name, total in (totals or {}).items()]
    group_stats = rows.groupBy(*keys).agg(count("*").alias(size), *agg_exprs)
    group_stats = materialize(group_stats.filter(col(size) >= min_size))
    return join_group_table(rows, group_stats, keys, size, hot_key_rows)


def deduplicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate hot keys only, treating rows with equal ``keys`` as duplicates.

    Finding the hot keys shuffles only the key columns. The result can then be repartitioned in any
    way that co-locates duplicates, and the remaining ones dropped within each partition.
    """
    keys = list(keys)
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_copies"))
    hot_key_counts = materialize(key_counts.filter(col("_copies") >= hot_key_rows))
    if (
        hot_groups := _broadcast_hot_groups(
            hot_key_counts, keys, "_copies", hot_key_rows
        )
    ) is None:
        return rows
    deduplicated = rows.join(hot_groups, keys, "left_semi").dropDuplicates(keys)
    return (
        rows.join(hot_groups, keys, "left_anti")
        .union(deduplicated)
        .select(rows.columns)
    )


def hot_keys(rows: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS) -> list:
    """Detect hot values of ``key`` by sampling, returning at most four per shuffle partition.

    Any value past that limit fills less than a quarter of an average partition.
    """
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / hot_key_rows)
    key_counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = key_counts.filter(col("count") >= fraction * hot_key_rows).orderBy(
        desc("count")
    )
    return [
        row[0]
        for row in hot_key_counts.take(
            min(4 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
        )
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_values: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join on ``key``, salting ``hot_values`` to spread their rows across tasks.

    The few rows that ``table`` has for those keys are replicated for every salt value.
    """
    if not hot_values:
        return rows.join(table, key, how)
    n_salts = when(
        col(key).isin(*hot_values), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_lane", pmod(F.hash(*rows.columns), n_salts))
    replicated = table.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner-join on ``key``, splitting the work for large keys across many tasks.

    Both sides need a ``size`` column, an upper bound on the key's row count in ``right``. Rows of
    ``right`` are hashed into tiles by ``spread_by``, and rows of ``left`` are replicated per tile.
    """
    max_tiles = 4 * get_shuffle_partitions(left.sparkSession)
    n_tiles = least(ceil(col(size) / tile_rows), lit(max_tiles))
    replicated_left = left.withColumn("_tile", explode(sequence(lit(0), n_tiles - 1)))
    tiled_right = right.withColumn("_tile", pmod(xxhash64(spread_by), n_tiles)).drop(
        size
    )
    # Without this repartition, Spark would join small inputs in one task regardless of output size.
    repartitioned_left = replicated_left.repartition(
        get_shuffle_partitions(left.sparkSession), key, "_tile"
    )
    return repartitioned_left.join(tiled_right.hint("merge"), [key, "_tile"]).drop(
        "_tile"
    )


def _broadcast_hot_groups(
    group_stats: DataFrame, keys: Sequence[str], size: str, hot_key_rows: int
) -> DataFrame | None:
    """Broadcast the largest hot groups, up to ``MAX_HOT_KEYS``; return None if there are none."""
    hot_groups = group_stats.filter(col(size) >= hot_key_rows)
    if hot_groups.isEmpty():
        return None
    return broadcast(hot_groups.orderBy(desc(size), *keys).limit(MAX_HOT_KEYS))
