"""Top-N rankings, over a whole table or per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from filmstrata.operators.columns import require_columns, stack_columns

_BUCKETS_PER_RANK = 4


class RankingSpec(NamedTuple):
    """A ranking of the top ``length`` rows by ``score``, excluding rows with a null score."""

    score: Column
    length: int


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``place`` as the first column.

    Each task keeps a heap of ``limit`` rows; only those rows are merged and numbered.
    """
    rank = row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(limit).select(rank, "*")


def rank_by(
    df: DataFrame,
    measure: str,
    limit: int = 10,
    *,
    ascending: bool = False,
    filters: Sequence[Column | str] = (),
    columns: Sequence[str] | None = None,
    tie_break: str = "id",
) -> DataFrame:
    """Apply ``filters`` and return the rows with the highest (or lowest) non-null ``measure``.

    Ties are broken by ascending ``tie_break``. The result has ``place`` followed by ``columns``,
    which default to the film's id, title, release date and the measure.
    """
    columns = list(dict.fromkeys(columns or ["id", "title", "release_date", measure]))
    require_columns(df, [measure, tie_break, *columns], f"ranking by {measure}")
    eligible = df.filter(col(measure).isNotNull())
    for condition in filters:
        eligible = eligible.filter(condition)
    order = [asc(measure) if ascending else desc(measure), asc(tie_break)]
    return top_rows(eligible, order, limit).select("place", *columns)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a 1-based ``place``.

    A task receives at most ``limit`` rows of a group per input partition. Spark applies this limit
    before the shuffle up to ``windowGroupLimitThreshold``; larger limits get an explicit first pass.
    """

    def take_top_n(rows: DataFrame, *partition_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        return rows.withColumn("place", rank).filter(col("place") <= limit)

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df.withColumn("_part", spark_partition_id()), *keys, "_part")
        df = df.drop("_part", "place")
    return take_top_n(df, *keys)


def top_rows_per_label(
    df: DataFrame, label_col: str, order: Sequence[Column], limits: Mapping[str, int]
) -> DataFrame:
    """Like :func:`top_rows_per_group`, with a separate limit for each value of ``label_col``."""
    limit = coalesce(*[when(col(label_col) == value, n) for value, n in limits.items()])
    ranked = top_rows_per_group(df, [label_col], order, max(limits.values()))
    return ranked.filter(col("place") <= limit)


def top_rows_per_ranking(
    df: DataFrame, rankings: Mapping[str, RankingSpec], label_col: str, key: str
) -> DataFrame:
    """Return each ranking's top rows with ``label_col`` and ``place``; lower ``key`` breaks ties.

    Takes two scans regardless of the number of rankings. The first reads only the scores to compute
    a cutoff per ranking. The second keeps the rows that meet a cutoff, and only those are sorted.
    """
    cutoffs = _compute_score_cutoffs(df, rankings, key)
    scores = {
        name: score if cutoffs[name] is None else when(score >= cutoffs[name], score)
        for name, (score, _) in rankings.items()
    }
    candidates = (
        df.filter(coalesce(*scores.values()).isNotNull())
        .select(stack_columns(scores, label_col, "_score"), "*")
        .filter(col("_score").isNotNull())
    )
    limits = {name: spec.length for name, spec in rankings.items()}
    ranked = top_rows_per_label(
        candidates, label_col, [desc("_score"), asc(key)], limits
    )
    return ranked.select(label_col, "place", *df.columns)


def _compute_score_cutoffs(
    df: DataFrame, rankings: Mapping[str, RankingSpec], key: str
) -> Row:
    """Return a lower bound on each ranking's top scores, or null if too few buckets have a score.

    Rows are hashed into buckets. If ``length`` buckets each contain a row at or above a score, the
    top ``length`` rows are all at or above it too.
    """
    n_buckets = _BUCKETS_PER_RANK * max(spec.length for spec in rankings.values()) + 1
    bucket_maxima = df.groupBy(pmod(xxhash64(key), lit(n_buckets))).agg(
        *[F.max(spec.score).alias(name) for name, spec in rankings.items()]
    )
    cutoffs = [
        get(sort_array(collect_list(name), asc=False), spec.length - 1).alias(name)
        for name, spec in rankings.items()
    ]
    return bucket_maxima.agg(*cutoffs).first()
