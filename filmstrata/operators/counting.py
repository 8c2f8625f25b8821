"""Column profiling and grouped aggregations, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
)

from filmstrata.functions.names import pieces
from filmstrata.operators.columns import require_columns, stack_columns
from filmstrata.operators.top import top_rows_per_label


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    *,
    min_rows: int = 1,
    count_as: str = "n_movies",
) -> DataFrame:
    """Compute row count and ``measures`` per group with non-null keys and at least ``min_rows``."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    aggregated = df.groupBy(*keys).agg(count("*").alias(count_as), *agg_exprs)
    return aggregated.filter(col(count_as) >= min_rows)


def value_counts(
    df: DataFrame, columns: Sequence[str], limit: int = 20, *, drop_nulls: bool = False
) -> DataFrame:
    """Return the most frequent values of each column as ``attribute, place, value, n``.

    Nulls are counted unless ``drop_nulls`` is set. Ties are broken by value, nulls first. All
    columns are counted in one pass, so they must have the same type.
    """
    require_columns(df, columns, "counting values")
    values = df.select(
        stack_columns({name: col(name) for name in columns}, "attribute", "value")
    )
    if drop_nulls:
        values = values.filter(col("value").isNotNull())
    return _top_values(values, dict.fromkeys(columns, limit))


def token_counts(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top tokens of each ``|``-delimited column as ``attribute, place, value, n``.

    ``limits`` maps each column to the number of tokens to return. Every occurrence is counted.
    """
    require_columns(df, limits, "counting tokens")
    stacked = df.select(
        stack_columns({name: col(name) for name in limits}, "attribute", "joined")
    )
    tokens = stacked.select("attribute", explode(pieces(col("joined"))).alias("value"))
    return _top_values(tokens, limits)


def _top_values(values: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    counts = values.groupBy("attribute", "value").agg(count("*").alias("n"))
    order = [desc("n"), asc_nulls_first("value")]
    ranked = top_rows_per_label(counts, "attribute", order, limits)
    return ranked.select("attribute", "place", "value", "n")


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls, returning one ``column_name, n_null, n_rows`` row per column of ``df``."""
    counts = df.agg(
        count("*").alias("_n_rows"), *[count(c).alias(c) for c in df.columns]
    )
    nulls = {name: col("_n_rows") - col(name) for name in df.columns}
    return counts.select(
        stack_columns(nulls, "column_name", "n_null"), col("_n_rows").alias("n_rows")
    )
