"""Exact quantiles for groups of any size.

Spark's exact percentile holds every distinct value of a group in one task's memory. These operators
use a histogram over value bands to locate each requested position, then shuffle and sort only the
rows in the matching bands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    row_number,
    split,
    when,
)

from filmstrata.operators.bands import BAND, with_bands
from filmstrata.session import task_group
from filmstrata.workspace import materialize


def band_histogram(
    banded_df: DataFrame, value_col: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the per-group band histogram for :func:`values_at_positions`, plus ``extra_aggs``."""
    return banded_df.groupBy(*keys, BAND).agg(
        count(value_col).alias("_size"),
        when(F.min(value_col) == F.max(value_col), F.min(value_col)).alias(
            "_only_value"
        ),
        *extra_aggs,
    )


def values_at_positions(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    positions: Mapping[str, Column],
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Return the values at ``positions`` among each group's non-null values, sorted ascending.

    Positions are 0-based expressions over ``n_values``, the group's non-null count. The result has
    ``keys``, which must not be null, ``n_values`` and one column per position. Groups with no
    values are omitted. Rows that belong to several groups can be assigned bands before they are
    replicated. Pass a precomputed ``histogram`` to save a scan.
    """
    banded_df = (df if BAND in df.columns else with_bands(df, value_col)).select(
        *keys, value_col, BAND
    )
    band_keys = [*keys, BAND]
    in_range = {
        name: pos.between(col("_first"), col("_last"))
        for name, pos in positions.items()
    }

    histogram = (
        band_histogram(banded_df, value_col, keys) if histogram is None else histogram
    )
    histogram = histogram.filter(col("_size") > 0).select(
        *band_keys, "_size", "_only_value"
    )
    group_window = Window.partitionBy(*keys)
    band_end = F.sum("_size").over(group_window.orderBy(BAND))
    band_ranges = histogram.withColumns(
        {
            "n_values": F.sum("_size").over(group_window),
            "_first": band_end - col("_size"),
            "_last": band_end - 1,
        }
    )
    target_bands = materialize(band_ranges.filter(reduce(or_, in_range.values())))

    constant_bands = target_bands.filter(col("_only_value").isNotNull()).withColumn(
        value_col, col("_only_value")
    )
    position = (
        col("_first")
        + row_number().over(Window.partitionBy(*band_keys).orderBy(value_col))
        - 1
    )
    ranked = banded_df.join(
        target_bands.filter(col("_only_value").isNull()), band_keys
    ).withColumns({"_first": position, "_last": position})
    return (
        constant_bands.unionByName(ranked)
        .groupBy(*keys, "n_values")
        .agg(
            *[
                F.max(when(cond, col(value_col))).alias(name)
                for name, cond in in_range.items()
            ]
        )
    )


def lower_median(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    output_col: str,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Return each group's median as ``output_col``, using the lower middle value for even counts."""
    return values_at_positions(
        df, value_col, keys, {output_col: floor((col("n_values") - 1) / 2)}, histogram
    )


def interpolated_quantiles(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's quantiles, linearly interpolating quantile p at position p * (n - 1)."""
    ranks = {name: (col("n_values") - 1) * p for name, p in probabilities.items()}
    positions = {f"_below_{name}": floor(rank) for name, rank in ranks.items()}
    positions |= {f"_above_{name}": ceil(rank) for name, rank in ranks.items()}

    def interpolate(name: str) -> Column:
        lower = col(f"_below_{name}")
        upper = col(f"_above_{name}")
        return (lower + (upper - lower) * (ranks[name] - floor(ranks[name]))).alias(
            name
        )

    bounds = values_at_positions(df, value_col, keys, positions)
    return bounds.select(*keys, "n_values", *map(interpolate, probabilities))


def approximate_median(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate :func:`lower_median` in one pass, with a rank error of at most n / ``accuracy``.

    Each task group summarizes its values as evenly spaced quantiles, weighted by its row count.
    The sketch and the quantile spacing both add error, so each is finer than ``accuracy``.
    """
    n_points = 2 * accuracy
    # Sending one string to the JVM is much faster than sending this many numeric literals.
    probabilities_csv = ",".join(str((i + 0.5) / n_points) for i in range(n_points))
    probabilities = split(lit(probabilities_csv), ",").cast("array<double>")
    quantiles = percentile_approx(value_col, probabilities, 4 * accuracy)
    non_null_df = df.filter(col(value_col).isNotNull()).withColumn(
        "_part", task_group()
    )
    weighted = (
        non_null_df.groupBy(*keys, "_part")
        .agg(count("*").alias("_weight"), quantiles.alias(value_col))
        .withColumn(value_col, explode(value_col))
    )
    group_window = Window.partitionBy(*keys)
    total, cumulative = (
        F.sum("_weight").over(w)
        for w in (group_window, group_window.orderBy(value_col))
    )
    return (
        weighted.select(
            *keys, value_col, total.alias("_total"), cumulative.alias("_so_far")
        )
        .filter("2 * _so_far >= _total")
        .groupBy(*keys, expr(f"_total DIV {n_points} AS n_values"))
        .agg(F.min(value_col).alias(output_col))
    )
