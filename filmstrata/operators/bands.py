"""Bucket a numeric column into ordered bands of similar size for exact ranks and quantiles.

Cut points come from a quantile sketch. They affect only partitioning and never change a result.
Each cut point gets its own odd-numbered band between the even-numbered ranges around it. A very
frequent value always becomes a cut point, and since all rows in its band are tied, they never need
to be sorted or shuffled to a single partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from filmstrata.session import get_shuffle_partitions, task_group

BAND = "_band"

_CUTS_PER_TASK = 8
_MAX_CUTS = 32_768
_MAX_SKETCH_SIZE = 65_535


def with_bands(df: DataFrame, value_col: str, *, keep_nulls: bool = False) -> DataFrame:
    """Add a ``BAND`` column with each row's band number for ``value_col``.

    Rows with a null value are dropped, or assigned to band 0 if ``keep_nulls`` is set.
    """
    rows = df if keep_nulls else df.filter(col(value_col).isNotNull())
    return rows.withColumn(
        BAND, _band_number(col(value_col), _compute_cut_points(df, value_col))
    )


def is_tie_band() -> Column:
    """Return whether the row's band is a cut point, meaning all its rows have the same value."""
    return col(BAND) % 2 == 1


def _compute_cut_points(df: DataFrame, value_col: str) -> np.ndarray:
    """Estimate evenly spaced quantiles from KLL sketches, using one pass and a two-level merge."""
    n_cuts = min(_CUTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_CUTS)
    size = min(8 * n_cuts, _MAX_SKETCH_SIZE)
    valid_df = (
        df.select(col(value_col).cast("double").alias("value"))
        .filter("NOT isnan(value)")
        .dropna()
    )
    grouped = valid_df.withColumn("part", task_group()).groupBy("part")
    sketches = grouped.agg(kll_sketch_agg_double("value", size).alias("sketch"))
    ranks = lit(np.arange(n_cuts) / n_cuts)
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", size), ranks
    )
    cuts = np.unique(sketches.agg(when(count("*") > 0, quantiles)).first()[0] or [])
    if not isinstance(df.schema[value_col].dataType, IntegralType):
        return cuts
    # Use integer cut points: compared as floats, distinct large integers could equal the same cut.
    return cuts[cuts < 2.0**63].astype(np.int64)


def _band_number(value: Column, cuts: np.ndarray) -> Column:
    """Find the band number of ``value`` by binary search in ``cuts``."""
    if len(cuts) == 0:
        return lit(0)
    cut_array = lit(cuts)
    strides = lit([1 << bit for bit in reversed(range(len(cuts).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(cut_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    def to_band(index: Column) -> Column:
        return 2 * index + get(cut_array, index).eqNullSafe(value).cast("int")

    # Make the band non-nullable so a join on it does not repeat the search in a null filter.
    return coalesce(aggregate(strides, lit(0), advance, to_band), lit(0))
