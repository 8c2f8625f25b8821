"""Exact global ranks without a single-partition sort.

A row's rank is the row count of all higher value bands plus its rank within its own band. Bands are
sorted in parallel, and the table of band counts has a bounded size regardless of the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.operators.bands import BAND, is_tie_band, with_bands
from filmstrata.operators.columns import stack_columns
from filmstrata.session import get_shuffle_partitions


def count_greater_and_equal(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    rivals: Mapping[str, Column],
) -> DataFrame:
    """For each row and non-null measure, count the rows with a greater and with an equal value.

    ``key`` must be unique and ``measures`` must share a numeric type. ``rivals`` maps names to
    predicates that select the rows to count. Returns ``key``, ``measure`` and ``value``, plus
    ``<name>_above`` and ``<name>_tied`` per predicate. A matching row counts itself as a tie.
    """
    flags = [
        when(predicate, 1).otherwise(0).alias(name)
        for name, predicate in rivals.items()
    ]
    banded_df = with_bands(
        df.select(key, *flags, stack_columns(measures, "measure", "value")), "value"
    )
    band_keys = ["measure", BAND]

    higher_bands = (
        Window.partitionBy("measure")
        .orderBy(desc(BAND))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_counts = banded_df.groupBy(*band_keys).agg(
        *[F.sum(name).alias(f"_in_band_{name}") for name in rivals]
    )
    band_counts = band_counts.withColumns(
        {
            f"_higher_{name}": F.sum(f"_in_band_{name}").over(higher_bands)
            for name in rivals
        }
    )

    # Rows in a tie band need no comparison with each other, so salt them across all tasks.
    n_salts = 8 * get_shuffle_partitions(df.sparkSession)
    salt = when(is_tie_band(), pmod(xxhash64(key), lit(n_salts)))
    running_window = Window.partitionBy(*band_keys, salt).orderBy(desc("value"))
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

    def build_count_columns(name: str) -> list[Column]:
        n_peers = F.sum(name).over(peer_window)
        n_above = (
            zeroifnull(f"_higher_{name}") + F.sum(name).over(running_window) - n_peers
        )
        n_tied = when(is_tie_band(), col(f"_in_band_{name}")).otherwise(n_peers)
        return [n_above.alias(f"{name}_above"), n_tied.alias(f"{name}_tied")]

    return banded_df.join(broadcast(band_counts), band_keys).select(
        key,
        "measure",
        "value",
        *[column for name in rivals for column in build_count_columns(name)],
    )


def competition_ranks(
    df: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return ``key`` and a rank column per measure: 1 plus the count of rows with a greater value.

    A null measure gets a null rank. Rows whose measures are all null are omitted.
    """
    counts = count_greater_and_equal(df, key, measures, {"all": lit(True)})
    rank = col("all_above") + 1
    return counts.groupBy(key).agg(
        *[F.max(when(col("measure") == name, rank)).alias(name) for name in measures]
    )
