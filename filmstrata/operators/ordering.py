"""Row numbers and running totals over ordered data that is too large for one task.

A window sorts each of its partitions in a single task. These operators range-partition the rows
instead, process each partition independently and apply offsets from the preceding partitions.
Range bounds are sampled, so the partitions are checkpointed before anything is derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from filmstrata.workspace import checkpoint


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str = "place"
) -> DataFrame:
    """Sort ``df`` by ``order``, which must have no ties, and prepend a 1-based row number."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = checkpoint(sorted_df.withColumns(id_columns))

    # Collect one row per partition. Ids are consecutive within each, so one offset is enough.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    next_row_number = 1
    for partition_id, n_rows, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows

    row_number = col("_serial") + get(lit(offsets), col("_slice"))
    return partitioned.select(row_number.alias(output_col), *df.columns)


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
) -> DataFrame:
    """Add running columns per group of non-null ``keys``, in an ascending ``order`` with no ties.

    Adds a 1-based ``row_no``; ``group_size``; ``running_<column>`` for each of ``sums`` (0 until the
    first non-null value); and ``previous_<column>`` for each of ``lags`` (null in the first row).
    """
    repartitioned = df.repartitionByRange(*keys, *order)
    checkpointed = checkpoint(repartitioned.withColumn("_slice", spark_partition_id()))
    partition_keys = ["_slice", *keys]

    partition_stats = checkpointed.groupBy(*partition_keys).agg(
        count("*").alias("_rows"),
        *[F.sum(name).alias(f"_sum_{name}") for name in sums],
        *[max_by(name, struct(*order)).alias(f"_last_{name}") for name in lags],
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = partition_stats.select(
        *partition_keys,
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
        F.sum("_rows").over(preceding_window).alias("_rows"),
        *[
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_sum_{name}")
            for name in sums
        ],
        *[
            lag(f"_last_{name}").over(group_window).alias(f"_last_{name}")
            for name in lags
        ],
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_row_number = F.row_number().over(local_window)

    def running_sum(name: str) -> Column:
        return zeroifnull(f"_sum_{name}") + coalesce(
            F.sum(name).over(running_window), lit(0)
        )

    def lag_value(name: str) -> Column:
        return when(local_row_number == 1, col(f"_last_{name}")).otherwise(
            lag(name).over(local_window)
        )

    return checkpointed.join(offsets, partition_keys).select(
        *df.columns,
        (zeroifnull("_rows") + local_row_number).alias("row_no"),
        "group_size",
        *[running_sum(name).alias(f"running_{name}") for name in sums],
        *[lag_value(name).alias(f"previous_{name}") for name in lags],
    )
