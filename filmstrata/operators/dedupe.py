"""Deduplication by key, using an explicit ordering to choose which row to keep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key; nulls sort lowest.

    Uses an aggregation instead of a window: partial aggregation emits one row per key per map task,
    so heavily duplicated keys do not skew the shuffle. Also supports streaming DataFrames. All
    columns are carried through the aggregation, so select only the required ones first.
    """
    payload = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(payload, struct(*order)).alias("_chosen"))
    return latest.select(*keys, "_chosen.*").select(*df.columns)
