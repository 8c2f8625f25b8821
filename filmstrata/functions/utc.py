"""Derive UTC dates using epoch arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def month_of_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(epoch_to_date(seconds), "month")


def date_of_instant(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_date(unix_seconds(timestamp))
