"""Schema and key validation, and column projection helpers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct
from pyspark.sql.types import DataType, StringType

from filmstrata.functions.casting import try_cast_text

log = logging.getLogger(__name__)


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(
            f"{operation} needs columns that are missing: {', '.join(missing)}"
        )


def require_unique(df: DataFrame, *key: str) -> int:
    """Validate that ``key`` is unique and non-null, and return the row count."""
    n_rows, n_keys = df.agg(count("*"), count_distinct(*key)).first()
    if n_rows != n_keys:
        key_names = ", ".join(key)
        raise ValueError(
            f"{key_names} is not unique: {n_rows} rows have {n_keys} distinct values"
        )
    return n_rows


def select_in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping missing ones with a warning."""
    present = set(df.columns)
    if missing := sorted(set(columns) - present):
        log.warning("leaving out absent columns: %s", ", ".join(missing))
    return df.select(*filter(present.__contains__, columns))


def enforce_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    require_columns(df, types, "enforcing types")

    def cast_column(name: str) -> Column:
        if isinstance(df.schema[name].dataType, StringType):
            return try_cast_text(F.col(name), types[name])
        return F.col(name).try_cast(types[name])

    return df.withColumns({name: cast_column(name) for name in types})


def stack_columns(columns: Mapping[str, Column], label: str, value: str) -> Column:
    """Return a generator for ``select`` that unpivots ``columns`` into ``(label, value)`` rows."""
    rows = [
        struct(lit(name).alias(label), col.alias(value))
        for name, col in columns.items()
    ]
    return inline(array(*rows))


def add_column_suffix(
    df: DataFrame, suffix: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Append ``_<suffix>`` to ``columns`` (default: all) to disambiguate the sides of a join."""
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in columns or df.columns}
    )
