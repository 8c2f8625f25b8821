"""Split the catalogue's pipe-delimited columns into arrays and rows for joins and searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, posexplode

from filmstrata.functions.names import split_names
from filmstrata.operators.columns import require_columns, stack_columns
from filmstrata.silver.catalogue import LIST_COLUMNS


def with_name_arrays(
    movies: DataFrame, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Split pipe-delimited ``columns`` into arrays; null and blank values become empty arrays."""
    require_columns(movies, columns, "splitting lists of names")
    return movies.withColumns({name: split_names(col(name)) for name in columns})


def build_token_table(
    movies: DataFrame, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Return one row per film, attribute and token, with its position and lowercased search key."""
    token_arrays = with_name_arrays(movies, columns).select(
        "id",
        stack_columns({name: col(name) for name in columns}, "attribute", "tokens"),
    )
    return token_arrays.select(
        "id", "attribute", posexplode("tokens").alias("at", "token")
    ).select(
        "id",
        "attribute",
        (col("at") + 1).alias("token_no"),
        "token",
        lower("token").alias("token_key"),
    )
