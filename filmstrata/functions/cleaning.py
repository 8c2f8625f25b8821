"""Normalize the source API's missing-value placeholders to null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, octet_length, trim, when

# Placeholder values that indicate a missing overview or tagline.
PLACEHOLDERS = ("no data", "n/a", "na", "none", "null", "tbd", "unknown", "")

_MAX_BYTES_PER_CHARACTER = 4


def has_text(text: Column) -> Column:
    """Return false for null, empty or space-only strings. Tabs count as text."""
    return text.isNotNull() & (trim(text) != "")


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values untrimmed."""
    return when(trim(text) != "", text)


def null_where(value: Column, condition: Column) -> Column:
    """Return null where ``condition`` is true; a null condition keeps the value."""
    return when(~condition.eqNullSafe(True), value)


def zero_to_null(number: Column) -> Column:
    """Replace 0 with null, since the API returns 0 for unknown amounts and runtimes."""
    return when(number != 0, number)


def placeholder_to_null(
    text: Column, placeholders: Iterable[str] = PLACEHOLDERS
) -> Column:
    """Replace placeholders with null, ignoring case and surrounding spaces when matching."""
    lowercase_placeholders = [placeholder.lower() for placeholder in placeholders]
    trimmed = trim(text)
    # Lowercasing is expensive, so skip it for strings too long to match any placeholder.
    is_too_long = octet_length(trimmed) > _MAX_BYTES_PER_CHARACTER * max(
        map(len, lowercase_placeholders), default=0
    )
    return when(is_too_long | ~lower(trimmed).isin(lowercase_placeholders), text)


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return sum((col(name).isNotNull().cast("int") for name in columns), lit(0))
