"""Helpers for name lists, stored as arrays in Bronze and ``|``-delimited text in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    when,
)

from filmstrata.functions.cleaning import has_text

SEPARATOR = "|"

_BLANK_NAME_PATTERN = r"(?<![^|]) ++(?![^|])"


def join_names(names: Column) -> Column:
    """Join an array's non-null names in order, returning an empty string if there are none."""
    return array_join(names, SEPARATOR)


def pieces(joined: Column) -> Column:
    """Split a delimited string into tokens, including empty ones; null for null input."""
    return split(joined, "\\" + SEPARATOR)


def split_names(joined: Column) -> Column:
    """Split a delimited string into tokens, returning an empty array for null or blank input."""
    return when(has_text(joined), pieces(joined)).otherwise(array())


def distinct_names(joined: Column) -> Column:
    """Return the distinct non-blank names in a delimited string, untrimmed; never null."""
    # Filtering the array with a lambda would disable whole-stage codegen for this step.
    has_leading_space = joined.startswith(" ") | joined.contains(f"{SEPARATOR} ")
    cleaned = when(has_leading_space, regexp_replace(joined, _BLANK_NAME_PATTERN, ""))
    return array_remove(array_distinct(pieces(coalesce(cleaned, joined, lit("")))), "")


def first_name(joined: Column) -> Column:
    """Return the text before the first separator, such as a movie's primary genre."""
    return substring_index(joined, SEPARATOR, 1)


def contains_name(joined: Column, name: str) -> Column:
    """Check whether any token equals ``name``, ignoring case; false for null input."""
    return array_contains(split_names(lower(joined)), lower(lit(name)))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case; false for null."""
    return text.isNotNull() & lower(text).contains(lower(lit(substring)))
