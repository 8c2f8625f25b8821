"""Measures and dimensions derived from a catalogue row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, year

from filmstrata.functions.names import first_name

MILLION = 1_000_000
# A movie is a hit when it earns at least this multiple of its budget.
HIT_MULTIPLE = 5.0
# Budgets under $1,000 are treated as data entry errors.
MIN_CREDIBLE_BUDGET_MUSD = 0.001
# Below these thresholds, ROI and ratings are too noisy to rank.
MIN_RANKED_BUDGET_MUSD = 10
MIN_RANKED_VOTES = 10


def to_millions(dollars: Column) -> Column:
    """Convert dollars to millions of dollars."""
    return dollars / MILLION


def whole_dollars(millions: Column) -> Column:
    """Convert millions of dollars to a whole-dollar decimal, rounding half away from zero."""
    return (millions * MILLION).try_cast("decimal(38, 0)")


def profit(
    revenue_col: str = "revenue_musd", budget_col: str = "budget_musd"
) -> Column:
    """Return revenue minus budget, or null if either is null."""
    return col(revenue_col) - col(budget_col)


def roi(revenue_col: str = "revenue_musd", budget_col: str = "budget_musd") -> Column:
    """Return revenue divided by budget, or null if either is null or the budget is 0."""
    return try_divide(revenue_col, budget_col)


def is_below_budget_multiple(multiple: float = HIT_MULTIPLE) -> Column:
    """Check whether revenue is strictly below ``multiple`` times the budget; null if unknown."""
    return col("revenue_musd") < col("budget_musd") * multiple


def has_rankable_budget() -> Column:
    """Check whether the budget meets the minimum for ROI rankings."""
    return col("budget_musd") >= MIN_RANKED_BUDGET_MUSD


def has_rankable_rating() -> Column:
    """Check whether the vote count meets the minimum for rating rankings."""
    return col("vote_count") >= MIN_RANKED_VOTES


def is_franchise(collection_col: str = "belongs_to_collection") -> Column:
    """Check whether the movie belongs to a collection; never null."""
    return col(collection_col).isNotNull().alias("is_franchise")


def release_year(release_date_col: str = "release_date") -> Column:
    """Return the release year, or null if the date is missing."""
    return year(release_date_col).alias("release_year")


def primary_genre(genres_col: str = "genres") -> Column:
    """Return the first listed genre without normalizing it."""
    return first_name(col(genres_col)).alias("primary_genre")
