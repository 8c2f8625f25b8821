"""Incrementally merge newly fetched bundles into a stored catalogue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from filmstrata.functions.measures import whole_dollars
from filmstrata.operators.columns import require_columns, require_unique, stack_columns
from filmstrata.schemas import SILVER
from filmstrata.silver.catalogue import (
    DEFAULT_RULES,
    CatalogueRules,
    build_catalogue,
    get_latest_films,
)
from filmstrata.sources.keyed_table import DELETED, KeyedTable

log = logging.getLogger(__name__)

TRACKED_ATTRIBUTES = ("title", "release_date", "belongs_to_collection", "director")
TRACKED_AMOUNTS = ("budget_musd", "revenue_musd")


@dataclass(frozen=True)
class MergeResult:
    """The merged catalogue with each row's ``action``, and the row count per action."""

    catalogue: DataFrame
    counts: dict[str, int]


def plan_merge(
    movies: DataFrame,
    bundles: DataFrame,
    columns: Sequence[str] = tuple(SILVER.names),
    rules: CatalogueRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the changes that ``bundles`` make to ``movies``, as ``columns`` and an ``action``.

    Assumes all bundles are newer than ``movies``. Qualifying films are ``inserted`` or ``updated``;
    existing films that no longer qualify are ``deleted``. Unaffected films are omitted.
    """
    existing_ids = movies.select("id", lit(True).alias("_listed"))
    action = (
        when(col("qualifies") & col("_listed"), "updated")
        .when(col("qualifies"), "inserted")
        .when(col("_listed"), "deleted")
    )
    return (
        get_latest_films(bundles, columns, rules)
        .join(existing_ids, "id", "left")
        .select(*columns, action.alias("action"))
        .filter(col("action").isNotNull())
    )


def apply_merge(movies: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a :func:`plan_merge` plan to ``movies``; unaffected rows get the action ``kept``."""
    unchanged = movies.join(plan, "id", "left_anti").withColumn("action", lit("kept"))
    return unchanged.union(
        plan.filter(col("action") != "deleted").select(unchanged.columns)
    )


def merge_bundles(
    table: KeyedTable, bundles: DataFrame, rules: CatalogueRules = DEFAULT_RULES
) -> MergeResult:
    """Atomically merge ``bundles`` into the stored catalogue, provided that ids stay unique."""
    existing = table.read()
    plan = plan_merge(existing, bundles, rules=rules)
    stored_plan = table.merge(
        plan.withColumn(DELETED, col("action") == "deleted"),
        check=lambda merged: require_unique(merged, "id"),
    )
    counts = dict.fromkeys(("inserted", "updated", "deleted"), 0)
    counts.update(stored_plan.groupBy("action").count().collect())
    counts["kept"] = existing.count() - counts["updated"] - counts["deleted"]
    log.info("merged bundles into %s: %s", table.versions.root, counts)
    return MergeResult(apply_merge(existing, stored_plan), counts)


def detect_changes(
    movies: DataFrame, bundles: DataFrame, rules: CatalogueRules = DEFAULT_RULES
) -> DataFrame:
    """Return the tracked fields of existing films that ``bundles`` would change.

    Old and new values are returned as strings. Amounts are compared in whole dollars to ignore
    floating-point noise.
    """
    tracked_cols = [*TRACKED_ATTRIBUTES, *TRACKED_AMOUNTS]
    require_columns(movies, ["id", *tracked_cols], "comparing catalogues")

    def cast_to_string(name: str) -> Column:
        value = whole_dollars(col(name)) if name in TRACKED_AMOUNTS else col(name)
        return value.cast("string").alias(name)

    def select_tracked_fields(catalogue: DataFrame, alias: str) -> DataFrame:
        return catalogue.select(
            "id", struct(*map(cast_to_string, tracked_cols)).alias(alias)
        )

    def pair_values(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        return struct(old.alias("old_value"), new.alias("new_value"))

    incoming = build_catalogue(bundles, ["id", *tracked_cols], rules)
    return (
        select_tracked_fields(movies, "old")
        .join(select_tracked_fields(incoming, "new"), "id")
        .select(
            "id",
            stack_columns(
                {name: pair_values(name) for name in tracked_cols}, "field_name", "pair"
            ),
        )
        .select("id", "field_name", "pair.*")
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
