"""Transform nested bundles into the catalogue, with one row per released film.

Details and credits share a row, so the build needs one scan and one shuffle, which selects each
film's latest bundle. Status and completeness filters run after deduplication: a film whose latest
bundle fails them is dropped from the catalogue instead of falling back to stale data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmstrata.functions import cleaning
from filmstrata.functions.credits import MAX_CAST_NAMES, credit_columns
from filmstrata.functions.measures import to_millions
from filmstrata.functions.names import join_names
from filmstrata.operators.columns import (
    enforce_types,
    select_in_order,
    require_columns,
    require_unique,
)
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.schemas import DATE, DOUBLE, LONG, SILVER, TEXT
from filmstrata.sources.tables import publish_table

log = logging.getLogger(__name__)

RELEASED = "Released"
# Catalogue output path. This layout lets any report use ``silver`` as its data directory.
CATALOGUE_PATH = "silver/movies.parquet"

# Scalar fields extracted from a bundle's details, with their required types.
SCALAR_FIELDS = {
    "id": LONG,
    "title": TEXT,
    "tagline": TEXT,
    "overview": TEXT,
    "poster_path": TEXT,
    "original_language": TEXT,
    "status": TEXT,
    "release_date": DATE,
    "budget": DOUBLE,
    "revenue": DOUBLE,
    "runtime": DOUBLE,
    "vote_count": LONG,
    "vote_average": DOUBLE,
    "popularity": DOUBLE,
}
# Array fields in a bundle's details, mapped to the struct field that holds each element's name.
NAME_FIELDS = {
    "genres": "name",
    "spoken_languages": "english_name",
    "production_countries": "name",
    "production_companies": "name",
}
# Catalogue columns that hold pipe-delimited names.
LIST_COLUMNS = (*NAME_FIELDS, "cast_names")
# Catalogue columns that hold a single name.
SINGLE_NAME_COLUMNS = ("director", "belongs_to_collection")
# The columns of a cleaned bundle. All of them count towards a row's completeness.
CLEANED_COLUMNS = (*SILVER.names, "status", "budget", "revenue")


@dataclass(frozen=True)
class CatalogueRules:
    """Configuration for building the catalogue.

    ``recency`` lists the ordering columns used to select each film's latest bundle.
    ``min_known`` is the minimum number of non-null cleaned columns.
    """

    recency: tuple[str, ...] = ("fetched_at", "movie_id")
    min_known: int = 10
    placeholders: tuple[str, ...] = cleaning.PLACEHOLDERS
    cast_names_kept: int = MAX_CAST_NAMES
    cast_by_billing: bool = False


DEFAULT_RULES = CatalogueRules()


def flatten(
    bundles: DataFrame,
    rules: CatalogueRules = DEFAULT_RULES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Flatten bundles into typed, uncleaned rows, keeping recency columns and ``extra_cols``."""
    require_columns(
        bundles, ["movie", "credits", *rules.recency], "building the catalogue"
    )
    movie = col("movie")
    columns = {
        **{name: movie[name] for name in SCALAR_FIELDS},
        **{name: join_names(movie[name][field]) for name, field in NAME_FIELDS.items()},
        "belongs_to_collection": movie["belongs_to_collection"]["name"],
        **credit_columns(col("credits"), rules.cast_names_kept, rules.cast_by_billing),
    }
    aliased_cols = [value.alias(name) for name, value in columns.items()]
    flattened = bundles.select(*rules.recency, *extra_cols, *aliased_cols)
    return enforce_types(flattened, SCALAR_FIELDS)


def clean_bundles(
    bundles: DataFrame,
    rules: CatalogueRules = DEFAULT_RULES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``CLEANED_COLUMNS``, recency columns and ``extra_cols`` per bundle; drop no rows."""
    nonzero_cols = {
        name: cleaning.zero_to_null(col(name))
        for name in ("budget", "revenue", "runtime")
    }
    name_cols = (*LIST_COLUMNS, *SINGLE_NAME_COLUMNS)
    return flatten(bundles, rules, extra_cols).withColumns(
        {
            **nonzero_cols,
            **{name: cleaning.blank_to_null(col(name)) for name in name_cols},
            "budget_musd": to_millions(nonzero_cols["budget"]),
            "revenue_musd": to_millions(nonzero_cols["revenue"]),
            "vote_average": cleaning.null_where(
                col("vote_average"), col("vote_count") == 0
            ),
            "overview": cleaning.placeholder_to_null(
                col("overview"), rules.placeholders
            ),
            "tagline": cleaning.placeholder_to_null(col("tagline"), rules.placeholders),
        }
    )


def is_identified() -> Column:
    """Check whether a cleaned row has the id and title needed to identify a film."""
    return col("id").isNotNull() & cleaning.has_text(col("title"))


def is_complete(rules: CatalogueRules = DEFAULT_RULES) -> Column:
    """Check whether a cleaned row has at least ``rules.min_known`` non-null values."""
    return cleaning.count_non_null(CLEANED_COLUMNS) >= rules.min_known


def is_released(status_col: str = "status") -> Column:
    """Check whether the status exactly matches ``RELEASED``; the result is never null."""
    return col(status_col).eqNullSafe(RELEASED)


def get_latest_films(
    bundles: DataFrame,
    columns: Sequence[str] = tuple(SILVER.names),
    rules: CatalogueRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``columns`` from each film's latest bundle, with a ``qualifies`` eligibility flag.

    The recency columns are always included. ``columns`` may also name other columns of
    ``bundles``. On a streaming DataFrame this is a stateful aggregation.
    """
    qualifies = (is_released() & is_complete(rules)).alias("qualifies")
    output_cols = dict.fromkeys(["id", *columns, *rules.recency])
    extra_cols = [
        name for name in output_cols if name not in (*CLEANED_COLUMNS, *rules.recency)
    ]
    candidates = (
        clean_bundles(bundles, rules, extra_cols)
        .filter(is_identified())
        .select(*output_cols, qualifies)
    )
    return latest_per_key(candidates, ["id"], rules.recency)


def build_catalogue(
    bundles: DataFrame,
    columns: Sequence[str] = tuple(SILVER.names),
    rules: CatalogueRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the catalogue from ``bundles``, optionally selecting a subset of its columns."""
    return select_in_order(
        get_latest_films(bundles, columns, rules).filter("qualifies"), columns
    )


def publish_catalogue(
    bundles: DataFrame, path: str, rules: CatalogueRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the Silver table at ``path`` once the new one is fully written with unique ids."""

    def validate_unique_ids(staged: DataFrame) -> None:
        log.info("publishing %d films at %s", require_unique(staged, "id"), path)

    return publish_table(
        build_catalogue(bundles, rules=rules), path, validate_unique_ids
    )
