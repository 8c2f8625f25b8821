"""Data quality checks for dropped rows, missing values and issues remaining in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from filmstrata.bronze.compaction import FETCH_KEY
from filmstrata.functions.cleaning import has_text
from filmstrata.functions.measures import MIN_CREDIBLE_BUDGET_MUSD
from filmstrata.functions.names import distinct_names, pieces
from filmstrata.operators.columns import require_columns, stack_columns
from filmstrata.operators.counting import null_counts, sum_or_zero
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.operators.skew import with_group_totals
from filmstrata.schemas import SILVER
from filmstrata.silver.catalogue import (
    CLEANED_COLUMNS,
    DEFAULT_RULES,
    LIST_COLUMNS,
    SINGLE_NAME_COLUMNS,
    CatalogueRules,
    clean_bundles,
    is_complete,
    is_identified,
    is_released,
)
from filmstrata.workspace import materialize


def count_missing_values(
    bundles: DataFrame, rules: CatalogueRules = DEFAULT_RULES
) -> DataFrame:
    """Count the nulls in each cleaned column, before any row is dropped."""
    return null_counts(clean_bundles(bundles, rules).select(*CLEANED_COLUMNS))


def row_funnel(bundles: DataFrame, rules: CatalogueRules = DEFAULT_RULES) -> DataFrame:
    """Count the rows and distinct ids remaining after each cleaning stage, in a single scan."""
    checks = struct(
        is_complete(rules).alias("complete"), is_released().alias("released")
    )
    stats_by_id = (
        clean_bundles(bundles, rules)
        .groupBy("id")
        .agg(
            count("*").alias("n_bundles"),
            count_if(is_identified()).alias("n_identified"),
            max_by(checks, when(is_identified(), struct(*rules.recency))).alias(
                "newest"
            ),
        )
    )
    n_films = count("newest")
    n_complete = count_if("newest.complete")
    n_qualified = count_if(col("newest.complete") & col("newest.released"))

    def build_stage(number: int, name: str, n_rows: Column, n_ids: Column) -> Column:
        return struct(
            lit(number).alias("stage_no"),
            lit(name).alias("stage"),
            n_rows.alias("n_rows"),
            n_ids.alias("n_ids"),
        )

    stages = array(
        build_stage(1, "bronze", sum_or_zero("n_bundles"), count("id")),
        build_stage(2, "identified", sum_or_zero("n_identified"), n_films),
        build_stage(3, "deduplicated", n_films, n_films),
        build_stage(4, "complete", n_complete, n_complete),
        build_stage(5, "released", n_qualified, n_qualified),
    )
    return stats_by_id.agg(stages.alias("stages")).select(inline("stages"))


def rejected_bundles(
    bundles: DataFrame, rules: CatalogueRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct bundle excluded from the catalogue, with all columns and a ``reason``.

    Validation results are joined on the fetch key instead of the film id, which avoids skew from
    frequently fetched films.
    """
    failed_check = when(~is_complete(rules), "too_sparse").when(
        ~is_released(), "not_released"
    )
    candidates = (
        clean_bundles(bundles, rules)
        .filter(is_identified())
        .select("id", *rules.recency, failed_check.alias("_verdict"))
    )
    latest = latest_per_key(candidates, ["id"], rules.recency).withColumnRenamed(
        "id", "_decides"
    )
    reason = (
        when(col("movie").isNull(), "no_details")
        .when(col("movie.id").isNull(), "no_id")
        .when(~has_text(col("movie.title")), "no_title")
        .when(col("_decides").isNull(), "superseded")
        .otherwise(col("_verdict"))
    )
    return (
        bundles.dropDuplicates(list(FETCH_KEY))
        .join(latest, list(FETCH_KEY), "left")
        .select(*bundles.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def find_duplicate_films(movies: DataFrame) -> DataFrame:
    """Find films with different ids but the same release date and trimmed, lowercased title."""
    require_columns(movies, ["id", "title", "release_date"], "finding double entries")
    normalized = movies.filter(col("release_date").isNotNull()).select(
        "id", "release_date", lower(trim("title")).alias("plain_title")
    )
    duplicates = with_group_totals(
        normalized,
        ["plain_title", "release_date"],
        {"canonical_id": F.min("id")},
        min_size=2,
    )
    return duplicates.select("id", "canonical_id", "group_size")


def count_quality_issues(movies: DataFrame) -> DataFrame:
    """Count films per data quality issue remaining after cleaning, with the lowest affected id."""
    require_columns(movies, SILVER.names, "checking the catalogue")
    name_arrays = array(*[pieces(col(name)) for name in LIST_COLUMNS])
    names = flatten(array_compact("_lists"))
    has_no_votes = zeroifnull("vote_count") <= 0
    checks = {
        "tiny_budget": col("budget_musd") < MIN_CREDIBLE_BUDGET_MUSD,
        "negative_revenue": col("revenue_musd") < 0,
        "no_release_date": col("release_date").isNull(),
        "rating_without_votes": col("vote_average").isNotNull() & has_no_votes,
        "blank_poster_path": trim("poster_path") == "",
        "blank_name": exists(names, lambda name: trim(name) == ""),
        "padded_name": exists(names, lambda name: trim(name) != name),
        "repeated_name": exists("_lists", lambda arr: array_distinct(arr) != arr),
    }
    agg_exprs = {
        issue: struct(
            count_if(condition).alias("n_movies"),
            F.min(when(condition, col("id"))).alias("first_id"),
        )
        for issue, condition in checks.items()
    }
    totals = movies.withColumn("_lists", name_arrays).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return totals.unpivot([], list(checks), "flaw", "found").select("flaw", "found.*")


def find_spelling_variants(movies: DataFrame) -> DataFrame:
    """Find names that differ only in case or padding, each with its most frequent spelling.

    Reports match names exactly, so these variants split one name's films across several groups.
    """
    require_columns(
        movies, [*LIST_COLUMNS, *SINGLE_NAME_COLUMNS], "finding spelling variants"
    )
    name_arrays = {name: distinct_names(col(name)) for name in LIST_COLUMNS}
    name_arrays |= {name: array_compact(array(name)) for name in SINGLE_NAME_COLUMNS}
    spellings = materialize(
        movies.select(stack_columns(name_arrays, "attribute", "names"))
        .select("attribute", explode("names").alias("spelling"))
        .groupBy("attribute", "spelling")
        .agg(count("*").alias("n_movies"))
    ).withColumn("plain", lower(trim("spelling")))
    agg_exprs = {
        "usual_spelling": min_by("spelling", struct(-col("n_movies"), "spelling"))
    }
    variants = with_group_totals(
        spellings, ["attribute", "plain"], agg_exprs, min_size=2
    )
    return variants.select("attribute", "spelling", "usual_spelling", "n_movies")
