"""Revenue trends by year and within franchises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, datediff, desc, explode, lit

from filmstrata.functions.measures import primary_genre, release_year
from filmstrata.functions.names import distinct_names
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import sum_or_zero, summarize
from filmstrata.operators.ordering import with_running_columns
from filmstrata.operators.top import top_rows_per_group
from filmstrata.schemas import DOUBLE, INT, LONG, struct_of
from filmstrata.silver.merge import apply_merge, plan_merge
from filmstrata.sources.keyed_table import DELETED, KeyedTable
from filmstrata.workspace import checkpoint, materialize

YEARLY_TOTALS_SCHEMA = struct_of(
    release_year=INT, n_movies=LONG, total_revenue_musd=DOUBLE
)


def yearly_totals(movies: DataFrame) -> DataFrame:
    """Count movies and sum revenue per release year. The sum is 0 if all revenues are null."""
    require_columns(movies, ["release_date", "revenue_musd"], "yearly totals")
    revenue = movies.select(release_year(), "revenue_musd")
    return summarize(
        revenue, ["release_year"], {"total_revenue_musd": sum_or_zero("revenue_musd")}
    )


def refresh_yearly_totals(
    table: KeyedTable, movies: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Refresh the stored totals to reflect merging ``bundles`` into ``movies``; return the changes.

    Only years in which a movie is added, removed or has its revenue updated are replaced. They are
    recomputed rather than adjusted by deltas, so the refresh is idempotent and sums do not drift.
    """
    columns = ["id", "release_date", "revenue_musd"]
    current = movies.select(columns)
    plan = materialize(plan_merge(current, bundles, columns))

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select("id", release_year(), "revenue_musd", lit(sign).alias("sign"))

    deltas = to_deltas(current.join(plan, "id", "left_semi"), -1).union(
        to_deltas(plan.filter(col("action") != "deleted"), 1)
    )
    netted = deltas.groupBy("id", "release_year", "revenue_musd").agg(
        F.sum("sign").alias("net")
    )
    # At most one row per calendar year.
    changed_years = checkpoint(
        netted.filter("net != 0").select("release_year").dropna().distinct()
    )

    merged = apply_merge(current, plan).withColumn("release_year", release_year())
    recomputed = yearly_totals(
        merged.join(broadcast(changed_years), "release_year", "left_semi")
    )
    changes = changed_years.join(recomputed, "release_year", "left")
    return table.merge(changes.withColumn(DELETED, col("n_movies").isNull()))


def genre_trend(movies: DataFrame) -> DataFrame:
    """Compute yearly revenue, revenue share and year-over-year growth per primary genre."""
    require_columns(
        movies, ["genres", "release_date", "revenue_musd"], "the genre trend"
    )
    with_revenue = movies.filter(col("revenue_musd") > 0).select(
        primary_genre(), release_year(), "revenue_musd"
    )
    totals = summarize(
        with_revenue,
        ["primary_genre", "release_year"],
        {"total_revenue_musd": F.sum("revenue_musd")},
    )
    total = col("total_revenue_musd")
    previous_year = (
        Window.partitionBy("primary_genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "year_share": total / F.sum(total).over(Window.partitionBy("release_year")),
            "growth_factor": total / F.max(total).over(previous_year),
        }
    )


def top_grossing_by_year_and_genre(movies: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top-grossing movies per year and genre, ranking each in all of its genres."""
    result_cols = ["id", "title", "revenue_musd"]
    require_columns(
        movies, [*result_cols, "genres", "release_date"], "the yearly genre lists"
    )
    candidates = movies.filter(
        "release_date IS NOT NULL AND revenue_musd IS NOT NULL"
    ).select(
        release_year(),
        explode(distinct_names(col("genres"))).alias("genre"),
        *result_cols,
    )
    order = [desc("revenue_musd"), asc("id")]
    top_movies = top_rows_per_group(candidates, ["release_year", "genre"], order, top_n)
    return top_movies.select("release_year", "genre", "place", *result_cols)


def sequel_trend(movies: DataFrame) -> DataFrame:
    """Compare each dated franchise movie with its predecessor and compute cumulative revenue."""
    columns = ["id", "belongs_to_collection", "release_date", "revenue_musd"]
    require_columns(movies, columns, "the sequel trend")
    eligible = movies.filter(
        "belongs_to_collection IS NOT NULL AND release_date IS NOT NULL"
    )
    entries = with_running_columns(
        eligible.select(columns),
        keys=["belongs_to_collection"],
        order=["release_date", "id"],
        sums=["revenue_musd"],
        lags=["release_date", "revenue_musd"],
    )
    return entries.filter(col("group_size") >= 2).select(
        "id",
        "belongs_to_collection",
        col("row_no").alias("entry_no"),
        datediff("release_date", "previous_release_date").alias("days_since_previous"),
        (col("revenue_musd") - col("previous_revenue_musd")).alias(
            "revenue_change_musd"
        ),
        "running_revenue_musd",
    )
