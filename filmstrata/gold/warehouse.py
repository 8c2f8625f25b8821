"""The catalogue as a star schema, keyed by source ids to distinguish entities with the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    min_by,
    struct,
)

from filmstrata.functions.cleaning import blank_to_null
from filmstrata.gold.table import with_measures
from filmstrata.operators.columns import require_unique, stack_columns
from filmstrata.schemas import SILVER
from filmstrata.silver.catalogue import (
    LIST_COLUMNS,
    SINGLE_NAME_COLUMNS,
    build_catalogue,
)
from filmstrata.sources.tables import write_table
from filmstrata.workspace import materialize

MEMBER_KEY = ("dimension", "member_id")
FACT_COLUMNS = [
    name for name in SILVER.names if name not in (*LIST_COLUMNS, *SINGLE_NAME_COLUMNS)
]


def publish_star_schema(bundles: DataFrame, path: str) -> DataFrame:
    """Overwrite ``films``, ``links`` and ``members`` under ``path``, and return ``members``.

    ``members`` is partitioned by dimension: genre, company, collection and person. Each member has
    the name used by the most movies, a movie count and total revenue. All tables are validated
    before any existing table is overwritten.
    """
    dim_cols = _dimension_entries()
    movies = materialize(
        build_catalogue(bundles.withColumns(dim_cols), [*FACT_COLUMNS, *dim_cols])
    )
    facts = with_measures(movies.select(FACT_COLUMNS))
    stack_expr = stack_columns(
        {name: col(name) for name in dim_cols}, "dimension", "listed"
    )
    unpivoted = movies.select("id", "revenue_musd", stack_expr)
    member_ids = array_distinct(array_compact("listed.id"))
    movie_members = unpivoted.withColumn("member_id", explode(member_ids))
    links = movie_members.select("id", *MEMBER_KEY)

    name_counts = (
        unpivoted.select("dimension", inline(array_distinct("listed")))
        .filter(col("id").isNotNull() & blank_to_null(col("name")).isNotNull())
        .groupBy("dimension", col("id").alias("member_id"), "name")
        .count()
    )
    canonical_names = name_counts.groupBy(*MEMBER_KEY).agg(
        min_by("name", struct(-col("count"), "name")).alias("member_name")
    )
    totals = movie_members.groupBy(*MEMBER_KEY).agg(
        count("*").alias("n_movies"), F.sum("revenue_musd").alias("total_revenue_musd")
    )
    members = materialize(canonical_names.join(totals, list(MEMBER_KEY), "right"))

    validate_star_schema(facts, links, members)
    write_table(facts, f"{path}/films")
    write_table(links, f"{path}/links")
    writer = members.write.partitionBy("dimension").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(f"{path}/members", mode="overwrite")
    stored = bundles.sparkSession.read.schema(members.schema).parquet(f"{path}/members")
    return stored.select(members.columns)


def validate_star_schema(
    facts: DataFrame, links: DataFrame, members: DataFrame
) -> None:
    """Raise ``ValueError`` on duplicate keys or links that reference a missing movie or member."""
    require_unique(facts, "id")
    require_unique(members, *MEMBER_KEY)
    require_unique(links, "id", *MEMBER_KEY)
    for name, table, key in (
        ("film", facts, ["id"]),
        ("member", members, list(MEMBER_KEY)),
    ):
        if orphan := links.select(key).distinct().join(table, key, "left_anti").first():
            raise ValueError(f"a link has no {name}: {orphan.asDict()}")


def _dimension_entries() -> dict[str, Column]:
    """Map each dimension to an expression for a bundle's array of ``id, name`` structs."""

    def to_id_name_pairs(entries: Column) -> Column:
        pairs = arrays_zip(entries["id"].alias("id"), entries["name"].alias("name"))
        return coalesce(pairs, array())

    return {
        "genre": to_id_name_pairs(col("movie.genres")),
        "company": to_id_name_pairs(col("movie.production_companies")),
        "collection": to_id_name_pairs(array("movie.belongs_to_collection")),
        "person": concat(
            to_id_name_pairs(col("credits.cast")), to_id_name_pairs(col("credits.crew"))
        ),
    }
