"""Extract catalogue columns from a movie's cast and crew arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    get,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from filmstrata.functions.names import join_names

DIRECTOR_JOB = "Director"
MAX_CAST_NAMES = 30


def first_director(crew: Column) -> Column:
    """Return the name of the first crew member whose job equals ``DIRECTOR_JOB``, or null."""
    return get(crew["name"], array_position(crew["job"], DIRECTOR_JOB).cast("int") - 1)


def director_ids(crew: Column) -> Column:
    """Return the distinct non-null person ids of all directors in a crew array."""
    ids = crew["id"]
    # Access the two fields rather than whole structs to allow Parquet nested column pruning.
    nullable_ids = zip_with(
        crew["job"], ids, lambda job, id_: when(job == DIRECTOR_JOB, id_)
    )
    return array_compact(array_distinct(nullable_ids))


def names_by_billing(cast: Column) -> Column:
    """Return cast names sorted by billing order, nulls last; ties keep their original order."""
    sortable_cast = transform(
        cast,
        lambda entry, position: struct(
            entry["order"].isNull().alias("unbilled"),
            entry["order"].alias("billing"),
            position.alias("position"),
            entry["name"].alias("name"),
        ),
    )
    return sort_array(sortable_cast)["name"]


def credit_columns(
    credits: Column, max_cast_names: int = MAX_CAST_NAMES, by_billing: bool = False
) -> dict[str, Column]:
    """Build columns for the first director, leading cast names, and cast and crew sizes.

    Cast names are taken in array order, or in billing order if ``by_billing`` is set. Both string
    columns may be blank. The sizes include null elements and are null for a missing array.
    """
    cast, crew = credits["cast"], credits["crew"]
    names = names_by_billing(cast) if by_billing else cast["name"]
    return {
        "director": first_director(crew),
        "cast_names": join_names(F.slice(names, 1, max_cast_names)),
        "cast_size": array_size(cast["name"]),
        "crew_size": array_size(crew["job"]),
    }
