"""Connected components (circles) of the co-star network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from filmstrata.network.casts import extract_casts, explode_casts
from filmstrata.operators.components import connected_components
from filmstrata.operators.counting import summarize
from filmstrata.operators.skew import join_group_table, with_group_totals
from filmstrata.workspace import materialize


def actor_circles(movies: DataFrame) -> DataFrame:
    """Return each actor's connected component with its actor and film counts.

    A component is labelled with the actor name that sorts first.
    """
    return circles_from_casts(extract_casts(movies))


def circles_from_casts(film_casts: DataFrame) -> DataFrame:
    """Compute :func:`actor_circles` from a table of casts.

    The graph's nodes are films. Linking an actor's films to the one with the lowest id (``home``)
    gives the same components as linking all pairs. Each film is counted once, by attributing it
    to the first actor in its cast.
    """
    roles = explode_casts(film_casts.withColumn("lead", col("actors")[0]))
    aggs = {"home": F.min("id"), "n_led": count_if(col("actor") == col("lead"))}
    actors = materialize(summarize(roles, ["actor"], aggs))
    links = join_group_table(
        roles, actors.filter(col("n_movies") > 1), ["actor"], "n_movies"
    )
    labels = connected_components(
        links.select(col("id").alias("a"), col("home").alias("b"))
    )
    labelled = actors.join(
        labels.withColumnRenamed("node", "home"), "home", "left"
    ).select("actor", "n_led", coalesce("component", "home").alias("component"))
    totals = {"circle": F.min("actor"), "circle_movies": F.sum("n_led")}
    circles = with_group_totals(
        materialize(labelled), ["component"], totals, size="circle_size"
    )
    return circles.select("actor", "circle", "circle_size", "circle_movies")
