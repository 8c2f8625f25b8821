"""Entry points for actor reports on the ``movies`` table in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.network import (
    careers,
    centrality,
    circles,
    lookalikes,
    partners,
    separation,
    track_record,
)
from filmstrata.sources.tables import read_table


def actor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the career of every actor with at least two films."""
    return careers.career_summary(read_table(spark, data_dir, "movies"))


def talent_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film's revenue with that of its director's and actors' earlier films."""
    return track_record.track_records(read_table(spark, data_dir, "movies"))


def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors who appear in at least 0.5% of films, without counting every actor."""
    frequent = careers.frequent_actors(read_table(spark, data_dir, "movies"))
    return frequent.withColumnRenamed("n_movies", "approx_movies")


def actor_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and rating for actor-director pairs with more than one shared film."""
    return partners.director_partnerships(read_table(spark, data_dir, "movies"))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor pairs sharing more than one film, with the Jaccard index of their films."""
    return partners.recurring_costars(read_table(spark, data_dir, "movies"))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all actors into the connected components of the co-star network."""
    return circles.actor_circles(read_table(spark, data_dir, "movies"))


def costar_distance(
    spark: SparkSession, data_dir: str, star: str = "Brannoc Veltharis"
) -> DataFrame:
    """Compute every actor's degrees of separation from ``star``."""
    return separation.degrees_of_separation(read_table(spark, data_dir, "movies"), star)


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the film-actor graph."""
    return centrality.actor_scores(read_table(spark, data_dir, "movies"))


def similar_casts(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find films with similar casts, such as unlabelled sequels and duplicate records."""
    return lookalikes.similar_cast_pairs(
        read_table(spark, data_dir, "movies"), min_similarity
    )
