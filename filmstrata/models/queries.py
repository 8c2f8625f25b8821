"""Entry points that train models on the ``movies`` table in an input directory.

Each job writes under ``output_dir``, by default a new directory on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmstrata.models import segments
from filmstrata.models.box_office import HitClassifier, RevenueForecast
from filmstrata.models.genres import GenreClassifier
from filmstrata.sources.tables import read_table, write_table
from filmstrata.workspace import new_scratch_path, temporary_steps


def revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on older films and predict revenue for recent films and those with missing revenue."""
    model = RevenueForecast(output_dir or new_scratch_path(spark, "revenue-forecast"))
    return model.train_and_score(read_table(spark, data_dir, "movies")).select(
        "id",
        col("target").isNotNull().alias("is_test"),
        col("predicted").alias("predicted_revenue_musd"),
    )


def hit_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each non-training film earns five times its budget."""
    model = HitClassifier(output_dir or new_scratch_path(spark, "hit-classifier"))
    return model.train_and_score(read_table(spark, data_dir, "movies")).select(
        "id",
        (col("target") == 1).alias("is_hit"),
        col("predicted").alias("hit_probability"),
    )


def genre_from_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict primary genres from overviews so that genre reports can include unlabelled films."""
    model = GenreClassifier(output_dir or new_scratch_path(spark, "genre-classifier"))
    predictions = model.train_and_score(read_table(spark, data_dir, "movies"))
    return predictions.withColumnsRenamed(
        {"target": "known_genre", "predicted": "predicted_genre"}
    )


def movie_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster films into six segments by budget, revenue, popularity and rating."""
    output_dir = output_dir or new_scratch_path(spark, "segments")
    return segments.fit_segments(
        read_table(spark, data_dir, "movies"), output_dir, seed=seed
    )
