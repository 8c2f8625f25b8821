"""Predict a film's primary genre from its overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    lower,
    min_by,
    mode,
    size,
    struct,
    trim,
)

from filmstrata.functions.cleaning import blank_to_null
from filmstrata.functions.measures import primary_genre
from filmstrata.functions.words import words
from filmstrata.models.supervised import Predictor
from filmstrata.operators.skew import hot_keys, salted_join
from filmstrata.schemas import TEXT
from filmstrata.sources.tables import write_table
from filmstrata.workspace import materialize

# Sentinel word added to every overview so that each film joins to every genre.
_ANY_OVERVIEW = ""


class GenreClassifier(Predictor):
    """Complement naive Bayes (Rennie et al., 2003) over all words, robust to class imbalance.

    Each genre is scored by how unlikely the overview is under all other genres. The model is a
    table with one row per co-occurring word and genre, and it is applied with a join.
    """

    PREDICTION_TYPE = TEXT

    def examples(self, movies: DataFrame) -> DataFrame:
        return movies.filter(col("overview").isNotNull()).select(
            "id",
            "release_date",
            blank_to_null(lower(trim(primary_genre()))).alias("target"),
            array_union(words(col("overview")), lit([_ANY_OVERVIEW])).alias("words"),
        )

    def fit(self, train_df: DataFrame) -> None:
        """Save ``word, genre, gain`` rows, plus a sentinel row per genre with ``gain_per_word``."""
        occurrences = train_df.select(
            explode("words").alias("word"), col("target").alias("genre")
        )
        counts = materialize(occurrences.groupBy("word", "genre").count())
        n_occurrences, vocab_size = counts.agg(
            F.sum("count"), count_distinct("word")
        ).first()

        smoothed_total = F.sum("count").over(Window.partitionBy("word")) + 1
        gain = _fixed_point_log(smoothed_total / (smoothed_total - col("count")))
        word_gains = counts.select("word", "genre", gain.alias("gain"))
        genre_gains = counts.groupBy("genre").agg(
            lit(_ANY_OVERVIEW).alias("word"),
            _fixed_point_log(n_occurrences + vocab_size - F.sum("count")).alias(
                "gain_per_word"
            ),
        )
        write_table(
            word_gains.unionByName(genre_gains, allowMissingColumns=True),
            self.model_path,
        )

    def score(self, examples: DataFrame) -> DataFrame:
        model = examples.sparkSession.read.parquet(self.model_path)
        occurrences = materialize(
            examples.select(
                "id",
                "target",
                size("words").alias("n_words"),
                explode("words").alias("word"),
            )
        )
        gain = coalesce("gain", col("n_words") * col("gain_per_word"))
        return (
            salted_join(occurrences, model, "word", hot_keys(occurrences, "word"))
            .groupBy("id", "target", "genre")
            .agg(F.sum(gain).alias("score"))
            .groupBy("id", "target")
            .agg(min_by("genre", struct(-col("score"), "genre")).alias("predicted"))
        )

    def quality(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        majority_class = train_df.agg(mode("target", deterministic=True)).first()[0]
        return test_df.agg(
            count("*").alias("n_test_films"),
            avg((col("predicted") == col("target")).cast("int")).alias("accuracy"),
            avg((col("target") == majority_class).cast("int")).alias(
                "baseline_accuracy"
            ),
        )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural logarithm scaled by 1e9 and rounded to a long.

    Integer sums are order-independent, so identical overviews get identical scores.
    """
    return F.round(log(value) * 1e9).cast("long")
