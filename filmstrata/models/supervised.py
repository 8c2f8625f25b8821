"""Base classes for supervised models that train on older films and score all others."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from filmstrata.session import coalesce_for_aggregation
from filmstrata.sources.tables import write_table

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2018, 1, 1)


class Predictor(ABC):
    """Base class for a model that predicts one ``target`` and writes under ``output_dir``.

    Labelled films released before ``train_before`` form the training set. All other films are
    scored, and the labelled ones among them form the test set.
    """

    PREDICTION_TYPE: DataType

    def __init__(self, output_dir: str, train_before: date = TRAIN_BEFORE) -> None:
        self.output_dir = output_dir
        self.model_path = f"{output_dir}/model"
        self.train_before = train_before

    @abstractmethod
    def examples(self, movies: DataFrame) -> DataFrame:
        """Return eligible films with ``id``, ``release_date``, nullable ``target`` and features."""

    @abstractmethod
    def fit(self, train_df: DataFrame) -> None:
        """Train on rows from :meth:`examples` and save the model to ``model_path``."""

    @abstractmethod
    def score(self, examples: DataFrame) -> DataFrame:
        """Score :meth:`examples` rows with the saved model; return ``id, target, predicted``."""

    @abstractmethod
    def quality(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Return one row of metrics comparing ``predicted`` with ``target`` in ``test_df``."""

    def train_and_score(self, movies: DataFrame) -> DataFrame:
        """Write ``model``, ``predictions`` and ``quality``; return ``id, target, predicted``.

        If the training set is empty, no model is fitted and all predictions are null.
        """
        examples = self.examples(movies)
        is_before_cutoff = (col("release_date") < self.train_before).eqNullSafe(True)
        is_train = col("target").isNotNull() & is_before_cutoff
        train_df = examples.filter(is_train)
        scoring_df = examples.filter(~is_train)
        path = f"{self.output_dir}/predictions"
        if train_df.isEmpty():
            log.warning("%s has no films to learn from", type(self).__name__)
            null_prediction = lit(None).cast(self.PREDICTION_TYPE).alias("predicted")
            return write_table(scoring_df.select("id", "target", null_prediction), path)

        self.fit(train_df)
        predictions = write_table(self.score(scoring_df), path)
        metrics = self.quality(train_df, predictions.filter(col("target").isNotNull()))
        metrics.write.json(
            f"{self.output_dir}/quality", mode="overwrite", ignoreNullFields=False
        )
        report = movies.sparkSession.read.text(f"{self.output_dir}/quality").first()
        log.info("%s on the test films: %s", type(self).__name__, report.value)
        return predictions


class PipelinePredictor(Predictor):
    """A predictor backed by an MLlib pipeline."""

    @abstractmethod
    def estimator(self, train_df: DataFrame) -> Pipeline:
        """Build the pipeline to fit."""

    @abstractmethod
    def prediction(self, model: PipelineModel) -> Column:
        """Return the prediction expression over the fitted pipeline's output columns."""

    def fit(self, train_df: DataFrame) -> None:
        model = self.estimator(train_df).fit(coalesce_for_aggregation(train_df))
        model.write().overwrite().save(self.model_path)

    def score(self, examples: DataFrame) -> DataFrame:
        model = PipelineModel.load(self.model_path)
        scored = model.transform(examples.withColumnRenamed("target", "withheld"))
        return scored.select(
            "id",
            col("withheld").alias("target"),
            self.prediction(model).alias("predicted"),
        )
