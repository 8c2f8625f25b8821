"""Box office models: revenue forecasting and hit classification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    trim,
    when,
    zeroifnull,
)

from filmstrata.functions.measures import (
    MIN_CREDIBLE_BUDGET_MUSD,
    is_below_budget_multiple,
    is_franchise,
    primary_genre,
)
from filmstrata.models.supervised import PipelinePredictor
from filmstrata.schemas import DOUBLE

_GENRE_BUCKETS = 64
_INPUT_PREFIX = "input_"
# Log predictions are clipped to this magnitude so that exp() stays positive and finite.
_MAX_LOG = 700.0


class RevenueForecast(PipelinePredictor):
    """Ridge regression of log revenue on pre-release features."""

    PREDICTION_TYPE = DOUBLE

    def examples(self, movies: DataFrame) -> DataFrame:
        revenue = col("revenue_musd")
        return _build_examples(
            movies, when(revenue > 0, log(revenue)), _production_features()
        )

    def estimator(self, train_df: DataFrame) -> Pipeline:
        regression = LinearRegression(labelCol="target", regParam=0.02, solver="normal")
        return Pipeline(stages=[*_build_feature_stages(train_df), regression])

    def prediction(self, model: PipelineModel) -> Column:
        return exp(greatest(least("prediction", lit(_MAX_LOG)), lit(-_MAX_LOG)))

    def quality(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        mean_target = train_df.agg(avg("target")).first()[0]
        return test_df.agg(
            count("*").alias("n_test_films"),
            avg(F.abs(log("predicted") - col("target"))).alias("mean_log_error"),
            avg(F.abs(mean_target - col("target"))).alias("baseline_mean_log_error"),
        )


class HitClassifier(PipelinePredictor):
    """Logistic regression predicting hits (5x budget) from production and audience features."""

    PREDICTION_TYPE = DOUBLE

    def examples(self, movies: DataFrame) -> DataFrame:
        audience_features = {
            "popularity": log1p("popularity"),
            "votes": log1p("vote_count"),
            "rating": col("vote_average"),
        }
        return _build_examples(
            movies,
            (~is_below_budget_multiple()).cast(DOUBLE),
            _production_features() | audience_features,
        )

    def estimator(self, train_df: DataFrame) -> Pipeline:
        classifier = LogisticRegression(
            labelCol="target", family="binomial", regParam=0.005, maxIter=50, tol=1e-4
        )
        return Pipeline(stages=[*_build_feature_stages(train_df), classifier])

    def prediction(self, model: PipelineModel) -> Column:
        return vector_to_array(col("probability"))[1]

    def quality(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="predicted", labelCol="target", numBins=0
        )
        has_both_classes = F.min("target") < F.max("target")
        return test_df.agg(
            count("*").alias("n_test_films"),
            count_if(col("target") == 1).alias("n_test_hits"),
            when(has_both_classes, evaluator.evaluate(test_df)).alias("area_under_roc"),
        )


def _production_features() -> dict[str, Column]:
    budget = col("budget_musd")
    return {
        "budget": when(budget >= MIN_CREDIBLE_BUDGET_MUSD, log(budget)),
        "franchise": is_franchise().cast(DOUBLE),
        "runtime": log1p("runtime"),
        "cast_size": log1p("cast_size"),
        "crew_size": log1p("crew_size"),
    }


def _build_examples(
    movies: DataFrame, target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Build examples from films with a positive budget.

    Null features are filled with 0 and flagged by a missing-value indicator, whose learned weight
    substitutes for the feature.
    """
    imputed_features = [
        zeroifnull(feature).alias(f"{_INPUT_PREFIX}{name}")
        for name, feature in features.items()
    ]
    missing_indicators = [
        feature.isNull().alias(f"{_INPUT_PREFIX}no_{name}")
        for name, feature in features.items()
    ]
    return movies.filter(col("budget_musd") > 0).select(
        "id",
        "release_date",
        target.alias("target"),
        lower(trim(primary_genre())).alias("genre"),
        *imputed_features,
        *missing_indicators,
    )


def _build_feature_stages(examples: DataFrame) -> list[Transformer]:
    numeric_cols = [name for name in examples.columns if name.startswith(_INPUT_PREFIX)]
    return [
        FeatureHasher(
            inputCols=["genre"], outputCol="genre_flags", numFeatures=_GENRE_BUCKETS
        ),
        VectorAssembler(inputCols=[*numeric_cols, "genre_flags"], outputCol="features"),
    ]
