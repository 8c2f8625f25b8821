"""Model tests: accuracy on held-out films, data leakage and degenerate training sets."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from filmstrata.models import queries, segments
from filmstrata.models.box_office import HitClassifier, RevenueForecast
from filmstrata.models.genres import GenreClassifier
from filmstrata.models.supervised import TRAIN_BEFORE
from filmstrata.operators.skew import hot_keys
from filmstrata.workspace import materialize, materialize_steps
from tests.builders import make_dated_film, film, table
from tests.support import assert_same_rows, data_dir, rows


@pytest.fixture(scope="module")
def films() -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir('sf0.01')}/movies.parquet").set_index("id")
    return pdf.assign(old=pd.to_datetime(pdf.release_date) < pd.Timestamp(TRAIN_BEFORE))


@pytest.fixture(scope="module")
def movies(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/movies.parquet")


def run(job, spark, folder) -> pd.DataFrame:
    return job(spark, data_dir("sf0.01"), str(folder)).toPandas().set_index("id")


def read_quality_report(folder) -> dict:
    return json.loads(
        "".join(part.read_text() for part in folder.glob("quality/*.json"))
    )


def test_revenue_forecast_beats_mean_baseline_on_test_set(spark, films, tmp_path):
    predictions = run(queries.revenue_forecast, spark, tmp_path)
    eligible = films[films.budget_musd > 0]
    train_set = eligible[eligible.old & (eligible.revenue_musd > 0)]
    assert sorted(predictions.index) == sorted(
        eligible.index.difference(train_set.index)
    )
    assert np.isfinite(np.log(predictions.predicted_revenue_musd)).all()

    test_set = predictions[predictions.is_test]
    actual = np.log(films.revenue_musd[test_set.index])
    error = (np.log(test_set.predicted_revenue_musd) - actual).abs().mean()
    assert error <= 0.7 * (np.log(train_set.revenue_musd).mean() - actual).abs().mean()
    assert read_quality_report(tmp_path)["mean_log_error"] == pytest.approx(error)


def test_hit_classifier_meets_auc_threshold_on_test_set(spark, tmp_path):
    predictions = run(queries.hit_classifier, spark, tmp_path)
    assert predictions.hit_probability.between(0, 1).all()
    negatives, positives = (
        group.hit_probability.to_numpy() for _, group in predictions.groupby("is_hit")
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_genre_classifier_beats_majority_class_baseline(spark, tmp_path):
    predictions = run(queries.genre_from_overview, spark, tmp_path)
    assert predictions.predicted_genre.notna().all()
    test_set = predictions.dropna()
    accuracy = (test_set.known_genre == test_set.predicted_genre).mean()
    assert accuracy >= test_set.known_genre.value_counts(normalize=True).max() + 0.2
    assert read_quality_report(tmp_path)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("predictor", [RevenueForecast, HitClassifier])
def test_held_out_revenue_does_not_leak_into_predictions(movies, tmp_path, predictor):
    is_train = col("release_date") < TRAIN_BEFORE
    altered = movies.withColumn(
        "revenue_musd", when(is_train, col("revenue_musd")).otherwise(1.0)
    )
    original_predictions, altered_predictions = (
        rows(predictor(str(tmp_path)).train_and_score(df).select("id", "predicted"))
        for df in (movies, altered)
    )
    assert_same_rows(original_predictions, altered_predictions)


@pytest.mark.parametrize(
    "predictor, learned",
    [(RevenueForecast, 3.0), (HitClassifier, 0.0), (GenreClassifier, "noir")],
)
def test_handles_empty_and_single_row_training_sets(
    spark, tmp_path, predictor, learned
):
    unlabeled = film(1, budget_musd=1.0, overview="", runtime=-5.0)
    labeled = make_dated_film(
        2, 2000, budget_musd=1.0, revenue_musd=3.0, genres=" Noir|X", overview="rain"
    )
    for records, expected in (([unlabeled], None), ([unlabeled, labeled], learned)):
        scored = predictor(str(tmp_path)).train_and_score(
            table(spark, "movies", records)
        )
        assert_same_rows(rows(scored), [(1, None, expected)])


def test_segments_are_compact_deterministic_and_reusable(
    spark, films, movies, tmp_path
):
    result = run(queries.movie_segments, spark, tmp_path)
    eligible = films.query(
        "budget_musd > 0 and revenue_musd > 0 and popularity > 0 and vote_average >= 0"
    )
    points = np.log(eligible[["budget_musd", "revenue_musd", "popularity"]]).join(
        eligible.vote_average
    )
    points = (points - points.mean()) / points.std(ddof=0)
    assert sorted(result.index) == sorted(points.index) and set(result.segment) == set(
        range(6)
    )

    result = result.loc[points.index]
    centroids = points.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.45 * (points**2).sum().sum()

    assert dict(rows(segments.assign_segments(movies, str(tmp_path)))) == dict(
        result.segment
    )
    rerun_result = run(queries.movie_segments, spark, tmp_path / "again")
    assert dict(rerun_result.segment) == dict(result.segment)


@pytest.mark.parametrize(
    "ratings", [[], [5.0], [5.0] * 300 + [5.0001, 5.0002, 5.001, 6.0, 9.0]]
)
def test_up_to_six_distinct_points_each_get_their_own_segment(spark, tmp_path, ratings):
    shared_fields = {"budget_musd": 0.1, "revenue_musd": 2.0, "popularity": 3.0}
    records = [
        film(n, vote_average=rating, **shared_fields)
        for n, rating in enumerate(ratings)
    ]
    result = rows(
        segments.fit_segments(
            table(spark, "movies", [*records, film(-1)]), str(tmp_path)
        )
    )
    assert len(result) == len(ratings) and len({row[1] for row in result}) == len(
        set(ratings)
    )
    assert [row[2] for row in result] == pytest.approx([0] * len(ratings), abs=1e-9)


def test_segments_are_independent_of_input_partitioning(movies, tmp_path):
    first, *others = (
        dict(
            rows(
                segments.fit_segments(movies.repartition(n), str(tmp_path)).drop(
                    "distance"
                )
            )
        )
        for n in (1, 4, 7)
    )
    assert others == [first, first]


def test_materialize_steps_deletes_intermediate_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("filmstrata.workspace.shared_folder", lambda _: str(tmp_path))

    def double_ids(df):
        assert len(list(tmp_path.glob("filmstrata/step-*"))) == 1
        return df.select((2 * col("id")).alias("id"))

    assert sorted(rows(materialize_steps(spark.range(3), [double_ids] * 3))) == [
        (0,),
        (8,),
        (16,),
    ]
    assert len(list(tmp_path.glob("filmstrata/step-*"))) == 1


def test_genre_classifier_does_not_truncate_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"w{n}" for n in range(140_000))
    records = [
        make_dated_film(ord(g), 2000, genres=g, overview=f"{filler} only{g}")
        for g in "ab"
    ]
    records += [film(8, overview="OnlyA"), film(9, overview="onlyb")]
    predictions = GenreClassifier(str(tmp_path)).train_and_score(
        table(spark, "movies", records)
    )
    assert sorted(rows(predictions)) == [(8, None, "a"), (9, None, "b")]
