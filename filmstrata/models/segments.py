"""Performance segments: k-means on budget, revenue, popularity and rating.

Initial centroids are sampled using hashes of the film ids, and every mean is rounded, so the
segments do not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
)

from filmstrata.operators.counting import summarize
from filmstrata.sources.tables import write_table
from filmstrata.workspace import materialize

AXES = ("log_budget", "log_revenue", "log_popularity", "rating")

# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 100
_DIGITS = 10

Point = Sequence[float]


def extract_film_features(movies: DataFrame) -> DataFrame:
    """Return ``id`` and the unscaled ``AXES`` features for films that have all four."""
    positive = movies.filter("budget_musd > 0 AND revenue_musd > 0 AND popularity > 0")
    features = [
        log("budget_musd"),
        log("revenue_musd"),
        log("popularity"),
        "vote_average",
    ]
    return (
        positive.filter("vote_average IS NOT NULL")
        .select("id", *features)
        .toDF("id", *AXES)
    )


def fit_segments(
    movies: DataFrame, output_dir: str, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Fit k-means and return ``id, segment, distance``.

    ``distance`` is measured from the segment mean, in standard deviations. Writes the scaling
    parameters and centroids to ``model``, and each segment's size and standardised feature means
    to ``segments``.
    """

    def stddev_or_null(feature: str) -> Column:
        return when(F.min(feature) < F.max(feature), stddev_pop(feature))

    raw_features = extract_film_features(movies)
    scaling = materialize(
        raw_features.agg(
            array(*map(avg, AXES)).alias("means"),
            array(*map(stddev_or_null, AXES)).alias("deviations"),
        )
    )
    points = materialize(_standardise(raw_features, scaling.first()))
    centroids = _fit_kmeans(points, n_segments, seed)
    centroids_col = lit(centroids).cast("array<array<double>>")
    write_table(scaling.withColumn("centres", centroids_col), f"{output_dir}/model")

    assigned = _assign_nearest_centroid(points, centroids)
    means = summarize(
        assigned, ["segment"], {f"mean_{name}": avg(name) for name in AXES}
    )
    segments = broadcast(write_table(means, f"{output_dir}/segments"))
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in AXES))
    return assigned.join(segments, "segment").select(
        "id", "segment", distance.alias("distance")
    )


def assign_segments(movies: DataFrame, output_dir: str) -> DataFrame:
    """Return ``id, segment`` for ``movies`` using the model saved by :func:`fit_segments`."""
    model = movies.sparkSession.read.parquet(f"{output_dir}/model").first()
    return _assign_nearest_centroid(
        _standardise(extract_film_features(movies), model), model.centres
    ).select("id", "segment")


def _standardise(points: DataFrame, scaling: Row) -> DataFrame:
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(AXES, *map(_round_values, scaling[:2]))
        }
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add the nearest centroid's index as ``segment`` and its squared distance as ``cost``."""
    cost_exprs = [
        " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(AXES, centroid)
        )
        for centroid in centroids
    ]
    cost_array = f"array({', '.join(cost_exprs or ['1D'])})"
    return points.selectExpr(
        "*",
        f"array_min({cost_array}) AS cost",
        f"int(array_position({cost_array}, array_min({cost_array})) - 1) AS segment",
    )


def _fit_kmeans(points: DataFrame, n_segments: int, seed: int) -> list[Point]:
    """Run Lloyd's algorithm, resampling the centroid of any empty cluster."""
    means: list[Point] = []
    for _ in range(_MAX_ITERATIONS):
        centroids = _sample_missing_centroids(means, points, n_segments, seed)
        mean_rows = sorted(
            _assign_nearest_centroid(points, centroids)
            .groupBy("segment")
            .avg(*AXES)
            .collect()
        )
        means = [_round_values(row[1:]) for row in mean_rows]
        shifts = map(math.dist, centroids, means)
        if len(means) == len(centroids) and max(shifts, default=0) <= _TOLERANCE:
            break
    return centroids


def _sample_missing_centroids(
    centroids: list[Point], points: DataFrame, n_segments: int, seed: int
) -> list[Point]:
    """Sample additional centroids with probability proportional to ``cost``, as in k-means++."""
    while len(centroids) < n_segments:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), lit(len(centroids)), "id"), 12
        )
        sampling_key = -log((hash_bits + 0.5) / 2**52) / col("cost")
        candidates = _assign_nearest_centroid(points, centroids).filter(col("cost") > 0)
        if (
            sampled := candidates.orderBy(sampling_key, "id").select(*AXES).first()
        ) is None:
            break
        centroids = [*centroids, list(sampled)]
    return centroids


def _round_values(values: Sequence[float | None]) -> list[float]:
    """Round off the least significant digits, which depend on summation order."""
    return [float(f"{value or 0.0:.{_DIGITS}g}") for value in values]
