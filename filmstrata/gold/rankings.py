"""Compute and publish top-N and bottom-N movie rankings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from filmstrata.functions.measures import MIN_RANKED_BUDGET_MUSD, MIN_RANKED_VOTES
from filmstrata.operators.columns import require_columns
from filmstrata.operators.top import RankingSpec, rank_by, top_rows_per_ranking
from filmstrata.session import run_concurrently
from filmstrata.sources.csv_folder import write_csv
from filmstrata.workspace import checkpoint

# Weight of the prior in a weighted rating: votes at the global mean added to each movie's own.
PRIOR_VOTES = 100


@dataclass(frozen=True)
class Ranking:
    """A ranking's output folder, measure, row limit, extra columns, sort order and filters."""

    folder: str
    measure: str
    length: int
    beside: tuple[str, ...] = ()
    ascending: bool = False
    filters: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The last component of the output folder path."""
        return basename(self.folder)

    @property
    def columns(self) -> list[str]:
        """The columns of the ranking's CSV file."""
        return list(dict.fromkeys(["title", self.measure, *self.beside]))

    def contest(self) -> RankingSpec:
        """Convert to a :class:`RankingSpec` in which the highest score ranks first."""
        score = -col(self.measure) if self.ascending else col(self.measure)
        for condition in self.filters:
            score = when(expr(condition), score)
        return RankingSpec(score, self.length)


_MONEY_COLUMNS = ("revenue_musd", "budget_musd", "profit_musd")
_VOTE_COLUMNS = ("vote_average", "vote_count")
_MIN_BUDGET_FILTER = (f"budget_musd >= {MIN_RANKED_BUDGET_MUSD}",)
_MIN_VOTES_FILTER = (f"vote_count >= {MIN_RANKED_VOTES}",)

# The ten published rankings.
MONEY_RANKINGS = (
    Ranking("top_revenue", "revenue_musd", 20, _MONEY_COLUMNS),
    Ranking("top_budget", "budget_musd", 20, _MONEY_COLUMNS),
    Ranking("top_profit", "profit_musd", 3, _MONEY_COLUMNS),
    Ranking("low_profit", "profit_musd", 1, _MONEY_COLUMNS, ascending=True),
    Ranking("top_roi", "roi", 3, _MONEY_COLUMNS, filters=_MIN_BUDGET_FILTER),
    Ranking(
        "low_roi", "roi", 1, _MONEY_COLUMNS, ascending=True, filters=_MIN_BUDGET_FILTER
    ),
)
AUDIENCE_RANKINGS = (
    Ranking("votes", "vote_count", 5, _VOTE_COLUMNS),
    Ranking(
        "Rates/top_rates", "vote_average", 10, _VOTE_COLUMNS, filters=_MIN_VOTES_FILTER
    ),
    Ranking(
        "Rates/least_rated_movie",
        "vote_average",
        1,
        _VOTE_COLUMNS,
        ascending=True,
        filters=_MIN_VOTES_FILTER,
    ),
    Ranking("popularity", "popularity", 5, _VOTE_COLUMNS),
)


def rank_all(movies: DataFrame, rankings: Sequence[Ranking]) -> DataFrame:
    """Return all rankings in one table: ``kpi, place, id``, output columns and ``metric_value``."""
    output_columns = list(
        dict.fromkeys(["id", *(c for ranking in rankings for c in ranking.columns)])
    )
    require_columns(movies, output_columns, "the rankings")
    specs = {ranking.name: ranking.contest() for ranking in rankings}
    metric_value = coalesce(
        *[
            when(col("kpi") == ranking.name, col(ranking.measure))
            for ranking in rankings
        ]
    )
    return top_rows_per_ranking(movies, specs, "kpi", "id").select(
        "kpi",
        "place",
        *output_columns,
        metric_value.cast("double").alias("metric_value"),
    )


def publish_rankings(
    movies: DataFrame, rankings: Sequence[Ranking], output_dir: str
) -> DataFrame:
    """Overwrite each ranking's CSV folder under ``output_dir`` and return all ranked rows."""
    ranked = checkpoint(rank_all(movies, rankings))

    def write_ranking(ranking: Ranking) -> None:
        rows = (
            ranked.filter(col("kpi") == ranking.name)
            .coalesce(1)
            .sortWithinPartitions("place")
        )
        write_csv(
            rows.select(ranking.columns),
            f"{output_dir}/{ranking.folder}",
            single_file=True,
        )

    run_concurrently(movies.sparkSession, write_ranking, rankings)
    return ranked


def top_by_weighted_rating(
    movies: DataFrame, length: int = 10, prior_votes: int = PRIOR_VOTES
) -> DataFrame:
    """Return the top movies by Bayesian average, shrinking ratings towards the mean of all votes.

    Ratings with fewer votes shrink more. Unlike a minimum vote filter, this keeps a perfect score
    just above the threshold from outranking a high score backed by thousands of votes.
    """
    columns = ["id", "title", "vote_average", "vote_count"]
    require_columns(movies, columns, "weighted ratings")
    rated = movies.filter("vote_count > 0 AND vote_average IS NOT NULL")
    votes = col("vote_count")
    rating_sum = col("vote_count") * col("vote_average")
    global_mean = rated.agg(F.sum(rating_sum) / F.sum(votes)).scalar()
    weighted_rating = (rating_sum + prior_votes * global_mean) / (votes + prior_votes)
    scored = rated.withColumn("weighted_rating", weighted_rating)
    return rank_by(
        scored, "weighted_rating", length, columns=[*columns, "weighted_rating"]
    )
