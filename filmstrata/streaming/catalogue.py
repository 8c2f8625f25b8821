"""Tables maintained incrementally from a stream of bundles.

The state store holds the latest bundle for each film, including films that do not qualify, so a
late-arriving older bundle can neither overwrite a newer one nor restore a withdrawn film. Each
micro-batch emits only the films it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from filmstrata.operators.counting import summarize
from filmstrata.operators.membership import bloom_prefilter
from filmstrata.operators.top import rank_by
from filmstrata.schemas import DOUBLE, INT, LONG, SILVER, TEXT, struct_of
from filmstrata.silver.catalogue import DEFAULT_RULES, CatalogueRules, get_latest_films
from filmstrata.sources.csv_folder import write_csv
from filmstrata.sources.keyed_table import DELETED, KeyedTable
from filmstrata.streaming.job import StreamJob, merge_batch
from filmstrata.workspace import materialize, materialize_with_count, temporary_steps

_COLLECTION = "belongs_to_collection"


class LiveCatalogue(StreamJob):
    """Keeps ``films`` equal to a full catalogue rebuild from all bundles received so far."""

    FILM: StructType = SILVER

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogueRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules = rules
        self.films = KeyedTable(spark, f"{output_dir}/films", ["id"], self.FILM)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_films = get_latest_films(stream, self.FILM.names, self.rules)
        changes = latest_films.select(
            *self.FILM.names, (~col("qualifies")).alias(DELETED)
        )
        return changes.writeStream.outputMode("update").foreachBatch(self.store)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently."""
        merge_batch(self.films, changes, batch_id)

    def result(self) -> DataFrame:
        return self.films.read()


class PopularityBoard(LiveCatalogue):
    """Maintains a leaderboard of the most popular films in the CSV folder ``board``.

    Each micro-batch is merged into ``contenders``, a top-N candidate table that holds the
    leaderboard plus a buffer. A full scan of the films is needed only when so many candidates have
    dropped in rank or been deleted that too few remain to fill the leaderboard.
    """

    FILM = struct_of(id=LONG, title=TEXT, popularity=DOUBLE, fetched_at=LONG)
    PLACED = StructType(struct_of(place=INT).fields + FILM.fields)
    LENGTH = 5
    N_CONTENDERS = 200

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogueRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir, rules)
        self.contenders = KeyedTable(
            spark, f"{output_dir}/contenders", ["place"], self.PLACED
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        changed_films = merge_batch(self.films, changes, batch_id)
        previous = self.contenders.read(before=batch_id)
        with temporary_steps():
            ranked, n_ranked = None, 0
            if cutoff := previous.orderBy(desc("place")).first():
                # Below the cutoff, an unchanged non-candidate film could outrank a changed one.
                popularity = col("popularity")
                meets_cutoff = (popularity > cutoff.popularity) | (
                    (popularity == cutoff.popularity) & (col("id") <= cutoff.id)
                )
                updates = changed_films.filter(meets_cutoff & ~col(DELETED)).select(
                    self.FILM.names
                )
                unchanged = previous.join(changed_films, "id", "left_anti").select(
                    self.FILM.names
                )
                ranked, n_ranked = materialize_with_count(
                    self._ranked(unchanged.union(updates))
                )
            if n_ranked < self.LENGTH:
                ranked = self._ranked(self.films.read())
            rank_changes = ranked.join(previous.select("place"), "place", "full")
            self.contenders.merge(
                rank_changes.withColumn(DELETED, col("id").isNull()), batch_id
            )
        write_csv(self.result(), f"{self.output_dir}/board", single_file=True)

    def result(self) -> DataFrame:
        return self.contenders.read().orderBy("place").limit(self.LENGTH)

    def _ranked(self, films: DataFrame) -> DataFrame:
        return rank_by(films, "popularity", self.N_CONTENDERS, columns=self.FILM.names)


class FranchiseTotals(LiveCatalogue):
    """Maintains per-collection ``totals`` as films are updated, withdrawn or reassigned.

    Each micro-batch re-aggregates its films' previous and current collections, so no retractions
    are needed and the sums cannot drift. Films in other collections are filtered out on read.
    """

    FILM = struct_of(
        id=LONG,
        belongs_to_collection=TEXT,
        budget_musd=DOUBLE,
        revenue_musd=DOUBLE,
        vote_average=DOUBLE,
    )
    TOTALS = struct_of(
        belongs_to_collection=TEXT,
        n_movies=LONG,
        total_budget_musd=DOUBLE,
        total_revenue_musd=DOUBLE,
        mean_rating=DOUBLE,
    )
    MIN_MOVIES = 2

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogueRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir, rules)
        self.totals = KeyedTable(
            spark, f"{output_dir}/totals", [_COLLECTION], self.TOTALS
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        changed_films = merge_batch(self.films, changes, batch_id)
        previous = self.films.read(before=batch_id).join(
            changed_films, "id", "left_semi"
        )
        collections = changed_films.select(_COLLECTION).union(
            previous.select(_COLLECTION)
        )
        measures = {
            "total_budget_musd": F.sum("budget_musd"),
            "total_revenue_musd": F.sum("revenue_musd"),
            "mean_rating": avg("vote_average"),
        }
        with temporary_steps():
            affected_collections = materialize(collections.dropna().distinct())
            candidate_films = bloom_prefilter(
                self.films.read(), affected_collections, _COLLECTION
            )
            totals = summarize(
                candidate_films, [_COLLECTION], measures, min_rows=self.MIN_MOVIES
            )
            updates = affected_collections.join(totals, _COLLECTION, "left")
            self.totals.merge(
                updates.withColumn(DELETED, col("n_movies").isNull()), batch_id
            )

    def result(self) -> DataFrame:
        return self.totals.read()
