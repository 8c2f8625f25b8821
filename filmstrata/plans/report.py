"""The standard report on a catalogue: searches, comparisons and chart data, as CSV folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from filmstrata.gold import queries as gold
from filmstrata.session import run_concurrently
from filmstrata.sources.csv_folder import read_csv, write_csv
from filmstrata.workspace import temporary_steps

Analysis = Callable[[SparkSession, str], DataFrame]

STANDARD_ANALYSES: tuple[Analysis, ...] = (
    gold.attribute_value_counts,
    gold.attribute_token_counts,
    gold.search_genres_actor,
    gold.search_actor_director,
    gold.franchise_vs_standalone,
    gold.top_franchises,
    gold.top_directors,
    gold.chart_revenue_vs_budget,
    gold.under_five_times_budget,
    gold.roi_by_primary_genre,
    gold.chart_popularity_vs_rating,
    gold.yearly_revenue,
    gold.revenue_box_by_franchise,
    gold.revenue_box_outliers,
    gold.chart_top_profit,
    gold.director_total_revenue,
    gold.director_mean_revenue,
)


def publish_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    analyses: Sequence[Analysis] = STANDARD_ANALYSES,
) -> DataFrame:
    """Replace one CSV folder per analysis, and return ``analysis, n_rows`` as read back."""

    def publish(analysis: Analysis) -> DataFrame:
        path = f"{output_dir}/{analysis.__name__}"
        with temporary_steps():
            result = analysis(spark, data_dir)
            write_csv(result, path)
        return read_csv(spark, path, result.schema).agg(
            lit(analysis.__name__).alias("analysis"), count("*").alias("n_rows")
        )

    return reduce(DataFrame.union, run_concurrently(spark, publish, analyses))
