"""Test the physical plan properties that determine whether a job scales to large tables."""

from __future__ import annotations

import re

import pytest

from filmstrata.bronze import queries as bronze
from filmstrata.bronze.landing import land_missing
from filmstrata.gold import queries as gold
from filmstrata.gold import rankings, search
from filmstrata.gold.table import with_measures
from filmstrata.models import queries as models
from filmstrata.network import queries as network
from filmstrata.operators.top import rank_by
from filmstrata.silver import queries as silver
from filmstrata.sources.landing_zone import LandingZone
from filmstrata.sources.tables import read_table
from filmstrata.sql_text import load_sql
from tests.support import (
    assert_matches_sql,
    data_dir,
    physical_plan,
    plans_of_all_steps,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast and AQE disabled and plan metadata untruncated."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


@pytest.mark.parametrize(
    "job, expected",
    [
        (gold.yearly_revenue, "release_date revenue_musd"),
        (gold.top_directors, "director budget_musd revenue_musd vote_average"),
        (gold.revenue_box_by_franchise, "belongs_to_collection revenue_musd"),
        (silver.monthly_vote_gains, "movie_id fetched_at movie vote_count"),
        (silver.retired_ids, "movie_id fetched_at movie id"),
    ],
)
def test_scans_prune_unused_columns(large, job, expected):
    plan_lines = physical_plan(job(large, data_dir("sf0.001"))).splitlines()
    input_scans = " ".join(line for line in plan_lines if "sf0.001" in line)
    assert columns_read(input_scans) == set(expected.split())


def test_ranking_pushes_down_filters_and_takes_top_n_without_shuffle(large):
    movies_df = read_table(large, data_dir("sf0.001"), "movies")
    plan = physical_plan(
        rank_by(movies_df, "vote_average", filters=["vote_count >= 10"])
    )
    assert "GreaterThanOrEqual(vote_count,10)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_rankings_share_one_scan_and_apply_limit_before_shuffle(large):
    movies_df = with_measures(read_table(large, data_dir("sf0.001"), "movies"))
    rankings_df = rankings.rank_all(
        movies_df, rankings.MONEY_RANKINGS + rankings.AUDIENCE_RANKINGS
    )
    plan = physical_plan(rankings_df)
    assert plan.count("FileScan") == 1 and "overview" not in columns_read(plan)
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "job",
    [
        gold.movie_ranks,
        gold.director_rank_shift,
        gold.franchise_sequel_trend,
        gold.attribute_performance,
        gold.revenue_box_outliers,
        gold.saved_search_batch,
        gold.search_genres_actor,
        network.costar_pairs,
        network.similar_casts,
        network.talent_track_record,
        models.genre_from_overview,
        silver.duplicate_movies,
    ],
)
def test_full_table_reports_avoid_single_partitions_cross_joins_and_python_udfs(
    large, job
):
    with plans_of_all_steps(large) as plans:
        job(large, data_dir("sf0.001")).collect()
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|InArrow|percentile", plan
        )
        # A single-partition exchange may only merge partial aggregates (one row per partition).
        assert all(
            "partial_" in child
            for child in re.findall(r"SinglePartition.*\n(.*)", plan)
        )


def test_costars_are_shuffled_as_arrays_then_exploded_and_counted_in_one_stage(large):
    plan = physical_plan(network.costar_pairs(large, data_dir("sf0.001")))
    downstream, explode_node, upstream = plan.partition("Generate explode(partners")
    assert (
        explode_node
        and "Exchange hashpartitioning(actor_no_b" in upstream.splitlines()[1]
    )
    same_stage = downstream.rpartition("Exchange")[2]
    assert same_stage.count("HashAggregate") == 2
    assert re.search(r"Filter.*n_movies\S* >= 2", same_stage)


def test_franchise_comparison_scans_catalogue_at_most_three_times(large):
    with plans_of_all_steps(large) as plans:
        gold.franchise_vs_standalone(large, data_dir("sf0.001")).collect()
    assert len(re.findall("FileScan.*movies.parquet", "\n".join(plans))) <= 3


def test_landing_prefilters_responses_and_shuffles_each_body_once(large):
    with plans_of_all_steps(large) as plans:
        bronze.bronze_landing(large, data_dir("sf0.001"))
    selection_plan, payload_plan = [
        plan for plan in plans if "_responses.parquet" in plan
    ]
    aggregate_input = selection_plan.partition("partial_min")[2].partition(
        "detail_responses"
    )[0]
    assert re.search("BroadcastHashJoin.*LeftSemi", aggregate_input)
    assert (
        "credit_responses" not in selection_plan
        and "partial_min(turn" in selection_plan
    )
    downstream = payload_plan.partition("BroadcastHashJoin")[0]
    # One of the two exchanges shuffles only the narrow rows of the selected fetches.
    assert (
        downstream.count("Exchange") == 2
        and payload_plan.count("_responses.parquet") == 2
    )


def test_landing_skips_response_logs_when_no_ids_are_new(large, tmp_path):
    details_df, credits_df, files_df = (
        read_table(large, data_dir("sf0.001"), name)
        for name in ("detail_responses", "credit_responses", "landed_files")
    )
    zone = LandingZone(large, str(tmp_path), files_df)
    with plans_of_all_steps(large) as plans:
        land_missing(
            zone.landed_ids().select("movie_id"), details_df, credits_df, zone, "run"
        ).collect()
    assert not any("_responses.parquet" in plan for plan in plans)


def test_saved_searches_match_sql_when_too_large_to_broadcast(large, monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_CHARS", 0)
    monkeypatch.setattr(search, "hot_keys", lambda df, key: ["any:"])
    input_dir = data_dir("sf0.001")
    query = load_sql("saved_search_batch")
    assert_matches_sql(gold.saved_search_batch(large, input_dir), query, input_dir)
