"""Tests for track records on synthetic films, with and without hot keys."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from functools import partial
from statistics import fmean

import pytest

from filmstrata.network import track_record
from filmstrata.network.track_record import track_records
from filmstrata.operators.skew import HOT_KEY_ROWS, hot_keys
from tests.builders import make_dated_film, film, table
from tests.support import assert_same_rows, plans_of_all_steps, rows, settings


@pytest.fixture(params=[HOT_KEY_ROWS, 4], ids=["nobody", "some"])
def prolific(request, monkeypatch):
    monkeypatch.setattr(
        track_record, "hot_keys", partial(hot_keys, hot_key_rows=request.param)
    )


def test_matches_brute_force_with_tied_release_dates(spark, prolific):
    rng = random.Random(3)
    people = ["Star"] * 30 + [f"Player {n}" for n in range(90)]
    films = [
        film(
            n,
            release_date=date(1970, 1, 1) + timedelta(rng.randint(-6, 6)),
            revenue_musd=rng.choice([None, 0.0, rng.uniform(0, 900)]),
            director=rng.choice(people),
            cast_names="|".join(rng.choices(people, k=3)),
        )
        for n in range(120)
    ]

    def get_prior_revenues(person: str, column: str, release_date: date) -> list[float]:
        prior_films = [
            f
            for f in films
            if person in f[column].split("|") and f["release_date"] < release_date
        ]
        return [f["revenue_musd"] for f in prior_films if f["revenue_musd"] is not None]

    def count_and_mean(values: list[float]) -> tuple:
        return len(values), fmean(values) if values else None

    expected = []
    for f in films:
        release_date, actors = f["release_date"], set(f["cast_names"].split("|"))
        director_stats = count_and_mean(
            get_prior_revenues(f["director"], "director", release_date)
        )
        actor_means = [
            fmean(revenues)
            for actor in actors
            if (revenues := get_prior_revenues(actor, "cast_names", release_date))
        ]
        expected.append(
            (f["id"], f["revenue_musd"], *director_stats, *count_and_mean(actor_means))
        )
    assert_same_rows(rows(track_records(table(spark, "movies", films))), expected)


def test_handles_duplicate_ids_and_null_or_blank_names(spark, prolific):
    films = 2 * [
        make_dated_film(1, 2000, revenue_musd=10.0, director="", cast_names="A|B")
    ]
    films += 2 * [
        make_dated_film(2, 2001, revenue_musd=40.0, director="", cast_names="A| |A")
    ]
    films += [make_dated_film(3, 2002, director="", cast_names="B||A")]
    films += [
        make_dated_film(4, 2000, revenue_musd=7.0),
        make_dated_film(5, 2003, cast_names=" | "),
    ]
    films += [film(6, revenue_musd=99.0, director="", cast_names="A")]
    # Duplicate ids fan out in the join: each row matches the director record of every duplicate.
    expected = 2 * [(1, 10.0, 0, None, 0, None)] + 4 * [(2, 40.0, 2, 10.0, 2, 10.0)]
    expected += [(3, None, 4, 25.0, 2, 17.5)]
    expected += [(4, 7.0, 0, None, 0, None), (5, None, 0, None, 0, None)]
    assert_same_rows(rows(track_records(table(spark, "movies", films))), expected)


def test_empty_input_returns_no_records(spark):
    assert track_records(table(spark, "movies", [])).isEmpty()


def test_unskewed_credits_are_shuffled_once_by_person(spark):
    films = [make_dated_film(n, 2000 + n, director="D", cast_names="A") for n in (1, 2)]
    aqe_disabled = settings(spark, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, plans_of_all_steps(spark) as plans:
        track_records(table(spark, "movies", films)).collect()
    non_sampling_plans = "".join(plan for plan in plans if "Sample" not in plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((actor|director)#", non_sampling_plans
    )
    assert sorted(shuffle_keys) == ["actor", "director"]
