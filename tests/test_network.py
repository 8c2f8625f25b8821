"""Compare actor network jobs with brute-force results on synthetic casts.

The test graph contains a hub, chains and disconnected components.
"""

from __future__ import annotations

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from filmstrata.network import partners
from filmstrata.network.careers import frequent_actors
from filmstrata.network.centrality import actor_scores
from filmstrata.network.circles import actor_circles
from filmstrata.network.lookalikes import similar_cast_pairs
from filmstrata.network.partners import recurring_costars
from filmstrata.network.separation import degrees_of_separation
from filmstrata.operators.skew import HOT_KEY_ROWS, hot_keys
from tests.builders import film, table
from tests.support import assert_same_rows, rows


def _generate_cast_lists() -> dict[int, str | None]:
    rng = random.Random(5)
    actors = [f"Player {n}" for n in range(60)]
    cast_lists = [
        "|".join(rng.choices(actors[: rng.choice([9, 60])], k=rng.randint(1, 9)))
        + ("|Star" if rng.random() < 1 / 3 else "")
        for _ in range(120)
    ]
    cast_lists += [
        "Star|Link 0",
        *(f"Link {n}|Link {n + 1}|Extra {n}" for n in range(12)),
    ]
    cast_lists += [
        f"Ring {n}|Twin {n}|Ring {(n + 1) % 7}|Twin {(n + 1) % 7}" for n in range(7)
    ]
    cast_lists += ["Link 11|Way 1", "Way 1|Way 2", "Way 2|Link 2"]
    cast_lists += [
        None,
        "",
        " | ",
        "Solo",
        "Solo|Solo",
        "star| Star",
        "😀|Ａ||\t",
        "Ａ|Far",
    ]
    return dict(zip(rng.sample(range(-50, 500), len(cast_lists)), cast_lists))


SEARCH_CASES = [
    ("Star", 10**6),
    ("Link 8", 10**6),
    ("Solo", 10**6),
    ("Ring 3", 10**6),
    ("Star", 5),
]
CAST_LISTS = _generate_cast_lists()
CASTS = {
    i: {a for a in (text or "").split("|") if a.strip(" ")}
    for i, text in CAST_LISTS.items()
}
FILMS_BY_ACTOR = defaultdict(set)
for _id, _cast in CASTS.items():
    for _actor in _cast:
        FILMS_BY_ACTOR[_actor].add(_id)


@pytest.fixture(scope="module")
def movies(spark):
    return table(
        spark, "movies", [film(i, cast_names=text) for i, text in CAST_LISTS.items()]
    )


def distances_from(source_actor: str) -> dict[str, int]:
    distances, frontier, distance = {}, {source_actor}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, distance)
        frontier = {
            b for a in frontier for i in FILMS_BY_ACTOR[a] for b in CASTS[i]
        } - set(distances)
        distance += 1
    return distances


def test_actor_circles_match_connected_components(movies):
    expected = []
    for actor in FILMS_BY_ACTOR:
        component = distances_from(actor)
        expected.append(
            (
                actor,
                min(component),
                len(component),
                len({i for a in component for i in FILMS_BY_ACTOR[a]}),
            )
        )
    assert_same_rows(rows(actor_circles(movies)), expected)


@pytest.fixture(scope="module")
def separations(movies):
    """Return a future per search. Each takes many small steps, so they run concurrently."""
    with ThreadPoolExecutor() as pool:
        return {
            case: pool.submit(degrees_of_separation, movies, *case)
            for case in SEARCH_CASES
        }


@pytest.mark.parametrize("star, hot_key_rows", SEARCH_CASES)
def test_separation_matches_breadth_first_search(separations, star, hot_key_rows):
    distances = distances_from(star)

    def get_connecting_film(actor: str) -> int | None:
        parent_distance = distances.get(actor, 0) - 1
        film_ids = [
            i
            for i in FILMS_BY_ACTOR[actor]
            if any(distances.get(a) == parent_distance for a in CASTS[i])
        ]
        return min(film_ids, default=None)

    expected = [
        (actor, distances.get(actor), get_connecting_film(actor))
        for actor in FILMS_BY_ACTOR
    ]
    assert_same_rows(rows(separations[star, hot_key_rows].result()), expected)


def test_separation_traverses_thousand_edge_chain(spark):
    chain_df = table(
        spark, "movies", [film(n, cast_names=f"P{n - 1}|P{n}") for n in range(1, 1001)]
    )
    result_df = degrees_of_separation(chain_df, "P0")
    assert_same_rows(rows(result_df), [(f"P{n}", n, n or None) for n in range(1001)])


def test_separation_is_null_for_unknown_source_actor(movies):
    assert_same_rows(
        rows(degrees_of_separation(movies, "STAR")),
        [(a, None, None) for a in FILMS_BY_ACTOR],
    )


@pytest.mark.parametrize("options", [{}, {"iterations": 5, "films_per_shard": 4}])
def test_centrality_matches_reference_pagerank(movies, options):
    scores = dict.fromkeys(FILMS_BY_ACTOR, 1 / len(FILMS_BY_ACTOR))
    for _ in range(options.get("iterations", 20)):
        film_scores = {
            i: sum(scores[a] / len(FILMS_BY_ACTOR[a]) for a in cast)
            for i, cast in CASTS.items()
        }
        contributions = {
            a: sum(film_scores[i] / len(CASTS[i]) for i in ids)
            for a, ids in FILMS_BY_ACTOR.items()
        }
        scores = {
            a: 0.15 / len(FILMS_BY_ACTOR) + 0.85 * contributions[a]
            for a in FILMS_BY_ACTOR
        }
    actual = rows(actor_scores(movies, **options))
    assert_same_rows(
        actual, [(a, len(FILMS_BY_ACTOR[a]), scores[a]) for a in FILMS_BY_ACTOR]
    )
    assert sum(row[2] for row in actual) == pytest.approx(1)


@pytest.mark.parametrize(
    "job", [actor_circles, actor_scores, lambda df: degrees_of_separation(df, "A")]
)
def test_films_without_casts_produce_empty_network(spark, job):
    assert job(table(spark, "movies", [film(1), film(2, cast_names="|")])).isEmpty()


@pytest.mark.parametrize("threshold, min_actors", [(0.3, 1), (0.6, 3), (1.0, 1)])
def test_similar_casts_with_custom_thresholds(movies, threshold, min_actors):
    expected = []
    for a, b in combinations(
        sorted(i for i in CASTS if len(CASTS[i]) >= min_actors), 2
    ):
        n_shared = len(CASTS[a] & CASTS[b])
        if (similarity := n_shared / len(CASTS[a] | CASTS[b])) >= threshold:
            expected.append((a, b, n_shared, similarity))
    assert expected
    assert_same_rows(rows(similar_cast_pairs(movies, threshold, min_actors)), expected)


@pytest.mark.parametrize(
    "crowd_size, star_films",
    [(0, HOT_KEY_ROWS), (4, HOT_KEY_ROWS), (40, HOT_KEY_ROWS), (4, 10)],
)
def test_costars_are_independent_of_cast_size_and_hot_key_thresholds(
    movies, monkeypatch, crowd_size, star_films
):
    monkeypatch.setattr(
        partners, "hot_keys", partial(hot_keys, hot_key_rows=star_films)
    )
    expected = []
    for a, b in combinations(sorted(FILMS_BY_ACTOR), 2):
        if len(shared_films := FILMS_BY_ACTOR[a] & FILMS_BY_ACTOR[b]) >= 2:
            revenues = [float(i) for i in shared_films if i > 200]
            jaccard = len(shared_films) / len(FILMS_BY_ACTOR[a] | FILMS_BY_ACTOR[b])
            expected.append(
                (a, b, len(shared_films), sum(revenues) if revenues else None, jaccard)
            )
    with_revenue_df = movies.withColumn(
        "revenue_musd", when(col("id") > 200, col("id") * 1.0)
    )
    assert_same_rows(rows(recurring_costars(with_revenue_df, crowd_size)), expected)


def test_costars_with_duplicate_ids_and_null_or_blank_casts(spark):
    films = [film(1, cast_names="A|B", revenue_musd=revenue) for revenue in (2.0, 3.0)]
    # Rows with the same id and revenue are grouped into one cast containing both names twice.
    films += 2 * [film(2, cast_names="C|D", revenue_musd=1.0)] + [
        film(3, cast_names="D|C")
    ]
    films += [film(4, cast_names="E| |F|E"), film(5, cast_names="F||E|Once")]
    films += [film(6), film(7, cast_names=""), film(8, cast_names=" | ")]
    assert sorted(rows(recurring_costars(table(spark, "movies", films)))) == [
        ("A", "B", 2, 5.0, 1.0),
        ("C", "D", 5, 4.0, 5.0),
        ("E", "F", 2, None, 1.0),
    ]


def test_costars_avoid_pair_explosion_for_large_cast(spark):
    # Generating every pair in this cast would produce 800 million rows.
    names = [f"P{n}" for n in range(40_000)]
    films = [
        film(-1, cast_names="|".join(names), revenue_musd=2.0),
        film(-2, cast_names="P1|P2"),
    ]
    films += [film(n, cast_names=name) for n, name in enumerate(names)]
    assert rows(recurring_costars(table(spark, "movies", films))) == [
        ("P1", "P2", 2, 2.0, 0.5)
    ]


@pytest.mark.parametrize("share", [0.2, 0.02, 1e-6])
def test_frequent_actors_at_high_and_low_thresholds(movies, share):
    expected = [
        (a, len(ids))
        for a, ids in FILMS_BY_ACTOR.items()
        if len(ids) / len(CAST_LISTS) >= share
    ]
    assert expected
    assert_same_rows(rows(frequent_actors(movies.repartition(5), share)), expected)
