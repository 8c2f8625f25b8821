from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm import grouping
from filmstrata.llm.minhash import MinHash, find_near_duplicates
from filmstrata.llm.queries import minhash_near_duplicates
from filmstrata.llm.screening import parity, screen_tile
from filmstrata.llm.stars import star_components
from tests.llm.texts import (
    brute_force_components,
    documents,
    apply_random_edits,
    read_table_rows,
    edge_case_rows,
    random_words,
    shingles,
    with_conflicting_columns,
)
from tests.support import data_dir, rows


def make_tile(minhash: MinHash, shingle_sets: list[np.ndarray]) -> pa.Table:
    records = [
        {
            "node": n,
            "component": n,
            "size": len(shingle_set),
            "block": 0,
            "is_stray": True,
        }
        | {"parity": parity(shingle_set), "signature": minhash.signature(shingle_set)}
        for n, shingle_set in enumerate(shingle_sets)
    ]
    return pa.Table.from_pylist(records)


def test_sample_document_clusters_match_brute_force(spark):
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in read_table_rows()}
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in brute_force_components(shingle_sets, 85).items()
    ]
    assert sorted(rows(minhash_near_duplicates(spark, data_dir("sf0.01")))) == sorted(
        expected
    )


def test_handles_skewed_buckets_chains_ties_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BLOCK_ROWS", 25)
    cluster_words = random_words("cloud", 150)
    chain_words = random_words("drift", 400)
    boundary_words = random_words("edge", 104)
    texts = [
        *[apply_random_edits(cluster_words, n, 1 + n % 4) for n in range(300)],
        *[chain_words[start : start + 104] for start in range(0, 290, 7)],
        *[random_words("form", 100) + random_words(n, 12) for n in range(60)],
        *[random_words("copied", 30)] * 200,
        *[boundary_words, boundary_words[:89], boundary_words[16:]],
        *[["Two", "words"], ["two", "WORDS"], ["two", "words", "more"], ["É"], ["é"]],
    ]
    random.Random(0).shuffle(texts)
    input_rows = [(1_000 + n, " ".join(text)) for n, text in enumerate(texts)]
    input_rows += [*edge_case_rows(), (None, input_rows[0][1]), (907, None)]

    shingle_sets = {n: shingles(row[1]) for n, row in enumerate(input_rows)}
    labels = brute_force_components(shingle_sets, 85)
    expected = Counter()
    for n, (doc_id, *_) in enumerate(input_rows):
        member_ids = {
            input_rows[other][0] for other in labels if labels[other] == labels[n]
        } - {None}
        min_id = min(member_ids, default=None)
        expected[doc_id, len(shingle_sets[n]), min_id, min_id == doc_id] += 1
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, input_rows)), MinHash(85)
    )
    assert Counter(rows(actual)) == expected


def test_screening_near_duplicates_yields_spanning_tree():
    minhash = MinHash()
    shingle_sets = minhash.sets(
        pa.array(
            [
                " ".join(apply_random_edits(random_words(0, 400), n, 1))
                for n in range(100)
            ]
        )
    )
    assert (
        len(
            list(
                screen_tile(
                    minhash, make_tile(minhash, shingle_sets), False, spanning=True
                )
            )
        )
        == 99
    )


@settings(deadline=None, derandomize=True)
@given(st.integers(1, 600), st.integers(0, 3))
def test_screening_keeps_pair_exactly_at_threshold(scale, offset):
    minhash = MinHash(85)
    hashes = np.random.default_rng(scale).integers(
        2**64, size=20 * scale, dtype=np.uint64
    )
    shingle_sets = [hashes[: (17 + offset) * scale], hashes[offset * scale :]]
    assert list(
        screen_tile(minhash, make_tile(minhash, shingle_sets), False, False)
    ) == [(1, 0)]


def test_rows_per_band_depend_on_threshold():
    assert [MinHash(percent).band_rows for percent in (50, 80, 85, 100)] == [
        2,
        5,
        6,
        192,
    ]
    with pytest.raises(ValueError, match="too few"):
        MinHash(5)


def test_star_components_labels_long_chain_and_hub(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (5, 5),
        (999, 500),
    ]
    labels = star_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(n, 100) for n in range(101, 160)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert sorted(rows(labels)) == expected
