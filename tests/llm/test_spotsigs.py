from __future__ import annotations

import random
import string

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigs,
    compare_texts,
    compute_fingerprints,
    cluster_similar_documents,
)
from tests.llm.texts import (
    brute_force_components,
    documents,
    apply_random_edits,
    lowercase_words,
    read_table_rows,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows

TEXTS = st.lists(st.sampled_from(["the", "Of,", "x", "y.", "z", "|"]), max_size=14).map(
    " ".join
)


def reference_spot_signatures(
    text: str | None, length: int = 2, distance: int = 1
) -> set[tuple]:
    words = lowercase_words(
        (text or "").translate(dict.fromkeys(map(ord, string.punctuation), " "))
    )
    content_indices = [i for i, word in enumerate(words) if word not in COMMON_WORDS]
    anchors = [
        i for i in range(max(content_indices, default=0)) if words[i] in COMMON_WORDS
    ]
    if not anchors:
        content_indices, anchors = range(len(words)), range(len(words) - 1)

    def build_chain(anchor: int) -> list[str]:
        return [words[i] for i in content_indices if i > anchor][
            distance - 1 :: distance
        ][:length]

    return {(words[i], *build_chain(i)) for i in [*anchors, *range(len(words))[:1]]}


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=2, max_size=4), st.integers(1, 3), st.integers(1, 2))
def test_signature_overlap_matches_reference(texts, length, distance):
    hashed = SpotSigs(chain_length=length, spot_distance=distance).sets(pa.array(texts))
    reference = [reference_spot_signatures(text, length, distance) for text in texts]
    assert list(map(len, hashed)) == list(map(len, reference))
    assert len(set(hashed[0]) & set(hashed[1])) == len(reference[0] & reference[1])


def test_fingerprint_is_robust_to_navigation_boilerplate(spark):
    article = " ".join(f"the {word} ran" for word in random_words(0, 39))
    pairs = [
        (article, f"Home | News {article} Imprint", 0),
        (article, "of x", 0),
        (None, "", 0),
    ]
    result_df = compare_texts(
        spark.createDataFrame(pairs, ["text", "page", "near_page"]), ["page"]
    )
    expected = [(39 / 40, True), (0.0, False), (1.0, True)]
    assert rows(result_df.select("near_page", "matches_page")) == expected


def test_clustering_matches_brute_force(spark):
    rng = random.Random(0)
    article = [
        word for content_word in random_words(0, 120) for word in ("the", content_word)
    ]
    records = [
        (row["doc_id"], row["text"][:3_000]) for row in read_table_rows(scale="sf0.001")
    ]
    for n in range(80):
        start = rng.randrange(150)
        records.append(
            (
                1_000 + n,
                " ".join(
                    apply_random_edits(article[start : start + 12 + 2 * n], n, n // 6)
                ),
            )
        )
    signatures = {doc_id: reference_spot_signatures(text) for doc_id, text in records}
    expected = [
        (n, len(signatures[n]), label)
        for n, label in brute_force_components(signatures, 50).items()
    ]
    assert sorted(rows(cluster_similar_documents(documents(spark, records)))) == sorted(
        expected
    )


def test_computes_fingerprint_for_each_edge_case_row(spark):
    results = compute_fingerprints(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert [row.doc_id for row in results] == [row[0] for row in edge_case_rows()]
    assert [row.fingerprint for row in results[:3]] == [""] * 3
    assert results[4].fingerprint == results[5].fingerprint != results[6].fingerprint
    assert all(len(row.fingerprint) == 8 * row.n_spots > 0 for row in results[3:])
