from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.alignment import (
    GAP_COST,
    Match,
    score_chains,
    build_chains,
    edit_distance,
)
from filmstrata.llm.holders import SeedContexts
from filmstrata.llm.passages import find_passages, remove_passages, to_repeated_spans
from tests.llm.texts import (
    documents,
    apply_random_edits,
    lowercase_words,
    read_table_rows,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)

PASSAGE = random_words("passage", 50)
MOSAIC = random_words("mosaic", 60)
FUZZY = random_words("fuzzy", 200)
MATCHES = st.lists(
    st.tuples(st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)).map(
        lambda m: Match(m[0], m[0] + m[2], m[1], m[1] + m[2])
    ),
    min_size=1,
    max_size=25,
)


def reference_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2)
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@settings(deadline=None)
@given(MATCHES)
def test_chaining_matches_brute_force(matches):
    matches, best_scores = sorted(matches), []
    for match in matches:
        gains = [
            score - GAP_COST * (match.start - m.end + match.source_start - m.source_end)
            for m, score in zip(matches, best_scores)
            if m.end <= match.start and m.source_end <= match.source_start
        ]
        best_scores.append(match.end - match.start + max([0, *gains]))
    assert score_chains(matches)[0] == pytest.approx(best_scores)
    assert (
        sorted(match for chain in build_chains(matches, 30) for match in chain)
        == matches
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Find passages in the sample documents plus synthetic ones with IDs offset by 10,000."""

    def with_padding(seed: int, *passage: str) -> list[str]:
        return [
            *random_words(f"before {seed}", 20 + seed % 30),
            *passage,
            *random_words(f"after {seed}", 25),
        ]

    rng = random.Random(1)
    lines = [random_words(f"line {n}", 9 + n) for n in range(5)]
    synthetic_texts = {
        **{n: with_padding(n, *PASSAGE) for n in range(100, 1_300)},
        1: with_padding(1, *MOSAIC[:45]),
        2: with_padding(2, *MOSAIC[15:]),
        3: with_padding(3, *MOSAIC),
        4: with_padding(4, *MOSAIC),
        5: with_padding(5, *FUZZY),
        6: with_padding(6, *apply_random_edits(FUZZY, 0, 16)),
        7: with_padding(7, *FUZZY[100:], *random_words("new", 40), *FUZZY[:100]),
        8: with_padding(8, *FUZZY[:49]),
        9: with_padding(9, *random_words("own", 60) * 2),
        10: ["echo"] * 300,
        11: ["ECHO"] * 300,
        **{
            n: [w for line in rng.choices(lines, k=30) for w in line]
            for n in range(20, 50)
        },
    }
    records = [
        (row["doc_id"] + 1_000, row["text"]) for row in read_table_rows(scale="sf0.001")
    ]
    records += [(10_000 + n, " ".join(text)) for n, text in synthetic_texts.items()]
    docs = with_conflicting_columns(documents(spark, records + edge_case_rows()))
    passages = find_passages(docs)
    passages_by_doc = defaultdict(list)
    for passage in passages.collect():
        passages_by_doc[passage.doc_id].append(passage)
    return (
        docs,
        passages,
        {doc_id: lowercase_words(text) for doc_id, text in records},
        passages_by_doc,
    )


def test_covers_all_exact_fifty_word_duplicates(corpus):
    *_, texts, passages_by_doc = corpus
    seen = set()
    for doc_id, text in sorted(texts.items()):
        covered = {
            i
            for passage in passages_by_doc[doc_id]
            for i in range(passage.start, passage.end)
        }
        ngrams = [tuple(text[i : i + 50]) for i in range(len(text) - 49)]
        expected = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in (0, 25, 49)
        }
        assert expected <= covered, doc_id
        seen.update(ngrams)


def test_passages_satisfy_edit_and_similarity_bounds(corpus):
    *_, texts, passages_by_doc = corpus
    for passage in (
        passage for passages in passages_by_doc.values() for passage in passages
    ):
        passage_words = texts[passage.doc_id][passage.start : passage.end]
        source_words = texts[passage.source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert passage.source_doc_id < passage.doc_id and len(passage_words) >= 50
        assert (
            edit_distance(passage_words, source_words) <= passage.n_edits
            and passage.similarity >= 0.8
        )


def test_finds_expected_spans_in_synthetic_documents(corpus):
    *_, passages_by_doc = corpus

    def get_spans(n: int) -> list[tuple]:
        return sorted(
            (p.start, p.end, p.source_doc_id - 10_000)
            for p in passages_by_doc[10_000 + n]
        )

    assert get_spans(4) == [(24, 84, 3)]
    assert get_spans(7) == [(27, 127, 5), (167, 267, 5)]
    assert get_spans(11) == [(0, 300, 10)]
    assert sum(end - start for start, end, _ in get_spans(6)) > 185
    assert not any(get_spans(n) for n in (1, 2, 3, 5, 8, 9, 10, 100))
    assert all(
        get_spans(n) == [(20 + n % 30, 70 + n % 30, 100)] for n in range(101, 1_300)
    )


def test_finds_edited_passages_with_high_recall(spark):
    cases = [(60, 3), (60, 6), (100, 5), (100, 10), (200, 20)]
    n_pairs = 100
    records = []
    for n in range(len(cases) * n_pairs):
        n_words, n_edits = cases[n // n_pairs]
        passage = random_words(f"shared {n}", n_words)
        for doc_id, text in enumerate(
            [passage, apply_random_edits(passage, n, n_edits)], start=2 * n
        ):
            padding = random_words(f"own {doc_id}", 60)
            records.append((doc_id, " ".join([*padding[:30], *text, *padding[30:]])))
    matched_pairs = {
        (p.doc_id, p.source_doc_id)
        for p in find_passages(documents(spark, records)).collect()
    }
    assert all(
        doc_id % 2 and source_id == doc_id - 1 for doc_id, source_id in matched_pairs
    )
    match_counts = Counter(cases[doc_id // 2 // n_pairs] for doc_id, _ in matched_pairs)
    assert match_counts.pop((60, 6)) >= 0.85 * n_pairs
    assert (
        len(match_counts) == len(cases) - 1
        and min(match_counts.values()) >= 0.95 * n_pairs
    )


def test_fragments_in_earlier_documents_do_not_reduce_recall(spark):
    # The passages, edits and quoted fragments are synthetic test data.
    cases = [(60, 1), (60, 3), (60, 6), (100, 10), (200, 20)]
    n_pairs = 100
    pairs, fragments = [], []
    for n in range(len(cases) * n_pairs):
        n_words, n_edits = cases[n // n_pairs]
        passage = random_words(f"shared {n}", n_words)
        pairs += [passage, apply_random_edits(passage, n, n_edits)]
        fragments += [passage[i : i + 35] for i in range(0, n_words - 20, 15)] * 2

    def find_matched_pairs(texts: list[list[str]]) -> set[tuple]:
        records = [
            (
                n,
                " ".join(
                    [
                        *random_words(f"before {n}", 30),
                        *text,
                        *random_words(f"after {n}", 30),
                    ]
                ),
            )
            for n, text in enumerate(texts, start=len(pairs) - len(texts))
        ]
        passages = find_passages(documents(spark, records)).collect()
        return {(p.doc_id, p.source_doc_id) for p in passages}

    baseline = find_matched_pairs(pairs)
    with_fragments = find_matched_pairs(fragments + pairs)
    assert all(
        doc_id % 2 and source_id == doc_id - 1 >= 0
        for doc_id, source_id in with_fragments
    )
    assert baseline <= with_fragments and len(baseline) >= 0.95 * len(cases) * n_pairs


def test_finds_source_across_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr("filmstrata.llm.passages._TILE_HOLDERS", 16)
    # The substituted words are synthetic test data.
    copies = [[*MOSAIC[:30], f"changed{n}", *MOSAIC[31:]] for n in range(20)]
    records = [
        (
            n,
            " ".join(
                [
                    *random_words(f"before {n}", 20),
                    *text,
                    *random_words(f"after {n}", 20),
                ]
            ),
        )
        for n, text in enumerate([MOSAIC[:45], MOSAIC[15:]] * 50)
    ]
    records += [
        (n, " ".join(text)) for n, text in enumerate([MOSAIC, *copies], start=100)
    ]
    passages = find_passages(documents(spark, records)).collect()
    actual = sorted(
        (p.doc_id, p.start, p.end, p.source_doc_id, p.n_edits) for p in passages
    )
    assert actual == [(n, 0, 60, 100, 1) for n in range(101, 121)]


def alignment_candidates(
    texts: list[list[int]], seed_starts: list[int]
) -> list[tuple[int, int]]:
    """Return the candidate pairs for alignment among texts that share a seed."""
    words = [np.array(text, np.uint32) for text in texts]
    contexts = SeedContexts(words, np.array(seed_starts), 50, 80)
    ids = np.arange(len(texts))
    candidates = contexts.candidates(ids, 0 * ids, 0 * ids, ids >= 0)
    return [(row, source) for row, sources in candidates for source in sources]


@pytest.mark.parametrize("n_words", [12, 32])
def test_texts_sharing_only_a_trailing_line_are_not_aligned(n_words):
    line = list(range(1, n_words + 1))
    unique_texts = [list(range(1_000 * n, 1_000 * n + 90)) for n in range(1, 41)]
    texts = [
        [*words[:5], *line, *words[5 + n_words :], *line] for words in unique_texts
    ]
    texts[0] += range(100, 195 - n_words)
    assert alignment_candidates(texts, [90] * len(texts)) == []


def test_short_repeated_word_run_is_not_aligned_with_long_run():
    assert alignment_candidates(
        [[7] * 20 + list(range(100, 160)), [7] * 80, [7] * 80], [0, 0, 0]
    ) == [(2, 1)]


def test_passage_with_max_edits_passes_candidate_filters():
    passage = list(range(1, 51))
    edited = [word + 100 * (word in range(8, 38, 3)) for word in passage]
    assert edit_distance(passage, edited) == 10 and alignment_candidates(
        [passage, edited], [0, 0]
    ) == [(1, 0)]


def test_matches_passage_across_insertion_and_preserves_inserted_text(spark):
    # The passage and inserted sentences are synthetic test data.
    original = random_words("whole", 90)
    insertions = {2: (45, 16), 3: (60, 22), 4: (44, 23)}
    inserted_words = {
        n: random_words(f"new {n}", n_words) for n, (_, n_words) in insertions.items()
    }
    texts = {1: original} | {
        n: [*original[:i], *inserted_words[n], *original[i:]]
        for n, (i, _) in insertions.items()
    }
    docs = documents(spark, [(n, " ".join(text)) for n, text in texts.items()])
    passages = find_passages(docs)
    full_passages = sorted(
        (p.doc_id, p.start, p.end, p.n_edits) for p in passages.collect()
    )
    assert full_passages == [(2, 0, 106, 16), (3, 0, 112, 22)]
    spans = sorted(span[:4] for span in to_repeated_spans(passages).collect())
    assert spans == [(2, 0, 45, 1), (2, 61, 106, 1), (3, 0, 60, 1), (3, 82, 112, 1)]
    remaining = {
        row.doc_id: lowercase_words(row.text)
        for row in remove_passages(docs, passages).collect()
    }
    assert remaining == texts | {2: inserted_words[2], 3: inserted_words[3]}


def test_removes_only_matched_passages(corpus):
    docs, passages, texts, passages_by_doc = corpus
    cleaned_df = remove_passages(docs, passages)
    assert cleaned_df.columns == docs.columns
    cleaned_rows = cleaned_df.collect()
    assert len(cleaned_rows) == len(texts) + len(edge_case_rows())
    for row in cleaned_rows:
        if row.doc_id not in texts:
            assert (row.doc_id, row.text, row.source) in edge_case_rows()
            continue
        removed = {
            i
            for passage in passages_by_doc[row.doc_id]
            for i in range(passage.start, passage.end)
        }
        expected = [
            word for i, word in enumerate(texts[row.doc_id]) if i not in removed
        ]
        assert lowercase_words(row.text) == expected and row.n_chars == len(row.text)


def test_texts_with_duplicate_ids_are_all_searched_and_usable_as_sources(spark):
    records = [(1, PASSAGE), (1, FUZZY), (2, MOSAIC), (2, [*MOSAIC, "more"])]
    records += [
        (3, [*random_words(n, n), *(FUZZY if n % 2 else PASSAGE)])
        for n in [*range(40), 39]
    ]
    docs = documents(spark, [(doc_id, " ".join(text)) for doc_id, text in records])
    passages = find_passages(docs)
    spans = sorted(
        (p.doc_id, p.start, p.end, p.source_doc_id) for p in passages.collect()
    )
    assert spans == [(3, n, n + (200 if n % 2 else 50), 1) for n in range(40)]
    remaining = [
        lowercase_words(row.text) for row in remove_passages(docs, passages).collect()
    ]
    expected = [text for _, text in records[:4]] + [
        random_words(n, n) for n in [*range(40), 39]
    ]
    assert sorted(remaining) == sorted(expected)


def test_null_and_blank_documents_have_no_passages(spark):
    assert find_passages(documents(spark, edge_case_rows()[:3])).isEmpty()
