from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from filmstrata.llm import bloom, language_model
from filmstrata.llm.language_model import score_documents, train_model
from filmstrata.llm.queries import bloom_model_scores
from tests.llm.texts import (
    documents,
    lowercase_words,
    read_table_rows,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, plans_of_all_steps, rows

END_TOKEN = " "


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 10**13)
    shard = bloom.build_shard(keys, counts, bits_per_entry=12)
    bounds = np.array([0, len(shard)])

    levels = bloom.probe(shard, bounds, keys)
    assert (counts < bloom.LEVEL_STARTS[levels]).all()
    assert np.mean(abs(bloom.LEVEL_COUNTS[levels] / counts - 1) > 0.26) < 0.01
    assert np.mean(bloom.probe(shard, bounds, absent_keys) > 0) < 0.01


def test_baseline_is_exact_and_model_outperforms_it_on_unseen_text(spark):
    tokens = {
        row["doc_id"]: (*lowercase_words(row["text"]), END_TOKEN)
        for row in read_table_rows()
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_sequences = [tokens[doc_id] for doc_id in tokens.keys() - held_out]
    counts = Counter(token for sequence in train_sequences for token in sequence)
    total = counts.total()

    def reference_baseline(doc_id: int) -> tuple:
        token_counts = [counts[token] for token in tokens[doc_id]]
        score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        return (
            doc_id,
            doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    scored = bloom_model_scores(spark, data_dir("sf0.01")).collect()
    assert_same_rows([row[:6] for row in scored], map(reference_baseline, tokens))
    unseen = [
        row for row in scored if row.held_out and row.n_known < 0.95 * row.n_tokens
    ]
    assert sum(row.score > row.base_score for row in unseen) > 0.8 * len(unseen) > 0


def test_broadcast_and_routed_scores_match_reference_model(spark):
    train_rows = [
        *edge_case_rows()[:-1],
        *[(n, "the cat sat on the Mat " * n) for n in range(1, 9)],
    ]
    eval_rows = [
        *edge_case_rows(),
        (1, "the mat the cat"),
        (2, "on sat"),
        (3, "the unknown cat sat"),
    ]

    def ngrams_by_position(text: str | None) -> list[list[tuple]]:
        sequence = (END_TOKEN, *lowercase_words(text), END_TOKEN)
        ends = range(2, len(sequence) + 1)
        return [
            [sequence[end - n : end] for n in (1, 2, 3) if n <= end] for end in ends
        ]

    exact_counts = Counter(
        ngram
        for _, text, *_ in train_rows
        for ngrams in ngrams_by_position(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in exact_counts.items() if len(ngram) == 1]

    def quantized_count(ngram: tuple) -> float:
        return bloom.LEVEL_COUNTS[
            np.searchsorted(bloom.LEVEL_STARTS, exact_counts[ngram], side="right")
        ]

    def smoothed_probability(ngrams: list[tuple]) -> float:
        prob = (quantized_count(ngrams[0]) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for ngram in (ngram for ngram in ngrams[1:] if ngram[:-1] in exact_counts):
            prior = 20 * quantized_count(ngram[:-1]) ** 0.65
            prob = (quantized_count(ngram) + prior * prob) / (
                quantized_count(ngram[:-1]) + prior
            )
        return prob

    expected = [
        (
            doc_id,
            sum(
                math.log10(smoothed_probability(ngrams))
                for ngrams in ngrams_by_position(text)
            ),
        )
        for doc_id, text, *_ in eval_rows
    ]
    # Use enough bits per entry to avoid Bloom filter false positives.
    model = train_model(
        with_conflicting_columns(documents(spark, train_rows)),
        order=3,
        bits_per_entry=2_000,
    )
    docs = with_conflicting_columns(documents(spark, eval_rows))
    broadcast_scores = score_documents(docs, model)
    assert_same_rows(rows(broadcast_scores.select("doc_id", "score")), expected)
    assert_same_rows(
        rows(score_documents(docs, model, max_broadcast_bytes=0)),
        rows(broadcast_scores),
    )


def test_partition_count_is_bounded_with_many_shards(spark, monkeypatch):
    docs = documents(
        spark, [(n, " ".join(random_words(n % 20, 40))) for n in range(30)]
    )
    expected = rows(score_documents(docs, train_model(docs, bits_per_entry=2_000)))

    monkeypatch.setattr(language_model, "_SHARD_TEXT_BYTES", 20)
    with plans_of_all_steps(spark) as plans:
        model = train_model(docs, bits_per_entry=2_000)
        for limit in (0, 2**24):
            scored = score_documents(docs, model, max_broadcast_bytes=limit)
            assert_same_rows(rows(scored), expected)
    partition_counts = re.findall(r"hashpartitioning\([^)]*, (\d+)\)", "".join(plans))
    assert model.count() > 500 and max(map(int, partition_counts)) == 32


@pytest.mark.parametrize("limit", [-1, 2**20], ids=["routed", "broadcast"])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, limit):
    model = train_model(documents(spark, []))
    scored = score_documents(
        documents(spark, [(1, "a b")]), model, max_broadcast_bytes=limit
    )
    assert rows(scored) == [(1, 3, 0, 0, 0.0, 0.0)]
