"""N-gram extraction and smoothed token probabilities computed from n-gram counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmstrata.llm.words import GOLDEN_RATIO_64, hash_words, mix64

# Terminates every text and serves as the context for the next text's first word.
_END_TOKEN_HASH = np.uint64(GOLDEN_RATIO_64)
# Pseudocount added to every word, including the single out-of-vocabulary token.
WORD_PRIOR = 0.1


class Ngrams:
    """Hash keys of the n-grams ending at each token (a text's words, then an end token).

    ``keys[n - 1]`` holds the n-grams. Position 0 is an end token that only serves as context.
    ``depth`` is the number of context tokens at each position; n-grams needing more are ignored.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = hash_words(texts)
        tokens = np.insert(words.values, words.bounds, _END_TOKEN_HASH) & ~np.uint64(1)
        self.n_tokens = np.diff(words.bounds) + 1
        self.starts = np.cumsum(self.n_tokens) - self.n_tokens + 1
        self.depth = np.arange(len(tokens))
        self.depth[1:] -= np.repeat(self.starts - 1, self.n_tokens)
        self.keys = [tokens]
        for _ in range(1, order):
            context = np.roll(self.keys[-1], 1)
            self.keys.append(
                mix64(context * np.uint64(GOLDEN_RATIO_64) + tokens) | np.uint64(1)
            )

    def occurrences(self) -> np.ndarray:
        """Return the key of every valid n-gram, once per occurrence."""
        return np.concatenate(
            [keys[self.depth >= max(n, 1)] for n, keys in enumerate(self.keys)]
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the inverse index by n-gram order and position."""
        keys, inverse = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, inverse.reshape(len(self.keys), -1)


def is_word(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & np.uint64(1) == 0


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell style interpolation, with Heaps' law in place of stored successor counts.

    ``P(w | h) = (c(h w) + m * P(w | shorter h)) / (c(h) + m)``, with
    ``m = strength * c(h) ** growth``, so more frequent contexts get more weight.
    """

    strength: float = 20.0
    growth: float = 0.65

    def probabilities(
        self, ngrams: Ngrams, counts: np.ndarray, n_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return the probability at each position, given ``counts`` shaped like ``ngrams.keys``."""
        ngram_counts = counts[0]
        probs = np.minimum(word_probabilities(ngram_counts, n_tokens, vocab_size), 1.0)
        for context_length in range(1, len(counts)):
            context_counts = np.where(
                ngrams.depth >= context_length, np.roll(ngram_counts, 1), 0.0
            )
            # An n-gram cannot outnumber its prefix or suffix; capping corrects many false positives.
            ngram_counts = np.minimum(
                counts[context_length], np.minimum(context_counts, ngram_counts)
            )
            prior = self.strength * np.maximum(context_counts, 1.0) ** self.growth
            probs = (ngram_counts + prior * probs) / (context_counts + prior)
        return probs


def word_probabilities(
    counts: np.ndarray, n_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return unigram probabilities with additive smoothing."""
    return (counts + WORD_PRIOR) / (n_tokens + WORD_PRIOR * (vocab_size + 1))
