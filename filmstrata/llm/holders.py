"""Search the documents containing a seed for the earliest one that shares a passage around it.

Documents containing a frequent line are not compared pairwise. A passage cannot fit in a window of
fewer than ``min_words`` words, and it starts and ends with matching n-grams, so its source must
share an n-gram outside any such window. The window is placed over the most frequent n-grams, and
the rest are looked up in an inverted index. The resulting candidates pass two prefilters before
alignment. Both check only necessary conditions, so neither drops a true match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from filmstrata.llm.words import GOLDEN_RATIO_64, mix64, sorted_unique

# Prefilter candidates in batches of these sizes, since the search often stops at an early match.
_COUNTED_AT_ONCE, _SCREENED_AT_ONCE = 512, 32


class SeedContexts:
    """Context words around seed occurrences, with one row per occurrence in document order.

    ``seed_starts`` holds the seed's offset in each of the ``texts``. Rows are padded so that all
    seeds start in the same column.
    """

    def __init__(
        self,
        texts: list[np.ndarray],
        seed_starts: np.ndarray,
        min_words: int,
        min_percent: int,
    ) -> None:
        self.min_words = min_words
        self.min_percent = min_percent
        self.seed_start = seed_starts.max()
        starts = self.seed_start - seed_starts
        ends = starts + [len(text) for text in texts]
        columns = np.arange(ends.max())
        self.is_word = (starts[:, None] <= columns) & (columns < ends[:, None])
        self.words = np.zeros(self.is_word.shape, np.uint32)
        self.words[self.is_word] = np.concatenate(texts)

    def candidates(
        self,
        doc_ids: np.ndarray,
        index_keys: np.ndarray,
        query_keys: np.ndarray,
        is_unresolved: np.ndarray,
    ) -> Iterator[tuple[int, Iterator[int]]]:
        """Yield unresolved rows with their candidate source rows from earlier documents, in order.

        A row only matches rows whose ``index_keys`` entry equals its own ``query_keys`` entry.
        """
        # An edit only extends an alignment if this many matching words follow it.
        ngram_size = math.ceil(100 / max(100 - self.min_percent, 20)) - 1
        ngrams, is_valid = self._runs(ngram_size)
        # An entry's low bits store its row, so earlier rows with an n-gram form a contiguous range.
        row_mask = np.uint64(2 ** len(doc_ids).bit_length() - 1)

        def hash_keys(groups: np.ndarray) -> np.ndarray:
            return mix64(ngrams + groups.astype(np.uint64)[:, None]) & ~row_mask

        index = np.sort(
            (hash_keys(index_keys) | np.arange(len(doc_ids), dtype=np.uint64)[:, None])[
                is_valid
            ]
        )
        n_earlier = np.searchsorted(doc_ids, doc_ids).astype(np.uint64)[:, None]
        probe_indices = np.flatnonzero(is_valid & is_unresolved[:, None])
        probes = (hash_keys(query_keys) | n_earlier).ravel()
        probe_indices = probe_indices[np.argsort(probes[probe_indices])]
        low, high = np.zeros((2, *ngrams.shape), np.int64)
        low.flat[probe_indices] = np.searchsorted(
            index, probes[probe_indices] & ~row_mask
        )
        high.flat[probe_indices] = np.searchsorted(index, probes[probe_indices])

        postings = (index & row_mask).astype(np.int64)
        is_hit = (high > low) & _outside_max_window(
            high - low, max(self.min_words - ngram_size, 0)
        )
        if not is_hit.any():
            return
        bigrams = _WordBigrams(self.words, self.is_word)
        # An edit breaks at most two of a passage's bigrams.
        min_bigrams = self.min_words * (2 * self.min_percent - 100) // 100 - 1
        for row in np.flatnonzero(is_hit.any(axis=1)):
            ranges = set(
                zip(low[row, is_hit[row]].tolist(), high[row, is_hit[row]].tolist())
            )
            candidate_rows = sorted_unique(
                np.concatenate([postings[start:end] for start, end in ranges])
            )
            yield row, self._screened(
                row, bigrams.sharing(row, candidate_rows, min_bigrams), ngrams, is_valid
            )

    def _runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each column, and a mask of unpadded n-grams."""
        width = self.words.shape[1] - ngram_size + 1
        ngrams = np.zeros((len(self.words), width), np.uint64)
        for offset in range(ngram_size):
            ngrams = (ngrams + self.words[:, offset : offset + width]) * np.uint64(
                GOLDEN_RATIO_64
            )
        return ngrams, self.is_word[:, :width] & self.is_word[:, ngram_size - 1 :]

    def _screened(
        self,
        row: int,
        candidate_rows: Iterator[int],
        ngrams: np.ndarray,
        is_valid: np.ndarray,
    ) -> Iterator[int]:
        """Yield candidates sharing enough words and both boundary n-grams of a span around the seed.

        Padding beyond the ends of the texts does not count as overlap.
        """
        width = self.words.shape[1]
        ngram_size = self.words.shape[1] - ngrams.shape[1] + 1
        boundaries = np.arange(width + 1)
        while len(
            batch := np.fromiter(islice(candidate_rows, _SCREENED_AT_ONCE), np.int64)
        ):
            has_word = (
                _membership_mask(self.words[row], self.words[batch]) & self.is_word[row]
            )
            scores = 100 * has_word - self.min_percent
            prefix_sums = np.zeros((len(batch), width + 1))
            prefix_sums[:, 1:] = np.cumsum(scores, axis=1)
            can_start, can_end = np.zeros((2, *prefix_sums.shape), bool)
            has_ngram = _membership_mask(ngrams[row], ngrams[batch]) & is_valid[row]
            can_start[:, :-ngram_size] = can_end[:, ngram_size:] = has_ngram
            start_sums = np.where(
                can_start & (boundaries <= self.seed_start), prefix_sums, np.inf
            )
            end_sums = np.where(
                can_end & (boundaries > self.seed_start), prefix_sums, -np.inf
            )
            min_start_sums = np.minimum.accumulate(
                start_sums[:, : -self.min_words], axis=1
            )
            yield from batch[
                (end_sums[:, self.min_words :] >= min_start_sums).any(axis=1)
            ]


class _WordBigrams:
    """Dictionary-encoded word bigrams for each row, with 0 reserved for padding.

    Each repeat of a bigram within a row gets its own id, so the overlap between two rows is a
    multiset intersection.
    """

    def __init__(self, words: np.ndarray, is_word: np.ndarray) -> None:
        is_bigram = is_word[:, :-1] & is_word[:, 1:]
        bigrams = words[:, :-1].astype(np.uint64) << np.uint64(32) | words[:, 1:]
        bigrams[~is_bigram] = 0
        bigrams.sort()
        columns = np.arange(bigrams.shape[1], dtype=np.uint64)
        is_bigram = columns[::-1] < is_bigram.sum(axis=1, keepdims=True)
        first_indices = np.maximum.accumulate(
            columns * (bigrams != np.roll(bigrams, 1, axis=1)), axis=1
        )
        bigrams += (columns - first_indices) * np.uint64(GOLDEN_RATIO_64)
        encoded = pa.array(bigrams[is_bigram]).dictionary_encode()
        self.numbers = np.zeros(bigrams.shape, np.int32)
        self.numbers[is_bigram] = encoded.indices.to_numpy() + 1
        self._is_ours = np.zeros(len(encoded.dictionary) + 1, bool)

    def sharing(
        self, row: int, candidate_rows: np.ndarray, min_bigrams: int
    ) -> Iterator[int]:
        """Yield the ``candidate_rows`` that share at least ``min_bigrams`` bigrams with ``row``."""
        query_ids = self.numbers[row]
        for start in range(0, len(candidate_rows), _COUNTED_AT_ONCE):
            batch = candidate_rows[start : start + _COUNTED_AT_ONCE]
            self._is_ours[query_ids] = query_ids > 0
            n_shared = self._is_ours.take(self.numbers[batch]).sum(
                axis=1, dtype=np.int32
            )
            self._is_ours[query_ids] = False
            yield from batch[n_shared >= min_bigrams]


def _membership_mask(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return a mask of which ``values`` appear anywhere in each row of ``matrix``."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    positions = np.searchsorted(unique_values, matrix)
    is_shared = unique_values.take(positions, mode="clip") == matrix
    mask = np.zeros((len(matrix), len(unique_values)), bool)
    mask[np.nonzero(is_shared)[0], positions[is_shared]] = True
    return mask[:, inverse]


def _outside_max_window(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the columns outside each row's maximum-sum window of size ``width``."""
    width = min(width, counts.shape[1])
    columns = np.arange(counts.shape[1])
    sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
    starts = np.argmax(sums[:, width:] - sums[:, : sums.shape[1] - width], axis=1)[
        :, None
    ]
    return (columns < starts) | (columns >= starts + width)
