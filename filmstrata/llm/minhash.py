"""Detect near-duplicate documents with MinHash signatures and LSH banding (Broder, 1997).

Each document is represented by its set of shingles of ``shingle_words`` ASCII-lowercased words.
A shorter text uses its entire word sequence as a single shingle. A text that is null or has no
words produces an empty set, which matches nothing. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, substring, xxhash64

from filmstrata.llm.corpus import (
    build_keyed_texts,
    deduplicate_by_row_key,
    restore_original_rows,
    materialize_lookup,
)
from filmstrata.llm.grouping import group_similar
from filmstrata.llm.screening import SetSimilarityMethod
from filmstrata.llm.words import RaggedHashes, hash_spans, hash_words, mix64

# Number of shingles passed through all hash functions at once, sized to fit in the CPU cache.
_CHUNK_SIZE = 256


class MinHash(SetSimilarityMethod):
    """MinHash signatures of ``n_hashes`` multiply-add-shift hash minima, each reduced to 16 bits.

    Uses the longest bands and the strictest signature check that each have a false negative
    probability of at most ``max_miss`` for a pair with exactly ``min_percent`` similarity.
    """

    def __init__(
        self,
        min_percent: int = 80,
        shingle_words: int = 5,
        n_hashes: int = 192,
        max_miss: float = 1e-6,
        seed: int = 0,
    ) -> None:
        if not 0 < min_percent <= 100 or shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words at least 1"
            )
        self.min_percent = min_percent
        self.shingle_words = shingle_words
        threshold = min_percent / 100

        band_sizes = range(n_hashes, 0, -1)
        valid_band_sizes = (
            n_rows
            for n_rows in band_sizes
            if (1 - threshold**n_rows) ** (n_hashes // n_rows) <= max_miss
        )
        self.band_rows = next(valid_band_sizes, None)
        if self.band_rows is None:
            raise ValueError(
                f"{n_hashes} hashes are too few to find pairs of {min_percent}%"
            )
        self.n_bands = n_hashes // self.band_rows
        binomial_pmf = (
            math.comb(n_hashes, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (n_hashes - n_matches)
            for n_matches in range(n_hashes)
        )
        self.min_equal = sum(
            cumulative_prob <= max_miss for cumulative_prob in accumulate(binomial_pmf)
        )
        self._factors, self._offsets = np.random.default_rng(seed).integers(
            2**64, size=(2, n_hashes), dtype=np.uint64
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = hash_words(texts)
        doc_indices = words.owners()
        positions = np.arange(len(words.values))
        doc_ends = words.bounds[doc_indices + 1]
        is_start = (positions + self.shingle_words <= doc_ends) | (
            positions == words.bounds[doc_indices]
        )
        starts = positions[is_start]
        ends = np.minimum(starts + self.shingle_words, doc_ends[is_start])
        shingles = hash_spans(words.values, starts, ends)
        return RaggedHashes(shingles, np.searchsorted(starts, words.bounds)).sets()

    def signature(self, shingles: np.ndarray) -> bytes:
        keys = shingles >> np.uint64(32)
        min_hashes = np.full_like(self._factors, 2**64 - 1)
        for start in range(0, len(keys), _CHUNK_SIZE):
            hashes = np.multiply.outer(keys[start : start + _CHUNK_SIZE], self._factors)
            hashes += self._offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return mix64(min_hashes >> np.uint64(32)).astype("<u2").tobytes()

    def agree(self, left: bytes, right: bytes) -> bool:
        matches = np.frombuffer(left, "<u2") == np.frombuffer(right, "<u2")
        return np.count_nonzero(matches) >= self.min_equal


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    Candidate pairs are verified on their full shingle sets, and the threshold is inclusive.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` indicates
    whether it equals the row's own id. Rows with null or duplicate ids are matched on their own
    text like any other; ``component_id`` is null only if every id in the component is null. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return group_similar(docs, method, _build_lsh_buckets).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id per connected component, deduplicating identical rows."""
    components = group_similar(docs, method, _build_lsh_buckets)
    duplicate_keys = (
        components.filter(col("row_key") != col("keeper_key"))
        .select("row_key")
        .distinct()
    )
    distinct_docs = deduplicate_by_row_key(build_keyed_texts(docs), components)
    return restore_original_rows(
        distinct_docs.join(materialize_lookup(duplicate_keys), "row_key", "left_anti")
    )


def _build_lsh_buckets(sets: DataFrame, method: MinHash) -> DataFrame:
    """Hash each signature band to an LSH bucket, returning one ``bucket, node`` row per band."""
    band_bytes = 2 * method.band_rows
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(method.n_bands)
    ]
    return sets.select(explode(array(*band_hashes)).alias("bucket"), "node")
