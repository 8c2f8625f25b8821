"""Prune candidate pairs using compact set sketches, before fetching the full documents."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa


class SetSimilarityMethod(ABC):
    """Interface for converting texts to sets and selecting candidate pairs.

    Two sets are similar if their Jaccard similarity is at least ``min_percent`` percent.
    """

    min_percent: int
    # Whether :meth:`agree` is exact, so matches need no verification against the texts.
    is_exact = False

    @abstractmethod
    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's set as unsigned hashes in ascending order."""

    @abstractmethod
    def signature(self, hashes: np.ndarray) -> bytes:
        """Return the signature of a non-empty set, used for bucketing and by :meth:`agree`."""

    @abstractmethod
    def agree(self, one: bytes, other: bytes) -> bool:
        """Return whether two signatures could belong to similar sets."""


def parity(hashes: np.ndarray) -> bytes:
    """Build a bitmap of bucket count parities, using two to four hash buckets per set element.

    The Hamming distance of two bitmaps is a guaranteed lower bound on the size of the symmetric
    difference (Sandes et al., "Bitmap Filter", 2020). The bound is nearly tight for similar sets.
    """
    n_buckets = 64 * _parity_width(len(hashes))
    buckets = (hashes & hashes.dtype.type(n_buckets - 1)).astype(np.int64)
    return np.packbits(
        np.bincount(buckets, minlength=n_buckets).astype(np.uint8) & 1
    ).tobytes()


def screen_pairs(method: SetSimilarityMethod, pairs: pa.RecordBatch) -> list[bool]:
    """Flag candidate pairs using the ``size, parity, signature`` of sides ``_a`` and ``_b``."""

    def is_candidate(pair: dict) -> bool:
        bitmap_a = pair["parity_a"]
        bitmap_b = pair["parity_b"]
        width = min(len(bitmap_a), len(bitmap_b)) // 8
        hamming_distance = int(
            np.bitwise_count(
                _fold_parity(bitmap_a, width) ^ _fold_parity(bitmap_b, width)
            ).sum()
        )
        passes_filter = _can_reach_threshold(
            method.min_percent, pair["size_a"], pair["size_b"], hamming_distance
        )
        return bool(
            passes_filter and method.agree(pair["signature_a"], pair["signature_b"])
        )

    return [is_candidate(pair) for pair in pairs.to_pylist()]


def screen_tile(
    method: SetSimilarityMethod, tile: pa.Table, across_blocks: bool, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Yield ``(candidate, probe)`` node pairs from different components that could be similar.

    Rows flagged ``is_stray`` are the probes, and their closest candidates come first. With
    ``spanning``, each pair merges its two components, so a tile yields fewer pairs than it has rows.
    """
    nodes, sizes, blocks = (tile[name].to_numpy() for name in ("node", "size", "block"))
    components = tile["component"].to_numpy().copy()
    signatures = tile["signature"].to_pylist()
    parities = tile["parity"].to_pylist()
    fold_to_width = cache(
        lambda width: np.stack([_fold_parity(bitmap, width) for bitmap in parities])
    )

    is_unprocessed = np.ones(len(nodes), dtype=bool)
    for probe in np.flatnonzero(tile["is_stray"].to_numpy()):
        is_unprocessed[probe] = False
        in_target_block = (blocks != blocks[probe]) == across_blocks
        candidates = np.flatnonzero(
            is_unprocessed & in_target_block & (components != components[probe])
        )
        bitmaps = fold_to_width(
            _parity_width(int(sizes[probe]) * method.min_percent // 100)
        )
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = _can_reach_threshold(
            method.min_percent, sizes[probe], sizes[candidates], hamming_distances
        )
        for candidate in candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]:
            if components[candidate] == components[probe]:
                continue
            if method.agree(signatures[candidate], signatures[probe]):
                yield nodes[candidate], nodes[probe]
                if spanning:
                    components[components == components[probe]] = components[candidate]


def _can_reach_threshold(min_percent: int, size_a, size_b, hamming_distance):
    """Return whether the upper bound on Jaccard similarity reaches ``min_percent``."""
    total_size = size_a + size_b
    min_difference = np.maximum(hamming_distance, abs(size_a - size_b))
    return 100 * (total_size - min_difference) >= min_percent * (
        total_size + min_difference
    )


def _parity_width(size: int) -> int:
    """Return the bitmap width in 64-bit words: a power of two, so wider bitmaps fold evenly."""
    return max(8, 1 << (size // 32).bit_length())


def _fold_parity(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a bitmap to ``width``. A narrower one gives zeros; its set is too small to match."""
    words = np.frombuffer(bitmap, np.uint64)
    return np.bitwise_xor.reduce(
        words[: len(words) // width * width].reshape(-1, width)
    )
