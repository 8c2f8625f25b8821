"""Vectorised 64-bit hashing of words and word spans over batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# SplitMix64 constants: the multipliers and the golden ratio increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Words up to this many bytes are hashed in vectorised 8-byte chunks; longer ones individually.
_SHORT_WORD_BYTES = 48
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


class RaggedHashes(NamedTuple):
    """Ragged array of hashes, where text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def per_text(self) -> list[np.ndarray]:
        """Split the values into one array per text."""
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def sets(self) -> list[np.ndarray]:
        """Return the distinct values of each text in ascending order."""
        return [sorted_unique(values) for values in self.per_text()]


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> RaggedHashes:
    """Split non-null texts on ASCII ``separators``, lowercase ASCII letters and hash each word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    data = b" ".join([*encoded, b" " * 8]).translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    hashes = mix64(
        hashes ^ uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        n_remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(n_remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[n_remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return RaggedHashes(hashes, np.searchsorted(starts, text_starts))


def hash_spans(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``words[start:end]`` in constant time per span."""
    prefix_sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(GOLDEN_RATIO_64, len(words)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(GOLDEN_RATIO_64, -1, 2**64), len(words) + 1)[starts]
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), dtype=bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two arrays. Neither may contain duplicates."""
    merged = np.sort(np.concatenate([left, right]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))
