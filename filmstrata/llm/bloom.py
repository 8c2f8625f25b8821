"""A log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007), sharded by key range.

Each count is quantised to a level on a logarithmic scale, and a ``(key, level)`` entry is inserted
for every level up to that one. A lookup probes successive levels until the first miss. It never
underestimates the level, and each level of overestimation requires another false positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from filmstrata.llm.words import GOLDEN_RATIO_64, mix64, sorted_unique

# Minimum count for each level, starting at level 1. Each is about 1.5 times the previous one.
LEVEL_STARTS = sorted_unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
# Estimated count for each level, starting at level 0: the midpoint of the level's range.
LEVEL_COUNTS = np.concatenate([[0.0], (LEVEL_STARTS[:-1] + LEVEL_STARTS[1:] - 1) / 2])

# An entry sets four bits in each of two 64-bit cells, so a probe needs only two memory reads.
_CELLS_PER_ENTRY, _BITS_PER_CELL = 2, 4


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map unsigned 64-bit keys to shards by range, preserving key order."""
    return _scale_to_range(keys, np.uint64(n_shards))


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's cell array from distinct ``keys`` and their positive ``counts``."""
    levels = np.searchsorted(LEVEL_STARTS[:-1], counts, side="right")
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, dtype=np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for indices, masks in _bit_positions(keys, level, np.uint64(len(cells))):
            np.bitwise_or.at(cells, indices, masks)
    return cells


def probe(cells: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level (0 if absent). Shard ``i`` is ``cells[bounds[i]:bounds[i + 1]]``."""
    shards = assign_shards(keys, len(bounds) - 1)
    offsets = bounds[shards]
    n_cells = np.diff(bounds).astype(np.uint64)[shards]
    levels = np.zeros(len(keys), dtype=np.uint8)
    active = np.flatnonzero(n_cells)
    for level in range(1, len(LEVEL_COUNTS)):
        positions = _bit_positions(keys[active], level, n_cells[active])
        hits = [
            cells[offsets[active] + indices] & masks == masks
            for indices, masks in positions
        ]
        active = active[np.logical_and.reduce(hits)]
        if not len(active):
            break
        levels[active] = level
    return levels


def _bit_positions(
    keys: np.ndarray, level: int, n_cells
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cell indices in ``[0, n_cells)`` and the bit masks for ``keys`` at ``level``."""
    hashes = keys + np.uint64(level * GOLDEN_RATIO_64 % 2**64)
    for _ in range(_CELLS_PER_ENTRY):
        hashes = mix64(hashes)
        masks = np.zeros_like(hashes)
        for shift in range(0, 6 * _BITS_PER_CELL, 6):
            masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        yield _scale_to_range(hashes, n_cells), masks


def _scale_to_range(hashes: np.ndarray, size) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64)
