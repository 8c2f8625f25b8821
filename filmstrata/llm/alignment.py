"""Seed-chain-extend alignment for finding similar passages in two texts."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from filmstrata.llm.batches import run_bounds

# Gap penalty per word between two chained matches, in each text. A matched word scores 1.
GAP_COST = 0.05
# End a segment when a single gap needs more edits than this, to exclude novel text.
MAX_GAP_EDITS = 15
# X-drop threshold: stop extending once the score falls this many edits below the best score.
_MAX_EDITS_WITHOUT_IMPROVEMENT = 4


class Match(NamedTuple):
    """An alignment between the word span ``start:end`` of a text and a span of a source."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int = 0

    def is_similar(self, min_percent: int) -> bool:
        """Return whether edit similarity over the longer span is at least ``min_percent``."""
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return 100 * (max_length - self.n_edits) >= min_percent * max_length

    def shifted(self, offset: int, source_offset: int) -> Match:
        """Return a copy with the text and source spans shifted by the given word offsets."""
        source_span = self.source_start + source_offset, self.source_end + source_offset
        return Match(self.start + offset, self.end + offset, *source_span, self.n_edits)


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of that match's
    predecessor (-1 if none). ``matches`` must be sorted by start.

    A chain advances in both texts. Linear gap costs decompose into one term per match, so the best
    predecessor is the prefix maximum over source ends of the matches that have already ended.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = _MaxFenwickTree(len(source_ends))
    by_end = deque(sorted(range(len(matches)), key=lambda index: matches[index].end))
    scores, predecessors = [], []
    for match in matches:
        while matches[by_end[0]].end <= match.start:
            candidate = matches[index := by_end.popleft()]
            adjusted_score = scores[index] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_right(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.up_to(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0.0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def build_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches into chains with gaps of at most ``max_gap`` words, best score first."""
    matches = sorted(matches)
    scores, predecessors = score_chains(matches)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: (-scores[index], index)):
        chain = []
        while index in unassigned and (
            not chain or _gap(matches[index], chain[-1]) <= max_gap
        ):
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_common_runs(
    words: np.ndarray, source: np.ndarray, min_length: int
) -> list[Match]:
    """Find all maximal exact matches of at least ``min_length`` words between two short texts."""
    pos, source_pos = np.nonzero(words[:, None] == source)
    order = np.argsort(source_pos - pos, kind="stable")
    pos, source_pos = pos[order], source_pos[order]
    bounds = run_bounds(source_pos - pos, pos - np.arange(len(pos)))
    is_long = np.diff(bounds) >= min_length
    first = bounds[:-1][is_long]
    last = bounds[1:][is_long] - 1
    runs = np.stack(
        [pos[first], pos[last] + 1, source_pos[first], source_pos[last] + 1], axis=1
    )
    return [Match(*run) for run in runs.tolist()]


def align(
    chain: Sequence[Match],
    words: np.ndarray,
    source: np.ndarray,
    min_percent: int,
    margin: int,
) -> Iterator[Match]:
    """Yield the aligned segments along a chain, verifying its candidate matches against the texts.

    Exact runs on the chain's diagonals are merged across gaps while the result meets the similarity
    threshold. Each segment is then extended in both directions to its best-scoring endpoints.
    """
    query, ref = words.tolist(), source.tolist()
    segments: list[Match] = []
    for run in (
        run
        for seed in chain
        for run in _find_diagonal_runs(seed, words, source, margin)
    ):
        if segments and _covers(segments[-1], run):
            continue
        merged = segments and _bridge_gap(segments[-1], run, query, ref)
        if merged and merged.is_similar(min_percent):
            segments[-1] = merged
        else:
            segments.append(run)

    reversed_texts = (query[::-1], ref[::-1])
    extended = None
    for segment in segments:
        if extended and _covers(extended, segment):
            continue
        start, end, source_start, source_end, n_edits = segment
        left = _find_best_extension(
            *reversed_texts, len(query) - start, len(ref) - source_start, min_percent
        )
        right = _find_best_extension(query, ref, end, source_end, min_percent)
        bounds = (
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
        )
        extended = Match(*bounds, n_edits + left[2] + right[2])
        yield extended


def assign_segments_to_passages(
    segments: Sequence[Match],
    words: np.ndarray,
    source: np.ndarray,
    min_percent: int,
    min_words: int,
) -> list[tuple[Match, Match]]:
    """Return ``(segment, passage)`` for each segment of an aligned chain that is in a passage.

    A segment shorter than ``min_words`` is evaluated together with its neighbours and their gaps.
    """
    passages = [
        segment if segment.end - segment.start >= min_words else None
        for segment in segments
    ]
    if all(passages):
        return list(zip(segments, passages))
    query, ref = words.tolist(), source.tolist()
    gap_edits = [_edits_between(*pair, query, ref) for pair in pairwise(segments)]
    for first, merged in enumerate(segments):
        end, longest = first, None
        for last in range(first + 1, len(segments)):
            if gap_edits[last - 1] is None:
                break
            merged = _merge_matches(merged, segments[last], gap_edits[last - 1])
            if merged.end - merged.start >= min_words and merged.is_similar(
                min_percent
            ):
                end, longest = last + 1, merged
        if not all(passages[first:end]):
            passages[first:end] = [longest] * (end - first)
    return [
        (segment, passage) for segment, passage in zip(segments, passages) if passage
    ]


def edit_distance(query: Sequence[int], ref: Sequence[int]) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    position_masks = defaultdict(int)
    for pos, word in enumerate(query):
        position_masks[word] |= 1 << pos
    mask = (1 << len(query)) - 1
    v_plus, v_minus = mask, 0
    for word in ref:
        equal = position_masks[word] | v_minus
        diag_zero = ((equal & v_plus) + v_plus ^ v_plus) | equal
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & mask
        v_minus = h_plus & diag_zero & mask
    return len(ref) + v_plus.bit_count() - v_minus.bit_count()


def _gap(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def _covers(outer: Match, inner: Match) -> bool:
    return outer.start <= inner.start and inner.end <= outer.end


def _find_diagonal_runs(
    seed: Match, words: np.ndarray, source: np.ndarray, margin: int
) -> list[Match]:
    """Find exact runs overlapping ``seed`` on its diagonal, up to ``margin`` words beyond it."""
    diagonal = seed.source_start - seed.start
    low = max(seed.start - margin, 0, -diagonal)
    high = max(low, min(seed.end + margin, len(words), len(source) - diagonal))
    is_equal = np.zeros(high - low + 2, dtype=bool)
    is_equal[1:-1] = words[low:high] == source[low + diagonal : high + diagonal]
    bounds = (np.flatnonzero(is_equal[1:] != is_equal[:-1]) + low).tolist()
    return [
        Match(start, end, start + diagonal, end + diagonal)
        for start, end in zip(bounds[::2], bounds[1::2])
        if start < seed.end and seed.start < end
    ]


def _bridge_gap(
    segment: Match, run: Match, query: list[int], ref: list[int]
) -> Match | None:
    """Extend ``segment`` through ``run``; return None if out of order or over the gap edit limit."""
    n_edits = _edits_between(segment, run, query, ref)
    if n_edits is None or n_edits > MAX_GAP_EDITS:
        return None
    return _merge_matches(segment, run, n_edits)


def _edits_between(
    earlier: Match, later: Match, query: list[int], ref: list[int]
) -> int | None:
    """Return the edit distance of the gap between two matches, or None if they are out of order."""
    overlap = max(0, earlier.end - later.start, earlier.source_end - later.source_start)
    start = later.start + overlap
    source_start = later.source_start + overlap
    if (
        later.start < earlier.start
        or start >= later.end
        or source_start >= later.source_end
    ):
        return None
    return edit_distance(
        query[earlier.end : start], ref[earlier.source_end : source_start]
    )


def _merge_matches(earlier: Match, later: Match, gap_edits: int) -> Match:
    n_edits = earlier.n_edits + gap_edits + later.n_edits
    return earlier._replace(end=later.end, source_end=later.source_end, n_edits=n_edits)


def _find_best_extension(
    query: list[int], ref: list[int], query_start: int, ref_start: int, min_percent: int
) -> tuple[int, int, int]:
    """Return the best-scoring extension as ``(query length, reference length, edit count)``.

    For each edit count, only the furthest-reaching point on each diagonal is tracked.
    """
    query_length, ref_length = len(query), len(ref)
    best_score, best = 0, (0, 0, 0)
    wavefront = {ref_start - query_start: query_start}
    for n_edits in count():
        next_wavefront = {}
        for diagonal, pos in wavefront.items():
            limit = min(query_length, ref_length - diagonal)
            if pos > limit:
                continue
            while pos < limit and query[pos] == ref[pos + diagonal]:
                pos += 1
            lengths = pos - query_start, pos + diagonal - ref_start
            score = min(lengths) * (100 - min_percent) - 100 * n_edits
            if score >= best_score:
                best_score, best = score, (*lengths, n_edits)
            if score > best_score - 100 * _MAX_EDITS_WITHOUT_IMPROVEMENT:
                for next_diag, step in (
                    (diagonal - 1, 1),
                    (diagonal, 1),
                    (diagonal + 1, 0),
                ):
                    next_wavefront[next_diag] = max(
                        next_wavefront.get(next_diag, 0), pos + step
                    )
        if not (wavefront := next_wavefront):
            return best
