"""Find exact and near-duplicate passages that also appear in a document with a smaller id.

Seeds are the minimizers of a text's word n-grams. Each occurrence of a seed is matched to the
seed's first occurrence, so a passage in a million documents produces a million matches rather than
one per pair. Matches between two documents are chained, and each chain is aligned using only the
surrounding words.

Most matches are common phrases and are filtered out before any text is fetched. A match is kept if
other matches follow it closely, or if the flanking words some distance to either side are also
similar. The latter catches short passages where edits have left only one seed.

All of a passage's seeds can end up matched to earlier documents that contain only fragments of it.
Where that may have happened, every n-gram of ``min_words`` words is also used as a seed, so an
exact duplicate of that length is always found. The exception is text consisting of one short
repeated phrase, which is matched from the start of the repetition. To catch near-duplicates, each
seed still not covered by a passage is then compared with all of its other occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.llm.alignment import (
    Match,
    align,
    build_chains,
    assign_segments_to_passages,
    find_common_runs,
)
from filmstrata.llm.batches import (
    explode_batch,
    split_batches,
    run_bounds,
    append_columns,
)
from filmstrata.llm.corpus import (
    WORD_PATTERN,
    build_keyed_texts,
    restore_original_rows,
    original_text,
    filter_by_keys,
    materialize_lookup,
)
from filmstrata.llm.holders import SeedContexts
from filmstrata.llm.words import (
    GOLDEN_RATIO_64,
    RaggedHashes,
    hash_spans,
    hash_words,
    mix64,
)
from filmstrata.operators.skew import TILE_ROWS, with_group_totals
from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import (
    keeps_only_its_result,
    materialize,
    materialize_with_count,
)

# Bytes of each word hash compared during alignment.
_WORD_BYTES = 4
# Size of a seed's flank signature: two bytes per side.
_FLANK_BYTES = 4
_MATCH_TYPE = pa.struct(dict.fromkeys(Match._fields, pa.int64()))
_PIECE_TYPE = pa.struct([*_MATCH_TYPE, pa.field("passage", _MATCH_TYPE)])
_CHAIN_TYPE = pa.struct(
    dict.fromkeys(Match._fields[:4], pa.int64()) | {"chain": pa.list_(_MATCH_TYPE)}
)
_BOUNDS_SCHEMA = "start long, end long, source_start long, source_end long"
# Key columns of a text and of the source text it duplicates.
_TEXT = ["doc_id", "variant"]
_SOURCE = ["source_doc_id", "source_variant"]
_PAIR_SCHEMA = "doc_id long, variant long, source_doc_id long, source_variant long"
_SPAN_COLUMNS = (
    "doc_id start end source_doc_id source_start source_end n_edits similarity".split()
)
_HINT_COLUMNS = [*_TEXT, "start", "end", *_SOURCE, "shift"]
# A seed's occurrences are split into tiles of this size, which are compared pairwise.
_TILE_HOLDERS = 4_000


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and seed density for the passage search.

    A passage has at least ``min_words`` words, of which at most ``100 - min_percent`` percent are
    edited. One seed is selected from every ``window`` consecutive n-grams of ``seed_words`` words.
    Matches more than ``max_gap`` words apart are not chained.
    """

    min_words: int = 50
    min_percent: int = 80
    seed_words: int = 5
    window: int = 16
    max_gap: int = 60

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or min(self.seed_words, self.window) < 1:
            raise ValueError(
                "min_percent must be from 1 to 100; seed_words and window at least 1"
            )
        if (
            self.min_words < self.seed_words + self.window - 1
            or self.max_gap < self.window
        ):
            raise ValueError(
                "a passage and a gap must each have room for a window of seeds"
            )

    @property
    def min_seeded(self) -> int:
        """Minimum number of words spanned by the seeds of an exact duplicate passage."""
        return self.min_words - 2 * (self.window - 1)


@keeps_only_its_result
def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per duplicate passage and earlier source document.

    The columns are ``doc_id, start, end, source_doc_id, source_start, source_end, n_edits,
    similarity, pieces, row_key``. Positions are 0-based word offsets with exclusive ends. Matching
    ignores ASCII case. First occurrences and duplicates within one document are not reported.

    ``pieces`` holds the offsets, edit count and similarity of the duplicated segments: either the
    whole passage or the parts around long insertions. A segment shared by two passages is listed
    under only one.

    Rows with a null id or a null, empty or short text are skipped. Rows sharing an id form one
    document; each of its texts is searched, and ``row_key`` identifies the one with the passage.
    Ties between equally similar sources go to the earliest. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    texts = _with_variants(build_keyed_texts(docs).filter(col("doc_id").isNotNull()))
    matches = materialize(
        _match_to_first_occurrence(_extract_seeds(texts, search)).distinct()
    )
    cross_doc_matches = matches.filter(col("doc_id") != col("source_doc_id"))
    is_long_run = col("run_end") - col("run_start") >= search.min_seeded
    is_candidate = is_long_run | col("is_flanked")
    candidates = _with_runs(cross_doc_matches, _TEXT, search.max_gap).filter(
        is_candidate
    )
    candidates = materialize(candidates.select(_HINT_COLUMNS))
    ambiguous_matches = matches.filter("in_doubt")
    ambiguous_runs = _with_runs(ambiguous_matches, _TEXT, search.window).filter(
        is_long_run
    )
    run_spans = collect_set(struct("run_start", "run_end")).alias("stretches")
    ambiguous_runs = materialize(ambiguous_runs.groupBy(_TEXT).agg(run_spans))

    candidate_keys = candidates.select(_TEXT).union(candidates.select(_SOURCE))
    words = _words(
        filter_by_keys(texts, candidate_keys.union(ambiguous_matches.select(_TEXT)))
    )
    words = materialize(words.join(ambiguous_runs, _TEXT, "left"))
    long_matches = _find_full_length_matches(
        words.select(*_TEXT, "words", inline("stretches")), search
    )
    chains = _chain_matches(long_matches.union(candidates), search)
    segments = materialize(_align_chains(materialize(chains), words, search))

    fallback_matches = materialize(
        _match_unresolved_occurrences(
            _find_unresolved_occurrences(ambiguous_matches, segments, search),
            words,
            search,
        )
    )
    existing_matches = candidates.join(
        fallback_matches, [*_TEXT, *_SOURCE], "left_semi"
    )
    chains = _chain_matches(fallback_matches.unionByName(existing_matches), search)
    return _group_into_passages(
        _drop_nested_pieces(
            segments.union(_align_chains(materialize(chains), words, search))
        )
    )


def to_repeated_spans(passages: DataFrame) -> DataFrame:
    """Explode ``passages`` into one row per segment, so that no row spans a long insertion."""
    return passages.select("doc_id", "source_doc_id", inline("pieces")).select(
        _SPAN_COLUMNS
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows with the segments of ``passages`` and their trailing whitespace removed."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _remove_spans(text, spans) for text, spans in rows], pa.string()
        )

    segments = passages.select("row_key", inline("pieces"))
    spans = segments.groupBy("row_key").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined = build_keyed_texts(docs).join(spans, "row_key", "left")
    affected_text = when(col("spans").isNotNull(), original_text())
    return restore_original_rows(joined, remove_spans_udf(affected_text, "spans"))


def _remove_spans(text: str, spans: Sequence[Sequence[int]]) -> str:
    word_starts = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    parts, cursor = [], 0
    for start, end in sorted(spans):
        parts.append(text[cursor : word_starts[start]])
        cursor = max(cursor, word_starts[end])
    return "".join([*parts, text[cursor:]])


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add ``variant`` to distinguish texts that share an id and distribute them across tasks.

    If all ids are unique it is a constant 0, which takes no space in a compressed shuffle.
    """
    duplicate_ids = texts.groupBy("doc_id").count().filter(col("count") > 1)
    variant = lit(0).cast("long") if duplicate_ids.isEmpty() else xxhash64("row_key")
    return texts.withColumn("variant", variant)


def _sliding_extreme(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the min or max over a forward sliding window of ``width`` values, by doubling."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = combine(values[:-step], values[step:])
        covered += step
    return values


def _flank_signatures(
    words: RaggedHashes,
    starts: np.ndarray,
    ends: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return a signature per seed: one byte each of the min and max bigram hash on each side.

    A passage extends half its length beyond a seed on at least one side. Bigrams come from the
    outer half of that range, so a shared phrase has no effect and an inserted word has little. A
    side where the text ends too early is set to zeros.
    """
    width = max((search.min_words - search.seed_words) // 4, 1)
    bigrams = mix64(
        words.values * np.uint64(GOLDEN_RATIO_64) + np.roll(words.values, -1)
    )
    extremes = [
        _sliding_extreme(combine, bigrams, width)
        for combine in (np.minimum, np.maximum)
    ]
    next_text_idx = np.searchsorted(words.bounds, starts, side="right")
    signature_bytes = []
    for pos in (starts - 2 * width, ends + width - 1):
        in_bounds = (words.bounds[next_text_idx - 1] <= pos) & (
            pos + width < words.bounds[next_text_idx]
        )
        signature_bytes += [
            in_bounds * (hashes.take(pos, mode="clip") % 255 + 1) for hashes in extremes
        ]
    return np.stack(signature_bytes, axis=1).astype(np.uint8).view(np.int32).ravel()


def _extract_seeds(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Extract minimizers as ``seed, start, length, flanks, context``.

    ``context`` hashes the span covering every minimum-length passage that contains the seed.
    """
    length, window = search.seed_words, search.window

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_words(batch["text"])
            text_idx, positions = words.owners(), np.arange(len(words.values))
            text_start, text_end = words.bounds[text_idx], words.bounds[text_idx + 1]
            ngram_hashes = hash_spans(
                words.values, positions, np.minimum(positions + length, text_end)
            )
            is_valid_window = (positions + window + length - 1 <= text_end) & (
                text_end - text_start >= search.min_words
            )
            minima = np.where(
                is_valid_window, _sliding_extreme(np.minimum, ngram_hashes, window), 0
            )
            seed_positions = positions[
                _sliding_extreme(np.maximum, minima[::-1], window)[::-1] == ngram_hashes
            ]

            # Merge consecutive identical seeds, which a repeating phrase produces.
            bounds = run_bounds(ngram_hashes[seed_positions], text_idx[seed_positions])
            starts, ends = (
                seed_positions[bounds[:-1]],
                seed_positions[bounds[1:] - 1] + length,
            )
            offset, margin = text_start[starts], search.min_words - length
            context_bounds = [
                np.clip(pos, offset, text_end[starts])
                for pos in (starts - margin, ends + margin)
            ]
            yield pa.record_batch(
                {
                    "seed": ngram_hashes[starts].astype(np.int64),
                    **{name: batch[name].take(text_idx[starts]) for name in _TEXT},
                    "start": starts - offset,
                    "length": ends - starts,
                    "context": hash_spans(words.values, *context_bounds).astype(
                        np.int32
                    ),
                    "flanks": _flank_signatures(words, starts, ends, search),
                }
            )

    return texts.select(*_TEXT, "text").mapInArrow(
        extract_minimizers,
        "seed long, doc_id long, variant long, start long, length long, context int, flanks int",
    )


def _match_to_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Match every later occurrence of a seed to its first occurrence.

    A match is ambiguous (``in_doubt``) if a third occurrence could be a better source than the
    first; only these matches keep their ``seed`` and ``context``. ``is_flanked`` is true if the two
    flank signatures agree on any nonzero byte.
    """
    first_agg = {"first": F.min(struct(*_TEXT, "start", "context", "flanks"))}

    def flank_byte_matches(mask: Column) -> Column:
        flank, source_flank = (
            col(name).bitwiseAND(mask) for name in ("flanks", "first.flanks")
        )
        return (flank == source_flank) & (flank != 0)

    has_flank_match = reduce(
        or_, [flank_byte_matches(lit(0xFF << 8 * byte)) for byte in range(_FLANK_BYTES)]
    )
    is_ambiguous = expr("n_places > 2 AND context != first.context")
    return (
        with_group_totals(seeds, ["seed"], first_agg, size="n_places", min_size=2)
        .filter(
            "doc_id != first.doc_id OR variant != first.variant OR start != first.start"
        )
        .select(
            *_TEXT,
            "start",
            (col("start") + col("length")).alias("end"),
            col("first.doc_id").alias("source_doc_id"),
            col("first.variant").alias("source_variant"),
            (col("first.start") - col("start")).alias("shift"),
            is_ambiguous.alias("in_doubt"),
            *[
                when(is_ambiguous, col(name)).alias(name)
                for name in ("seed", "context")
            ],
            has_flank_match.alias("is_flanked"),
        )
    )


def _with_runs(matches: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``run_start, run_end`` by sessionizing matches per key, with gaps up to ``max_gap``."""
    ordered_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("is_apart", col("start") > prev_max_end + max_gap)
    numbered = flagged.withColumn("run", count_if("is_apart").over(ordered_window))
    run_window = Window.partitionBy(*keys, "run")
    return numbered.select(
        *matches.columns,
        F.min("start").over(run_window).alias("run_start"),
        F.max("end").over(run_window).alias("run_end"),
    )


def _words(texts: DataFrame) -> DataFrame:
    """Return deduplicated texts with their ``row_key`` and packed word hashes in ``words``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = hash_words(batch["text"]).per_text()
            words = [text_hashes.astype(np.uint32).tobytes() for text_hashes in hashes]
            yield append_columns(batch.drop_columns("text"), words=words)

    encoded = texts.select(*_TEXT, "row_key", "text").mapInArrow(
        encode, "doc_id long, variant long, row_key string, words binary"
    )
    return encoded.dropDuplicates(_TEXT)


def _cut(start: str | Column, end: str | Column) -> Column:
    """Slice the word hashes from ``start`` to ``end``, clipped to the end of the text."""
    start, end = (col(pos) if isinstance(pos, str) else pos for pos in (start, end))
    return substring("words", _WORD_BYTES * start + 1, _WORD_BYTES * (end - start))


def _find_full_length_matches(
    ambiguous_runs: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Match passage-length n-grams in ambiguous runs, keeping an overlapping subset as a cover."""
    length = search.min_words

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            buffers = batch["words"].to_pylist()
            words = mix64(np.frombuffer(b"".join(buffers), np.uint32).astype(np.uint64))
            bounds = np.cumsum([0, *map(len, buffers)]) // _WORD_BYTES
            row_idx = np.repeat(np.arange(len(buffers)), np.diff(bounds))
            starts = np.flatnonzero(
                np.arange(len(words)) + length <= bounds[row_idx + 1]
            )
            row_idx = row_idx[starts]
            yield pa.record_batch(
                {
                    "seed": hash_spans(words, starts, starts + length).astype(np.int64),
                    **{name: batch[name].take(row_idx) for name in _TEXT},
                    "start": starts
                    - bounds[row_idx]
                    + batch["start"].to_numpy()[row_idx],
                }
            )

    start = greatest(col("run_start") - search.window, lit(0))
    words = _cut(start, col("run_end") + search.window)
    seeds = materialize(
        ambiguous_runs.select(*_TEXT, start.alias("start"), words.alias("words"))
    )
    seeds = seeds.mapInArrow(
        extract_ngrams, "seed long, doc_id long, variant long, start long"
    )
    seeds = seeds.withColumns(
        {"length": lit(length), "context": lit(0), "flanks": lit(0)}
    )
    matches = _match_to_first_occurrence(seeds).select(_HINT_COLUMNS)
    cross_doc_matches = matches.filter(col("doc_id") != col("source_doc_id"))
    return (
        _with_runs(cross_doc_matches, _TEXT, max_gap=1 - length)
        .filter(f"end = run_end OR (start - run_start) % {(length + 1) // 2} = 0")
        .select(cross_doc_matches.columns)
    )


def _find_unresolved_occurrences(
    ambiguous_matches: DataFrame, segments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return occurrences outside any passage, flagged ``is_open``, and their candidate sources.

    The other occurrences of their seeds are deduplicated by context, keeping the earliest.
    """
    spans = segments.groupBy(_TEXT).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    start = col("start")
    end = col("start") + search.seed_words
    is_covered = exists(
        "spans", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    is_unresolved = (col("doc_id") != col("source_doc_id")) & ~coalesce(
        is_covered, lit(False)
    )
    occurrence = struct(*_TEXT, "start", is_unresolved.alias("is_open"))
    occurrences = materialize(
        ambiguous_matches.join(spans, _TEXT, "left")
        .groupBy("seed", "context", when(is_unresolved, occurrence).alias("open_place"))
        .agg(F.min(occurrence).alias("place"))
        .select("seed", "place.*")
    )
    unresolved_id = when(col("is_open"), col("doc_id"))
    id_bounds = {"first_id": F.min("doc_id"), "last_id": F.max(unresolved_id)}
    return (
        with_group_totals(
            occurrences, ["seed"], id_bounds, size="n_holders", min_size=2
        )
        .filter("first_id < last_id AND doc_id <= last_id")
        .drop(*id_bounds)
    )


def _match_unresolved_occurrences(
    occurrences: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Match each unresolved occurrence to the earliest source that yields a passage.

    A seed's occurrences are hashed into tiles, and each pair of tiles is compared in one group.
    """
    margin = 2 * (search.min_words - search.seed_words)
    schema = pa.schema(dict.fromkeys([*_HINT_COLUMNS, "seed_start"], pa.int64()))

    def match_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in (*_TEXT, "start")])
        texts = [
            np.frombuffer(buffer, np.uint32) for buffer in group["words"].to_pylist()
        ]
        ids, variants, starts, *filter_columns = (
            group[name].to_numpy()
            for name in (*_TEXT, "start", "held", "wanted", "is_open")
        )
        seed_starts = np.minimum(starts, margin)
        offsets, rows = starts - seed_starts, []
        contexts = SeedContexts(
            texts, seed_starts, search.min_words, search.min_percent
        )
        for idx, source_indices in contexts.candidates(ids, *filter_columns):
            for source_idx in source_indices:
                chain = _find_chain_through_seed(
                    seed_starts[idx], texts[idx], texts[source_idx], search
                )
                for match in (
                    match.shifted(offsets[idx], offsets[source_idx]) for match in chain
                ):
                    source = (
                        ids[source_idx],
                        variants[source_idx],
                        match.source_start - match.start,
                    )
                    rows.append(
                        (ids[idx], variants[idx], *match[:2], *source, starts[idx])
                    )
                if chain:
                    break
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    occurrences, n_occurrences = materialize_with_count(occurrences)
    n_tiles = ceil(col("n_holders") / _TILE_HOLDERS)
    start = col("start")
    context_words = _cut(
        greatest(start - margin, lit(0)), start + search.seed_words + margin
    )
    tile_pair_key = xxhash64("seed", least("tile", "other"), greatest("tile", "other"))
    # Seeds with few occurrences share a group to avoid one UDF call per seed.
    group_key = when(n_tiles > 1, tile_pair_key).otherwise(
        pmod(tile_pair_key, n_occurrences // TILE_ROWS + 1)
    )
    matches = (
        occurrences.join(words.select(*_TEXT, "words"), _TEXT)
        .withColumns(
            {"words": context_words, "tile": pmod(xxhash64(*_TEXT, "start"), n_tiles)}
        )
        .withColumn("other", explode(sequence(lit(0).cast("long"), n_tiles - 1)))
        .select(
            *[*_TEXT, "start", "is_open", "words"],
            xxhash64("seed", "tile", "other").alias("held"),
            xxhash64("seed", "other", "tile").alias("wanted"),
            group_key.alias("group"),
        )
        .repartition(get_shuffle_partitions(words.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(match_group, ", ".join(f"{name} long" for name in schema.names))
    )
    source_window = Window.partitionBy(*_TEXT, "seed_start").orderBy(*_SOURCE)
    return (
        matches.withColumn("choice", rank().over(source_window))
        .filter("choice = 1")
        .select(_HINT_COLUMNS)
    )


def _find_chain_through_seed(
    seed_start: int,
    doc_words: np.ndarray,
    source_words: np.ndarray,
    search: PassageSearchConfig,
) -> list[Match]:
    """Return a chain whose passage covers the seed at word ``seed_start``, or an empty list."""
    for chain in build_chains(
        find_common_runs(doc_words, source_words, search.seed_words), search.max_gap
    ):
        for segment, _ in _split_chain_into_pieces(
            chain, doc_words, source_words, search
        ):
            if segment.start <= seed_start <= segment.end - search.seed_words:
                return chain
    return []


def _split_chain_into_pieces(
    chain: Sequence[Match],
    doc_words: np.ndarray,
    source_words: np.ndarray,
    search: PassageSearchConfig,
) -> list[tuple[Match, Match]]:
    """Return a chain's (segment, passage) pairs. Segments shorter than a seed count as gaps."""
    thresholds = search.min_percent, search.min_words
    segments = align(chain, doc_words, source_words, *thresholds)
    segments = [
        segment
        for segment in segments
        if segment.end - segment.start >= search.seed_words
    ]
    return assign_segments_to_passages(segments, doc_words, source_words, *thresholds)


def _chain_matches(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return one row per chain, with the word range its alignment may need from each text."""
    diagonal_keys = [*_TEXT, *_SOURCE, "shift"]
    start = col("run_start")
    end = col("run_end")
    shift = col("shift")
    # The number of matches per text pair is bounded by the later text's word count.
    matches_by_pair = (
        _with_runs(matches.repartition(*_TEXT), diagonal_keys, search.max_gap)
        .groupBy(*_TEXT, *_SOURCE)
        .agg(
            collect_set(array(start, end, start + shift, end + shift)).alias("matches")
        )
    )

    def add_alignment_bounds(chain: list[Match]) -> tuple:
        first = chain[0]
        last = chain[-1]
        margin = search.min_words
        start = max(first.start - margin, 0)
        source_start = max(first.source_start - margin, 0)
        relative_chain = [match.shifted(-start, -source_start) for match in chain]
        return (
            start,
            last.end + margin,
            source_start,
            last.source_end + margin,
            relative_chain,
        )

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = [
                list(
                    map(
                        add_alignment_bounds,
                        build_chains(
                            [Match(*match) for match in row.as_py()], search.max_gap
                        ),
                    )
                )
                for row in batch["matches"]
            ]
            yield explode_batch(batch.drop_columns("matches"), chains, _CHAIN_TYPE)

    chain_schema = f"chain array<struct<{_BOUNDS_SCHEMA}, n_edits long>>"
    return matches_by_pair.mapInArrow(
        chain_partition, f"{_PAIR_SCHEMA}, {_BOUNDS_SCHEMA}, {chain_schema}"
    )


def _align_chains(
    chains: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align each chain into segments. Sources with many chains are salted to avoid join skew."""
    counted = with_group_totals(chains, _SOURCE, size="n_chains")
    salt = pmod(xxhash64(*_TEXT), ceil(col("n_chains") / TILE_ROWS))
    salted_chains = materialize(counted.withColumn("lane", salt))
    source_salts = materialize_lookup(salted_chains.select(*_SOURCE, "lane").distinct())
    sources = words.select(*_TEXT, "words").toDF(*_SOURCE, "words")
    text_pairs = (
        salted_chains.join(words, _TEXT)
        .select(*salted_chains.columns, "row_key", _cut("start", "end").alias("ours"))
        .join(sources.join(source_salts, _SOURCE), [*_SOURCE, "lane"])
        .withColumn("words", _cut("source_start", "source_end"))
    )

    def align_row(row: dict) -> list[tuple]:
        doc_words, source_words = (
            np.frombuffer(row[name], np.uint32) for name in ("ours", "words")
        )
        chain = [Match(**match) for match in row["chain"]]
        offsets = row["start"], row["source_start"]
        return [
            (*segment.shifted(*offsets), passage.shifted(*offsets))
            for segment, passage in _split_chain_into_pieces(
                chain, doc_words, source_words, search
            )
        ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ours"):
            segments = [align_row(row) for row in batch.to_pylist()]
            yield explode_batch(
                batch.select(["row_key", *_TEXT, *_SOURCE]), segments, _PIECE_TYPE
            )

    match_schema = f"{_BOUNDS_SCHEMA}, n_edits long"
    return text_pairs.mapInArrow(
        align_partition,
        f"row_key string, {_PAIR_SCHEMA}, {match_schema}, passage struct<{match_schema}>",
    )


def _drop_nested_pieces(segments: DataFrame) -> DataFrame:
    """Drop segments nested in another from the same source, then keep the best source per span."""
    span_window = Window.partitionBy(*_TEXT, "start", "end").orderBy(
        "n_edits", *_SOURCE
    )
    preceding_window = (
        Window.partitionBy(*_TEXT, *_SOURCE)
        .orderBy(
            "start", desc("end"), "n_edits", "source_start", "source_end", "passage"
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.repartition(*_TEXT)
        .withColumn("reached", zeroifnull(F.max("end").over(preceding_window)))
        .filter(col("end") > col("reached"))
        .withColumn("choice", row_number().over(span_window))
        .filter(col("choice") == 1)
    )


def _group_into_passages(segments: DataFrame) -> DataFrame:
    max_length = greatest(
        col("end") - col("start"), col("source_end") - col("source_start")
    )
    similarity = (1 - col("n_edits") / max_length).alias("similarity")
    return (
        segments.groupBy(*_TEXT, *_SOURCE, "row_key", "passage")
        .agg(
            sort_array(collect_list(struct(*Match._fields, similarity))).alias("pieces")
        )
        .select("*", "passage.*")
        .withColumn("similarity", similarity)
        .select(*_SPAN_COLUMNS, "pieces", "row_key")
    )
