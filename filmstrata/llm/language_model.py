"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted and stored, using about two bytes each. The model is a
table with one row per shard, so it can be saved as Parquet and scales by adding rows of bounded
size. Models within the broadcast threshold are broadcast, so scoring needs no shuffle. For larger
models, n-grams are shuffled to their shards instead, which produces the same scores.

Keys are shuffled as sorted arrays, one per text batch and shard, in which a frequent n-gram takes
no more space than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    lit,
    octet_length,
    zeroifnull,
)

from filmstrata.llm import bloom
from filmstrata.llm.batches import (
    iter_groups,
    split_batches,
    run_bounds,
    append_columns,
)
from filmstrata.llm.corpus import build_keyed_texts
from filmstrata.llm.ngrams import Ngrams, Smoothing, is_word, word_probabilities
from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import materialize

MAX_BROADCAST_BYTES = 2**28

# Bytes of text per batch for n-gram counting and lookup.
_COUNTED_BYTES, _SCORED_BYTES = 2**22, 2**20
# Bytes of text per shard for a single n-gram order: about one to two million keys.
_SHARD_TEXT_BYTES = 2**24
# Aggregate a shard's counts whenever more than this many keys are buffered.
_MAX_PENDING_KEYS = 2**21
# Cap tasks at this multiple of the session's shuffle partitions; each handles its shards serially.
_MAX_WIDENING = 4

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Maps ascending keys to Bloom filter levels and exact counts (0 for anything but unigrams).
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
Scorer = Callable[[pa.RecordBatch, Lookup], pa.RecordBatch]


class _ShardCounts(NamedTuple):
    """In-memory Bloom filters and exact word counts for a contiguous range of shards."""

    cells: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact_counts = np.zeros(len(keys), dtype=np.int64)
        if len(self.words):
            word_indices = np.flatnonzero(is_word(keys))
            vocab_indices = np.searchsorted(self.words[:-1], keys[word_indices])
            exact_counts[word_indices] = np.where(
                self.words[vocab_indices] == keys[word_indices],
                self.word_counts[vocab_indices],
                0,
            )
        return bloom.probe(self.cells, self.bounds, keys), exact_counts


def train_model(docs: DataFrame, order: int = 2, bits_per_entry: int = 12) -> DataFrame:
    """Count all n-grams of up to ``order`` tokens and return a table of Bloom filter shards.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-text token; null or
    empty texts have only that token. Duplicate rows are each counted. Twelve bits per entry give a
    false positive rate of about 1 in 200. Shards also store exact word counts as a baseline.
    """
    if order < 1 or bits_per_entry < 4:
        raise ValueError("order must be at least 1, and bits_per_entry at least 4")
    texts = build_keyed_texts(docs).select("text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), order * n_bytes // _SHARD_TEXT_BYTES
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_COUNTED_BYTES):
            keys, counts = np.unique(
                Ngrams(batch["text"], order).occurrences(), return_counts=True
            )
            yield _split_by_shard(n_shards, keys=keys, counts=counts.astype(np.uint32))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), parts in iter_groups(batches, ["shard"]):
            keys, counts = _merge_counts(parts)
            cells = bloom.build_shard(keys, counts, bits_per_entry)
            word_mask = is_word(keys)
            row = {
                "shard": shard,
                "n_shards": n_shards,
                "order": order,
                "n_cells": len(cells),
            }
            row |= {
                "n_words": int(word_mask.sum()),
                "n_tokens": int(counts[word_mask].sum()),
            }
            arrays = {
                "cells": cells,
                "words": keys[word_mask],
                "word_counts": counts[word_mask],
            }
            row |= {name: array.tobytes() for name, array in arrays.items()}
            yield pa.RecordBatch.from_pylist([row])

    return materialize(
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .repartition(_n_tasks(texts, n_shards), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            build_shards,
            "shard long, n_shards long, order long, n_cells long, n_words long, n_tokens long,"
            " cells binary, words binary, word_counts binary",
        )
    )


def score_documents(
    docs: DataFrame,
    model: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each input row.

    ``score`` is the log10 probability of the full text, based on Bloom filter lookups.
    ``base_score`` uses exact unigram counts instead, and ``n_known`` counts the tokens seen in
    training. Null or empty texts are scored as a single end-of-text token. A model trained on no
    documents gives scores of 0. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    order, n_shards, n_cells, n_words, n_tokens = model.agg(
        *[coalesce(F.max(name), lit(1)) for name in ("order", "n_shards")],
        *[zeroifnull(F.sum(name)) for name in ("n_cells", "n_words", "n_tokens")],
    ).first()

    def score_batch(batch: pa.RecordBatch, look_up: Lookup) -> pa.RecordBatch:
        ngrams = Ngrams(batch["text"], order)
        keys, key_indices = ngrams.distinct()
        levels, exact_counts = look_up(keys)
        ngram_counts = bloom.LEVEL_COUNTS[levels[key_indices]]
        unigram_counts = exact_counts[key_indices[0]]
        sum_per_doc = partial(np.add.reduceat, indices=ngrams.starts)
        return append_columns(
            batch.select(["doc_id"]),
            n_tokens=ngrams.n_tokens,
            n_known=sum_per_doc(np.sign(unigram_counts)),
            train_tokens=np.full(len(batch), n_tokens),
            base_score=sum_per_doc(
                np.log10(word_probabilities(unigram_counts, n_tokens, n_words))
            ),
            score=sum_per_doc(
                np.log10(
                    smoothing.probabilities(ngrams, ngram_counts, n_tokens, n_words)
                )
            ),
        )

    texts = build_keyed_texts(docs).select("doc_id", "text")
    if 8 * n_cells + 16 * n_words > max_broadcast_bytes:
        return _score_distributed(texts, model, order, n_shards, score_batch)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(_collect_model(model, n_shards, n_tokens))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_SCORED_BYTES):
            yield score_batch(batch, _ShardCounts(*broadcast_model.value).look_up)

    return texts.mapInArrow(score_partition, _SCORES_SCHEMA)


def _n_tasks(rows: DataFrame, n_shards: int) -> int:
    """Return the task count: one per shard, capped at a multiple of the shuffle partitions."""
    return min(n_shards, _MAX_WIDENING * get_shuffle_partitions(rows.sparkSession))


def _split_by_shard(n_shards: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its slice of the ascending ``keys`` and the other arrays."""
    shards = bloom.assign_shards(arrays["keys"], n_shards)
    bounds = run_bounds(shards)
    shard_slices = {
        name: [array[start:end].tobytes() for start, end in pairwise(bounds)]
        for name, array in arrays.items()
    }
    return pa.record_batch({"shard": shards[bounds[:-1]], **shard_slices})


def _concat_buffers(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def _merge_counts(parts: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct keys in ascending order and the total count for each."""

    def aggregate_pending() -> None:
        all_keys = np.concatenate(keys)
        sort_indices = np.argsort(all_keys)
        starts = run_bounds(all_keys[sort_indices])[:-1]
        counts[:] = [np.add.reduceat(np.concatenate(counts)[sort_indices], starts)]
        keys[:] = [all_keys[sort_indices[starts]]]

    keys = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for part in parts:
        keys.append(_concat_buffers(part["keys"], np.uint64))
        counts.append(_concat_buffers(part["counts"], np.uint32))
        if sum(map(len, keys[1:])) > _MAX_PENDING_KEYS:
            aggregate_pending()
    aggregate_pending()
    return keys[0], counts[0]


def _collect_model(model: DataFrame, n_shards: int, n_tokens: int) -> _ShardCounts:
    """Collect the model to the driver one partition at a time. The caller must check its size."""
    sizes = np.zeros((n_shards + 1, 2), dtype=np.int64)
    for shard, *size in model.select("shard", "n_cells", "n_words").collect():
        sizes[shard + 1] = size
    cell_bounds, word_bounds = np.cumsum(sizes, axis=0).T
    local_model = _ShardCounts(
        np.empty(cell_bounds[-1], np.uint64),
        cell_bounds.copy(),
        np.empty(word_bounds[-1], np.uint64),
        np.empty(word_bounds[-1], np.min_scalar_type(n_tokens)),
    )
    for row in model.toLocalIterator():
        cell_slice, word_slice = (
            slice(*bounds[row.shard : row.shard + 2])
            for bounds in (cell_bounds, word_bounds)
        )
        local_model.cells[cell_slice] = np.frombuffer(row.cells, np.uint64)
        local_model.words[word_slice] = np.frombuffer(row.words, np.uint64)
        local_model.word_counts[word_slice] = np.frombuffer(row.word_counts, np.int64)
    return local_model


def _score_distributed(
    texts: DataFrame, model: DataFrame, order: int, n_shards: int, score: Scorer
) -> DataFrame:
    """Score each block of texts by shuffling its distinct keys to the model shards for lookup."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            split_batches(batches, size=_COUNTED_BYTES), start=first_block_id
        ):
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                for name in column_names
            }
            yield pa.record_batch({"block": [block_id], **list_columns})

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(batch["block"].to_pylist(), batch["text"]):
                keys, _ = Ngrams(block_texts.values, order).distinct()
                requests = _split_by_shard(n_shards, keys=keys)
                yield append_columns(requests, block=np.full(len(requests), block_id))

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in iter_groups(batches, ["shard"]):
            shard = None
            for part in parts:
                shard = shard or _load_first_shard(part)
                requests = part.select(["block", "shard", "keys"]).drop_null()
                for request_batch in split_batches([requests], "keys"):
                    results = [
                        shard.look_up(np.frombuffer(keys, np.uint64))
                        for keys in request_batch[2]
                    ]
                    levels, exact_counts = (
                        [array.tobytes() for array in arrays]
                        for arrays in zip(*results)
                    )
                    yield append_columns(
                        request_batch.drop_columns("keys"),
                        levels=levels,
                        exact=exact_counts,
                    )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in iter_groups(batches, ["block"]):
            rows = pa.Table.from_batches(parts)
            lookup_results = _concat_buffers(rows["levels"], np.uint8), _concat_buffers(
                rows["exact"], np.int64
            )
            block = pa.record_batch(
                {name: rows[name][0].values for name in column_names}
            )
            yield score(block, lambda keys: lookup_results)

    def cogroup_by_key(
        header_df: DataFrame, detail_df: DataFrame, partition_key: str, sort_key: str
    ) -> DataFrame:
        """Union and co-locate rows by key; each header row sorts first on its null ``sort_key``."""
        combined_df = header_df.unionByName(detail_df, allowMissingColumns=True)
        partitioned_df = combined_df.repartition(
            _n_tasks(combined_df, n_shards), partition_key
        )
        return partitioned_df.sortWithinPartitions(
            partition_key, asc_nulls_first(sort_key)
        )

    column_names = texts.columns
    blocks = materialize(
        texts.mapInArrow(
            build_blocks, "block long, doc_id array<long>, text array<string>"
        )
    )
    requests = blocks.mapInArrow(
        build_lookup_requests, "shard long, keys binary, block long"
    )
    lookup_results = cogroup_by_key(model, requests, "shard", "block").mapInArrow(
        look_up_counts, "block long, shard long, levels binary, exact binary"
    )
    return cogroup_by_key(blocks, lookup_results, "block", "shard").mapInArrow(
        score_blocks, _SCORES_SCHEMA
    )


def _load_first_shard(rows: pa.RecordBatch) -> _ShardCounts:
    """Load the shard in the first row, or return an empty shard if training produced none."""
    cells, words = (
        _concat_buffers(rows[name], np.uint64) for name in ("cells", "words")
    )
    return _ShardCounts(
        cells,
        np.array([0, len(cells)]),
        words,
        _concat_buffers(rows["word_counts"], np.int64),
    )
