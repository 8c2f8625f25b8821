"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split by the binary digits of its token count, and chunks are bucketed by length.
Every chunk is its own training sequence, so none crosses a document boundary or needs padding.
Tokens are written once, by the task that computed them, and sequence ids come from a per-task
offset table. Tokens are shuffled only if there are too many tasks to broadcast that table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)

from filmstrata.llm.batches import explode_batch, split_batches
from filmstrata.llm.byte_bpe import ByteBpeTokenizer, resolve_tokenizer_path
from filmstrata.llm.corpus import build_keyed_texts, materialize_lookup
from filmstrata.workspace import materialize

_SEQUENCE_TYPE = pa.struct(
    dict.fromkeys(["start", "length", "doc_tokens", "task", "serial"], pa.int64())
    | {"ids": pa.binary()}
)


def decompose_length(n_tokens: int, max_length: int) -> list[int]:
    """Split ``n_tokens`` into the fewest powers of two up to ``max_length``, largest first."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full + powers


def pack_documents(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    max_length: int = 1024,
    eos_id: int = 0,
    batch_tokens: int = 2**16,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the tokens into sequences.

    Returns one row per sequence: ``doc_id``; its ``start`` offset in the document's ``doc_tokens``
    tokens; its ``length``; the ``ids`` as little-endian uint32; ``sequence_id``, numbered from 0
    across buckets from longest to shortest; and ``batch_no``, which groups a bucket's sequences
    into batches of ``batch_tokens`` tokens. Numbering within a bucket follows input order.

    A null or empty text produces one sequence containing only ``eos_id``. Duplicate rows are each
    packed, as multi-epoch mixes require. A long text produces as many full sequences as it fills.
    Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpeTokenizer(tokenizer_json.value)
        partition_id = TaskContext.get().partitionId()
        bucket_counts = Counter()

        def split_into_sequences(text: str) -> Iterator[tuple]:
            ids = np.append(encoder.encode(text), eos_id).astype("<u4")
            start = 0
            for length in decompose_length(len(ids), max_length):
                end = start + length
                yield start, length, len(ids), partition_id, bucket_counts[length], ids[
                    start:end
                ].tobytes()
                bucket_counts[length] += 1
                start = end

        for batch in split_batches(batches):
            doc_sequences = [
                list(split_into_sequences(text)) for text in batch["text"].to_pylist()
            ]
            yield explode_batch(batch.select(["doc_id"]), doc_sequences, _SEQUENCE_TYPE)

    sequences = materialize(
        build_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            pack_partition,
            "doc_id long, start long, length long, doc_tokens long, task long, serial long,"
            " ids binary",
        )
    )
    length = col("length")
    index_in_bucket = col("task_starts")[length] + col("serial")
    return sequences.join(_task_offsets(sequences), "task").select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        (_bucket_offsets(sequences, max_length)[length] + index_in_bucket).alias(
            "sequence_id"
        ),
        floor(index_in_bucket * length / batch_tokens).alias("batch_no"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new ``path``, partitioned by length for a data loader."""
    sequences.write.partitionBy("length").parquet(
        path, mode="errorifexists", compression="zstd"
    )


def _bucket_offsets(sequences: DataFrame, max_length: int) -> Column:
    """Map each length to the number of longer sequences, with one entry per power of two."""
    bucket_counts = dict(sequences.groupBy("length").count().collect())
    lengths = [max_length >> bit for bit in range(max_length.bit_length())]
    offsets = accumulate(
        (bucket_counts.get(length, 0) for length in lengths[:-1]), initial=0
    )
    return map_from_arrays(lit(lengths), lit(list(offsets))).cast("map<long, long>")


def _task_offsets(sequences: DataFrame) -> DataFrame:
    """For each task, map each length to the number of such sequences produced by earlier tasks."""
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - col(
        "count"
    )
    counts = sequences.groupBy("length", "task").count().withColumn("before", offset)
    offset_map = map_from_entries(collect_list(struct("length", "before")))
    return materialize_lookup(
        counts.groupBy("task").agg(offset_map.alias("task_starts"))
    )
