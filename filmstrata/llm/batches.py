"""Utilities for splitting, grouping and reshaping the Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a batch's text to fit in the CPU cache.
MAX_BATCH_BYTES = 2**19


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``column``, plus one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, end - start)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batch iterator)`` per group. The input must be sorted by integer ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_bounds(*columns)):
                yield tuple(int(key[start]) for key in columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, then the end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def explode_batch(
    batch: pa.RecordBatch, values: Sequence[list], fields: pa.StructType
) -> pa.RecordBatch:
    """Repeat each row once per tuple in its ``values`` list, appending the tuple as ``fields``."""
    list_array = pa.array(values, pa.list_(fields))
    columns = dict(zip(fields.names, list_array.flatten().flatten()))
    return append_columns(batch.take(pc.list_parent_indices(list_array)), **columns)
