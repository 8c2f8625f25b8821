"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

A spot signature is a stop word plus a chain of the content words that follow it, and a fingerprint
is the set of a text's spot signatures. Stop words are frequent in prose and rare in menus and
tables, so a fingerprint captures a page's main content and largely ignores its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    regexp_extract_all,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from filmstrata.llm.batches import split_batches, append_columns
from filmstrata.llm.corpus import build_keyed_texts, sanitize_text
from filmstrata.llm.grouping import group_similar
from filmstrata.llm.screening import SetSimilarityMethod
from filmstrata.llm.words import (
    GOLDEN_RATIO_64,
    PUNCTUATION,
    WHITE_SPACE,
    RaggedHashes,
    hash_words,
    mix64,
    intersection_size,
)
from filmstrata.operators.skew import with_group_totals

# Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = """
    a an the and or of to in on at by for from with as that this it is are was were be been has have
    der die das den dem des ein eine und von zu mit auf für als ist sind war nicht sich
    le la les un une et de du au en dans pour sur est que qui pas
    el los las una y del por con para se su lo no es
""".split()


class SpotSigs(SetSimilarityMethod):
    """Extract chains of ``chain_length`` content words, ``spot_distance`` apart, after stop words.

    Text is split on whitespace and ASCII punctuation, and ASCII letters are lowercased. The first
    word also anchors a chain. If no stop word anchors one, as in a table or an unsupported
    language, every word becomes an anchor, so only a text with no words has an empty fingerprint.
    """

    is_exact = True

    def __init__(
        self,
        min_percent: int = 50,
        stop_words: Sequence[str] = COMMON_WORDS,
        chain_length: int = 2,
        spot_distance: int = 1,
    ) -> None:
        if (
            not 0 < min_percent <= 100
            or min(chain_length, spot_distance, len(stop_words)) < 1
        ):
            raise ValueError(
                "needs a percentage from 1 to 100, common words and a chain"
            )
        self.min_percent = min_percent
        self._steps = range(
            spot_distance - 1, chain_length * spot_distance, spot_distance
        )
        self._common = np.sort(hash_words(pa.array(stop_words)).values)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = hash_words(texts, WHITE_SPACE + PUNCTUATION)
        text_idx = words.owners()
        positions = np.arange(len(words.values))
        lookup_idx = np.searchsorted(self._common[:-1], words.values)
        is_stop_word = self._common[lookup_idx] == words.values

        starts_chain = (
            is_stop_word[:-1] & ~is_stop_word[1:] & (text_idx[:-1] == text_idx[1:])
        )
        is_prose = (np.bincount(text_idx[:-1][starts_chain], minlength=len(texts)) > 0)[
            text_idx
        ]
        is_content = ~(is_stop_word & is_prose)
        n_content_before = np.concatenate([[0], np.cumsum(is_content)])
        next_content = n_content_before[1:]
        content_end = n_content_before[words.bounds[1:]][text_idx]
        anchors = positions[
            (is_stop_word | ~is_prose) & (next_content < content_end)
            | (positions == words.bounds[text_idx])
        ]

        # Append a zero sentinel to pad chains that run past the end of their text.
        content_hashes = np.append(words.values[is_content], np.uint64(0))
        spots = words.values[anchors]
        next_content = next_content[anchors]
        content_end = content_end[anchors]
        for step in self._steps:
            content_idx = np.where(
                next_content + step < content_end, next_content + step, -1
            )
            spots = mix64(
                spots * np.uint64(GOLDEN_RATIO_64) + content_hashes[content_idx]
            )
        return RaggedHashes(
            spots.astype(np.uint32), np.searchsorted(anchors, words.bounds)
        ).sets()

    def signature(self, hashes: np.ndarray) -> bytes:
        return hashes.astype(">u4").tobytes()

    def length_partition(self, size: Column) -> Column:
        """Bucket set sizes on a log scale so similar sets fall in the same or adjacent partitions."""
        return floor(log(greatest(size, lit(1))) / math.log(101 / self.min_percent))

    def agree(self, one: bytes, other: bytes) -> bool:
        """Apply a length filter, then check Jaccard similarity against the threshold."""
        smaller, larger = sorted(
            (np.frombuffer(sig, np.uint32) for sig in (one, other)), key=len
        )
        if 100 * len(smaller) < self.min_percent * len(larger):
            return False
        overlap = intersection_size(smaller, larger)
        return 100 * overlap >= self.min_percent * (
            len(smaller) + len(larger) - overlap
        )


def compute_fingerprints(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Return ``doc_id, fingerprint, n_spots, length_partition`` for each input row.

    A fingerprint has eight hex digits per spot signature, in ascending order, and depends only on
    the row's text. It is empty if the text is null or has no words. Texts are never truncated,
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    return compare_texts(build_keyed_texts(docs).select("doc_id", "text"), [], method)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Replace ``text`` and the text columns ``other_cols`` with fingerprints, and compare them.

    Adds ``fingerprint, n_spots, length_partition`` and, for each of ``other_cols``,
    ``<other>_fingerprint``, the Jaccard similarity ``near_<other>`` and the length-filtered
    threshold check ``matches_<other>``. Two empty fingerprints are equal, with a similarity of 1.
    Existing columns with these names are overwritten.
    """
    new_fields = {"fingerprint": "string", "n_spots": "long"}
    for name in other_cols:
        new_fields |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
        new_fields[f"matches_{name}"] = "boolean"
    text_cols = ["text", *other_cols]
    df = df.drop(*new_fields).withColumns(
        {name: sanitize_text(col(name)) for name in text_cols}
    )
    schema = StructType(list(df.drop(*text_cols).schema))
    for name, data_type in new_fields.items():
        schema.add(name, data_type)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spot_sets = method.sets(batch["text"])
            signatures = [method.signature(spots) for spots in spot_sets]
            columns = [
                [sig.hex() for sig in signatures],
                [len(spots) for spots in spot_sets],
            ]
            for name in other_cols:
                other_spot_sets = method.sets(batch[name])
                other_signatures = [
                    method.signature(spots) for spots in other_spot_sets
                ]
                columns.append([sig.hex() for sig in other_signatures])
                columns.append(list(map(_jaccard, spot_sets, other_spot_sets)))
                columns.append(list(map(method.agree, signatures, other_signatures)))
            yield append_columns(
                batch.drop_columns(text_cols), **dict(zip(new_fields, columns))
            )

    comparisons = df.mapInArrow(compare_batches, schema)
    return comparisons.withColumn(
        "length_partition", method.length_partition(col("n_spots"))
    )


def cluster_similar_documents(
    docs: DataFrame, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return ``doc_id, n_spots, component_id`` (the cluster's minimum id) for each input row.

    No pair of similar fingerprints is missed. Empty fingerprints match nothing here.
    """
    clusters = group_similar(docs, method, _build_prefix_index)
    return clusters.select("doc_id", col("size").alias("n_spots"), "component_id")


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    overlap = intersection_size(one, other)
    union_size = len(one) + len(other) - overlap
    return overlap / union_size if union_size else 1.0


def _build_prefix_index(sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Build a prefix-filtered inverted index of each set's rarest spots, partitioned by set size.

    A set's prefix is what remains after dropping just under ``min_percent`` of its spots, most
    frequent first. Similar sets share a prefix spot and fall in the same or adjacent partitions.
    """
    spots = regexp_extract_all(F.hex("signature"), lit(".{8}"), 0)
    postings = with_group_totals(
        sets.select("node", "size", explode(spots).alias("spot")),
        ["spot"],
        size="n_sets",
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("n_sets", "spot"))
    prefix_postings = postings.withColumn("n_from_here", col("size") - rank + 1).filter(
        100 * col("n_from_here") >= method.min_percent * col("size")
    )
    partition = method.length_partition(col("size"))
    bucket_keys = array(xxhash64("spot", partition), xxhash64("spot", partition + 1))
    return prefix_postings.select(explode(bucket_keys).alias("bucket"), "node")
