"""Cluster documents by set similarity, avoiding all-pairs comparison within buckets.

1. Identical sets collapse into one node, so exact duplicates need no comparisons.
2. Each bucket member is compared with the bucket's first node, and the resulting edges define
   connected components.
3. A bucket that still spans several components is unresolved (``is_open``). Its members are pruned
   if they have too many elements found in no other unresolved set, as templated pages do.
4. The remaining outliers (``is_stray``), the nodes outside their bucket's largest component, are
   compared with the rest of the bucket in tiles of bounded size. A tile first generates only a
   spanning forest. Its other candidate pairs are checked only if some pair fails verification,
   and only between components that are still disconnected.

The result is exactly the connected components of all similar pairs that share a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.llm.batches import iter_groups, split_batches, append_columns
from filmstrata.llm.corpus import build_keyed_texts, filter_by_keys, materialize_lookup
from filmstrata.llm.screening import (
    SetSimilarityMethod,
    parity,
    screen_pairs,
    screen_tile,
)
from filmstrata.llm.stars import star_components
from filmstrata.llm.words import intersection_size
from filmstrata.operators.columns import add_column_suffix
from filmstrata.operators.skew import join_group_table, with_group_totals
from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import (
    keeps_only_its_result,
    materialize,
    materialize_with_count,
)

# Buckets are hash-partitioned into blocks of about this many members. A tile is a pair of blocks.
BLOCK_ROWS = 500

# Maps ``node, size, signature`` rows to ``bucket, node`` so that similar sets share a bucket.
Bucketing = Callable[[DataFrame, SetSimilarityMethod], DataFrame]


@keeps_only_its_result
def group_similar(
    docs: DataFrame, method: SetSimilarityMethod, buckets: Bucketing
) -> DataFrame:
    """Return ``doc_id, size, component_id, row_key, keeper_key`` for each input row.

    ``size`` is the size of the row's set. ``keeper_key`` identifies the component's canonical row:
    the one with the smallest ``doc_id`` (nulls last), which also becomes the ``component_id``.
    A row with an empty set is its own canonical row.
    """
    texts = build_keyed_texts(docs).select("row_key", "doc_id", "text")
    rows = materialize(_summarize_sets(texts, method))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    sets = materialize(
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            count("*").alias("n_rows"),
            F.min(sort_key).alias("claim"),
            *[first(name).alias(name) for name in ("size", "parity", "signature")],
        )
        .withColumn("node", monotonically_increasing_id())
    )

    labels = _find_components(sets, texts, method, buckets)
    labelled = _add_component_labels(
        sets.select("node", "digest", "n_rows", "claim"), labels
    )
    canonical_df = with_group_totals(
        labelled, ["component"], {"keeper": F.min("claim")}
    )
    canonical_df = materialize(canonical_df.select("digest", "n_rows", "keeper"))
    nonempty_sets = join_group_table(
        rows.filter(col("size") > 0), canonical_df, ["digest"], "n_rows"
    )
    empty_sets = rows.filter(col("size") == 0).withColumn("keeper", sort_key)
    return nonempty_sets.unionByName(empty_sets, allowMissingColumns=True).select(
        "doc_id",
        "size",
        col("keeper.doc_id").alias("component_id"),
        "row_key",
        col("keeper.row_key").alias("keeper_key"),
    )


def _summarize_sets(texts: DataFrame, method: SetSimilarityMethod) -> DataFrame:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = method.sets(batch["text"])
            yield append_columns(
                batch.drop_columns("text"),
                size=pa.array([len(elements) for elements in sets], pa.int64()),
                digest=pa.array(
                    [xxhash.xxh3_128_digest(elements) for elements in sets]
                ),
                parity=pa.array([parity(elements) for elements in sets]),
                signature=pa.array(
                    [
                        method.signature(elements) if len(elements) else b""
                        for elements in sets
                    ]
                ),
            )

    return texts.mapInArrow(
        summarize_batches,
        "row_key string, doc_id long, size long, digest binary, parity binary, signature binary",
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, method: SetSimilarityMethod, buckets: Bucketing
) -> DataFrame:
    """Return ``node, component`` for each node connected to a node with a smaller id."""
    summaries = sets.select("node", "size", "parity", "signature")
    members = materialize(_find_shared_buckets(buckets(summaries, method)))
    node_keys = sets.select("node", "claim.row_key").join(members, "node", "left_semi")
    candidate_texts = materialize(
        texts.join(materialize_lookup(node_keys), "row_key").select("node", "text")
    )

    star_pairs = members.filter(col("node") != col("first")).select(
        col("first").alias("a"), col("node").alias("b"), _block_id().alias("lane")
    )
    edges, _ = _verify_pairs(
        _screened(star_pairs, summaries, method), candidate_texts, method
    )
    labels = star_components(edges)

    remaining_members, n_remaining = materialize_with_count(
        _prune_bucket_members(members, summaries, labels, candidate_texts, method)
    )
    for spanning in (True, False) if n_remaining else ():
        candidate_pairs = _find_cross_component_pairs(
            remaining_members, labels, summaries, method, spanning
        )
        edges, n_rejected = _verify_pairs(candidate_pairs, candidate_texts, method)
        if not edges.isEmpty():
            labels = star_components(edges.union(labels))
        if not n_rejected:
            break
    return labels


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket, node, first, n_members`` for shared buckets, deduplicated by membership."""
    aggregations = {"first": F.min("node"), "roster": bit_xor(xxhash64("node"))}
    shared_buckets = with_group_totals(
        members, ["bucket"], aggregations, size="n_members", min_size=2
    )
    return shared_buckets.select(
        col("roster").alias("bucket"), "node", "first", "n_members"
    ).distinct()


def _add_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", nvl("component", "node")
    )


def _block_id(among: str = "n_members") -> Column:
    return pmod(xxhash64("node"), ceil(col(among) / BLOCK_ROWS))


def _deduplicate_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        pairs.groupBy("a", "b").agg(F.max("lane").alias("lane"))
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join both nodes' columns to materialized pairs, salting by ``lane`` to spread hot keys."""
    joined_df = pairs
    for side in ("b", "a"):
        salted_keys = materialize_lookup(pairs.select(side, "lane").distinct())
        side_nodes = add_column_suffix(nodes, side).withColumnRenamed(
            f"node_{side}", side
        )
        joined_df = joined_df.join(side_nodes.join(salted_keys, side), [side, "lane"])
    return joined_df


def _screened(
    pairs: DataFrame, summaries: DataFrame, method: SetSimilarityMethod
) -> DataFrame:
    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "signature_a"):
            yield batch.select(["a", "b", "lane"]).filter(screen_pairs(method, batch))

    distinct_pairs, _ = _deduplicate_pairs(pairs)
    return _join_pair_nodes(distinct_pairs, summaries).mapInArrow(
        prefilter_batches, "a long, b long, lane long"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, method: SetSimilarityMethod
) -> tuple[DataFrame, int]:
    """Return the pairs ``a, b`` whose full sets meet the Jaccard threshold, and the number rejected."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text_a"):
            set_pairs = list(
                zip(method.sets(batch["text_a"]), method.sets(batch["text_b"]))
            )
            intersection = np.array(
                [intersection_size(set_a, set_b) for set_a, set_b in set_pairs]
            )
            union = (
                np.array([len(set_a) + len(set_b) for set_a, set_b in set_pairs])
                - intersection
            )
            yield batch.select(["a", "b"]).filter(
                100 * intersection >= method.min_percent * union
            )

    distinct_pairs, n_pairs = _deduplicate_pairs(pairs)
    if method.is_exact or not n_pairs:
        return distinct_pairs.select("a", "b"), 0
    edges, n_edges = materialize_with_count(
        _join_pair_nodes(distinct_pairs, texts).mapInArrow(
            verify_batches, "a long, b long"
        )
    )
    return edges, n_pairs - n_edges


def _prune_bucket_members(
    members: DataFrame,
    summaries: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    method: SetSimilarityMethod,
) -> DataFrame:
    """Return ``bucket, node`` for unresolved buckets, dropping sets that cannot meet the threshold."""
    large_buckets = members.filter(col("n_members") > 2).select("bucket", "node")
    large_buckets = materialize(
        _add_component_labels(
            large_buckets.join(summaries.select("node", "size"), "node"), labels
        )
    )
    aggregations = {
        "is_open": F.min("component") < F.max("component"),
        "smallest": F.min("size"),
    }
    unresolved = materialize(
        with_group_totals(large_buckets, ["bucket"], aggregations).filter("is_open")
    )

    def explode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = method.sets(batch["text"])
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(elements) for elements in sets]
            )
            yield pa.record_batch(
                {"node": nodes, "member": np.concatenate(sets).astype(np.int64)}
            )

    exclusive_counts = (
        filter_by_keys(texts, unresolved.select("node"))
        .mapInArrow(explode_sets, "node long, member long")
        .groupBy("member")
        .agg(F.min("node").alias("node"), count("*").alias("n_sets"))
        .filter(col("n_sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    max_intersection = col("size") - zeroifnull("n_private")
    min_union = zeroifnull("n_private") + greatest("smallest", max_intersection)
    return (
        unresolved.join(exclusive_counts, "node", "left")
        .filter(100 * max_intersection >= method.min_percent * min_union)
        .select("bucket", "node")
    )


def _find_cross_component_pairs(
    members: DataFrame,
    labels: DataFrame,
    summaries: DataFrame,
    method: SetSimilarityMethod,
    spanning: bool,
) -> DataFrame:
    """Generate candidate pairs across components.

    Outliers are assigned to the first blocks, and only tiles that include one of those are built.
    """
    labelled = materialize(_add_component_labels(members, labels))
    bucket_stats = materialize(
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_strays"),
            max_by("component", "count").alias("main"),
        )
        .filter(col("n_strays") > 0)
    )
    is_outlier = col("component") != col("main")
    block = col("block")
    n_blocks, n_outlier_blocks = (
        ceil(col(n) / BLOCK_ROWS) for n in ("n_members", "n_strays")
    )
    n_paired_blocks = when(block < n_outlier_blocks, n_blocks).otherwise(
        n_outlier_blocks
    )
    tile_keys = ["bucket", "low_block", "high_block"]
    tiled_df = (
        join_group_table(labelled, bucket_stats, ["bucket"], "n_members")
        .join(summaries, "node")
        .withColumn(
            "block", when(is_outlier, _block_id("n_strays")).otherwise(_block_id())
        )
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low_block": least(block, "met"), "high_block": greatest(block, "met")}
        )
        .select(
            *tile_keys,
            *summaries.columns,
            "block",
            "component",
            is_outlier.alias("is_stray"),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, "node")
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low_block, high_block), tile_batches in iter_groups(batches, tile_keys):
            rows = pa.Table.from_batches(tile_batches)
            if pairs := list(
                screen_tile(method, rows, low_block != high_block, spanning)
            ):
                candidates, outliers = zip(*pairs)
                yield pa.record_batch(
                    {"a": candidates, "b": outliers, "lane": [low_block] * len(pairs)}
                )

    return tiled_df.mapInArrow(generate_pairs, "a long, b long, lane long")
