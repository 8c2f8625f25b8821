"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour that ranks first in a new pseudo-random order,
then rewrites the edges in terms of the merged nodes. This removes a constant fraction of the nodes,
so the number of iterations is logarithmic in the size of a component, regardless of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from filmstrata.operators.skew import hot_keys, salted_join
from filmstrata.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the graph defined by undirected ``(a, b)`` edges.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    Joins on high-degree nodes are salted to avoid skew.
    Node ids may have any type, but numeric ids avoid a sort-based aggregation.
    """
    edges, n_edges = materialize_with_count(edges.filter(col("a") != col("b")))
    mappings = []
    while n_edges:
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        hot_nodes = hot_keys(
            edges.select(explode(array("a", "b")).alias("node")), "node"
        )
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1], hot_nodes), "b", mappings[-1], hot_nodes
        )
        canonical_edges = contracted.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, n_edges = materialize_with_count(canonical_edges.distinct())

    if not mappings:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    labels = mappings.pop()
    while mappings:
        labels = _compose_labels(mappings.pop(), labels)
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a nearby representative for the next iteration, as ``node, component``."""
    min_hash_node = when(
        xxhash64(lit(seed), "a") <= xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    representative = min_by("offer", xxhash64(lit(seed), "offer"))
    labels = materialize(
        candidates.groupBy("node").agg(representative.alias("component"))
    )
    # Pointer jumping merges more nodes and is cheaper than another pass over the edges.
    return materialize(
        _compose_labels(materialize(_compose_labels(labels, labels)), labels)
    )


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each component in the materialized ``labels`` to its label in ``next_labels``."""
    return _relabel(labels, "component", next_labels, hot_keys(labels, "component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_nodes: list
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = salted_join(df, lookup, column, hot_nodes, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)
