"""Single-source shortest paths in an undirected graph with integer node ids.

A search takes one iteration per hop, which is too slow for long chains. Chains of degree-2 nodes
are therefore contracted first by pointer doubling, in a logarithmic number of iterations. The
search then runs over the remaining nodes (junctions) and reads only the edges of its frontier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from filmstrata.operators.skew import HOT_KEY_ROWS, hot_keys, salted_join
from filmstrata.workspace import materialize

# Number of node hash buckets. Tables are sorted by bucket, so a small frontier skips most data.
_N_BUCKETS = 4_096
# Frontier tables are compacted into one after this many iterations.
_PASSES_PER_MERGE = 8


def shortest_distances(
    edges: DataFrame, source: int, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return ``node, distance`` for every node reachable from ``source``.

    ``edges`` must be materialized and contain distinct ``a, b`` pairs.
    """
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, end)", "1L AS length")
    hot_nodes = hot_keys(arcs, "node", hot_key_rows)
    chain_nodes = materialize(
        arcs.filter(col("node") != source)
        .groupBy("node")
        .agg(
            count("*").alias("degree"), array(F.min("end"), F.max("end")).alias("ends")
        )
        .filter(col("degree") == 2)
        .select("node", "ends")
    )
    endpoints = materialize(_find_chain_endpoints(chain_nodes, hot_nodes))

    # Reverse the paths to the endpoints to get arcs from junctions to chain nodes.
    arcs_into_chains = endpoints.select(
        col("end").alias("node"), col("node").alias("end"), "length"
    )
    shortcut_arcs = (
        endpoints.groupBy("node")
        .agg(
            F.min("end").alias("a"),
            F.max("end").alias("b"),
            F.sum("length").alias("length"),
        )
        .selectExpr("stack(2, a, b, b, a) AS (node, end)", "length")
        .distinct()
    )
    direct_arcs = arcs
    for join_key in ("node", "end"):
        chain_node_ids = chain_nodes.select(col("node").alias(join_key))
        direct_arcs = salted_join(
            direct_arcs, chain_node_ids, join_key, hot_nodes, "left_anti"
        )

    junction_arcs, _ = _materialize_bucketed(direct_arcs.unionByName(shortcut_arcs))
    junction_distances = materialize(_bellman_ford(junction_arcs, source, hot_nodes))
    return junction_distances.union(
        _relax_arcs(arcs_into_chains, junction_distances, hot_nodes)
    )


def _find_chain_endpoints(chain_nodes: DataFrame, hot_nodes: list) -> DataFrame:
    """Return ``node, end, length`` for the junction in each direction from every chain node.

    A path that ends at a chain node is extended by that node's forward path, the one that does not
    backtrack. Cycles without a junction have no endpoints and are unreachable, so they are dropped.
    """
    paths = chain_nodes.select("node", explode("ends").alias("first")).selectExpr(
        "node", "first", "node AS last", "first AS end", "1L AS length"
    )
    n_open = None
    while True:
        next_paths = paths.select(
            col("node").alias("end"), struct(*paths.columns).alias("ahead")
        )
        extended_paths = (
            salted_join(paths, next_paths, "end", hot_nodes, "left")
            .filter("NOT ahead.first <=> last")
            .selectExpr(
                "node",
                "first",
                "coalesce(ahead.last, last) AS last",
                "coalesce(ahead.end, end) AS end",
                "length + zeroifnull(ahead.length) AS length",
                "ahead IS NOT NULL AS is_open",
            )
        )
        observation = Observation()
        materialized = materialize(
            extended_paths.observe(observation, count_if("is_open").alias("n_open"))
        )
        if observation.get["n_open"] in (0, n_open):
            return materialized.filter("NOT is_open").select("node", "end", "length")
        paths = materialized.drop("is_open")
        n_open = observation.get["n_open"]


def _bellman_ford(arcs: DataFrame, source: int, hot_nodes: list) -> DataFrame:
    """Run Bellman-Ford, relaxing only arcs from nodes that improved in the previous iteration."""
    initial_frontier = arcs.sparkSession.range(1).selectExpr(
        f"{source}L AS node", "0L AS distance"
    )
    frontier, buckets = _materialize_bucketed(initial_frontier)
    compacted, recent = [], []
    while buckets:
        recent.append(frontier)
        if len(recent) == _PASSES_PER_MERGE:
            compacted = [*compacted, materialize(_min_distance_per_node(recent))]
            recent = []
        outgoing_arcs = arcs.filter(f"bucket IN ({', '.join(map(str, buckets))})")
        candidates = materialize(_relax_arcs(outgoing_arcs, frontier, hot_nodes))
        known = _min_distance_per_node(
            compacted + recent, among=candidates
        ).withColumnRenamed("distance", "known")
        improved = candidates.join(known, "node", "left").filter(
            "known IS NULL OR distance < known"
        )
        frontier, buckets = _materialize_bucketed(improved.drop("known"))
    return _min_distance_per_node(compacted + recent)


def _relax_arcs(arcs: DataFrame, distances: DataFrame, hot_nodes: list) -> DataFrame:
    """Return the minimum candidate distance for each neighbour of the nodes in ``distances``."""
    return (
        salted_join(arcs, distances.select("node", "distance"), "node", hot_nodes)
        .groupBy(col("end").alias("node"))
        .agg(F.min(col("distance") + col("length")).alias("distance"))
    )


def _min_distance_per_node(
    tables: list[DataFrame], among: DataFrame | None = None
) -> DataFrame:
    distances = reduce(
        DataFrame.union, [table.select("node", "distance") for table in tables]
    )
    if among is not None:
        distances = distances.join(among, "node", "left_semi")
    return distances.groupBy("node").agg(F.min("distance").alias("distance"))


def _materialize_bucketed(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` with partitions sorted by node bucket; return it and its bucket ids."""
    observation = Observation()
    bucketed = df.withColumn("bucket", pmod(xxhash64("node"), lit(_N_BUCKETS)))
    sorted_df = bucketed.sortWithinPartitions("bucket")
    materialized = materialize(
        sorted_df.observe(observation, collect_set("bucket").alias("buckets"))
    )
    return materialized, observation.get["buckets"]
