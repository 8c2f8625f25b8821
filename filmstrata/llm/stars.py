"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both steps redirect edges to smaller node ids without increasing the edge count, until each
component is a star centred on its minimum node. Minimum neighbours are found by aggregation, and
the edges of high-degree nodes stay distributed across tasks, so no adjacency list is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from filmstrata.operators.skew import join_group_table, with_group_totals
from filmstrata.workspace import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected ``a, b`` edges, labelled by minimum node id.

    Each component's minimum node is omitted, as are nodes with no edge to another node.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        edges = materialize(edges.filter(col("high") > col("low")).distinct())
        node_stats = materialize(
            edges.select(explode(array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(count("*").alias("degree"), F.min("low").alias("least"))
        )
        if node_stats.filter(
            (col("degree") > 1) & (col("least") < col("node"))
        ).isEmpty():
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges, node_stats)))


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_group_table(
        edges, node_stats.withColumnRenamed("node", "low"), ["low"], "degree"
    )
    return edges_with_min.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_totals(edges, ["high"], {"least": F.min("low")})
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(new_high.alias("high"), col("least").alias("low"))
