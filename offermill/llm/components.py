"""Distributed connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    when,
)

from offermill.frames import record
from offermill.llm.tables import stored, stored_with_total


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges_df`` holds undirected edges (``node``, ``peer``). The result has the same two columns
    and omits the smallest node of each component. Each iteration reattaches a node's other edges
    to its parent (its smallest peer) and links the node to its grandparent. This halves path
    lengths per iteration without ever collecting a node's adjacency list.
    """
    node = col("node")
    peer = col("peer")
    parent = col("parent")
    directed_df = edges_df.where(node != peer).select(
        greatest(node, peer).alias("node"), least(node, peer).alias("peer")
    )
    current_edges_df = stored(directed_df, "links")
    endpoints = array(
        record(node=node, peer=peer), record(node=peer, peer=lit(None).cast("long"))
    )
    while True:
        # A node has converged if its only edge leads to a smaller node, or all lead to larger ones.
        grouped_by_node = current_edges_df.select(inline(endpoints)).groupBy("node")
        aggregations = F.min("peer").alias("parent"), (count("*") > 1).alias(
            "unsettled"
        )
        parents_df, num_unconverged = stored_with_total(
            grouped_by_node.agg(*aggregations).where(parent.isNotNull()),
            "parents",
            col("unsettled"),
        )
        parents_df = parents_df.drop("unsettled")
        if not num_unconverged:
            return parents_df.toDF("node", "peer")
        rewired_df = (
            current_edges_df.join(parents_df, "node")
            .join(parents_df.toDF("peer", "grandparent"), "peer", "left")
            .select(
                when(peer == parent, node).otherwise(peer).alias("node"),
                coalesce(when(peer == parent, col("grandparent")), parent).alias(
                    "peer"
                ),
            )
        )
        current_edges_df = stored(rewired_df.distinct(), "links")
