"""Connected components: in memory for small graphs, and distributed on Spark for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the lowest index reachable from it."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        min_labels = np.minimum(min_labels, labels)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the smallest node id in its ``component``, omitting those root nodes.

    ``pairs_df`` is an edge list with two columns of node ids. Each iteration reattaches a node's edges to its smallest
    neighbor (hooking), then moves each edge's lower endpoint down one step (pointer jumping), roughly halving
    every path. The edge count never grows, and no task collects a node's neighbors.
    """
    endpoint_cols = pairs_df.columns
    node = col("node")
    parent = col("parent")
    min_neighbor = col("lowest")
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges_df = materialize(edges_df.filter(node != parent))
    while True:
        min_neighbors_df = materialize(
            edges_df.groupBy("node").agg(F.min(parent).alias("lowest"))
        )
        hooked_df = join_dimension(
            edges_df, min_neighbors_df, ["node"], ["parent"], "inner"
        ).select(
            when(parent == min_neighbor, node).otherwise(parent).alias("node"),
            min_neighbor.alias("parent"),
            (parent != min_neighbor).alias("moved"),
        )
        shortcut_df = join_dimension(
            hooked_df,
            min_neighbors_df.withColumnRenamed("node", "parent"),
            ["parent"],
            ["node"],
        )
        edges_df = materialize(
            shortcut_df.groupBy(
                node, coalesce(min_neighbor, parent).alias("parent")
            ).agg(bool_or(col("moved") | min_neighbor.isNotNull()).alias("moved"))
        )
        if not edges_df.agg(bool_or("moved")).first()[0]:
            return edges_df.select(node, parent.alias("component"))
