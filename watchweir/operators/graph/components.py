"""Connected components by block-wise randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, xxhash64

from watchweir.operators.graph.blocks import (
    MAX_EDGES_PER_BLOCK,
    label_components,
    map_blocks,
)
from watchweir.operators.joins import lookup_join, shuffle_lookup_join
from watchweir.workspace import materialize


def connected_components(
    edges: DataFrame, block_edges: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component, size)`` for every node, ignoring direction; a component's id is its smallest node.

    At each level, tasks contract the components within each block of edges. Only nodes that appear in
    several blocks produce edges for the next level. Because representatives are chosen at random, each
    level removes a constant fraction of the nodes in expectation, even on long chains.
    """
    levels = []
    for level in count():
        contracted = materialize(_contract(edges, level, block_edges))
        levels.append(
            contracted.filter(col("label") == col("leader")).select("node", "label")
        )
        edges = (
            contracted.filter(col("label") != col("leader"))
            .select("label", "leader")
            .toDF("src", "dst")
        )
        if edges.isEmpty():
            break
    labels = levels.pop()
    for level_labels in reversed(levels):
        resolved = lookup_join(
            level_labels, labels.toDF("label", "root"), ["label"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("root", "label").alias("label"))
        )
    return labels_to_components(labels)


def labels_to_components(labels: DataFrame) -> DataFrame:
    """Convert ``(node, label)`` to ``(node, component, size)``, using each label's smallest node as component id."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return shuffle_lookup_join(labels, components, ["label"]).select(
        "node", "component", "size"
    )


def _contract(edges: DataFrame, level: int, block_edges: int) -> DataFrame:
    """Return ``(node, label, leader)`` for each block-local label of a node; ``leader`` is its smallest label."""
    undirected = edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    ).distinct()
    # Range partitioning co-locates a typical node's edges and splits a high-degree node's across many blocks.
    ordered = undirected.repartitionByRange("src", "dst").sortWithinPartitions(
        "src", "dst"
    )
    ranked = ordered.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(level), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    node_type = edges.schema["src"].dataType.simpleString()
    labels = map_blocks(
        ranked, label_components, f"node {node_type}, label {node_type}", block_edges
    )
    # A node has at most one label per block, so this shuffle is balanced and serves both the distinct and the window.
    labels = labels.repartition("node").distinct()
    return labels.withColumn("leader", F.min("label").over(Window.partitionBy("node")))
