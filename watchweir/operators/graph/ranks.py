"""Weighted PageRank with a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack

from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import union_all
from watchweir.workspace import IterationState, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after exactly ``iterations`` steps from uniform scores; edges need a ``weight``.

    A dangling node (one without outgoing edges) distributes its score uniformly over all nodes.

    A score is the ``mass`` received along edges plus a ``base_score`` that is the same for every node.
    The base scores of a node's in-neighbours contribute ``base_score`` times a constant, its ``inflow``.
    The state therefore needs only one row per target node, and each step reads only the edges between
    targets, which are rare in attack graphs.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    links = materialize(
        lookup_join(edges, out_weights, ["src"]).select("src", "dst", share)
    )
    endpoints = links.select(
        stack(lit(2), "src", lit(None), "dst", "share").alias("node", "share")
    )
    nodes, [node_count] = IterationState().save_and_count(
        endpoints.groupBy("node").agg(F.sum("share").alias("inflow")), lit(True)
    )
    targets = nodes.filter(col("inflow").isNotNull()).withColumn("mass", lit(0.0))
    target_links = materialize(
        lookup_join(
            links, targets.select(col("node").alias("src")), ["src"], "left_semi"
        )
    )

    state = IterationState()
    uniform_score = 1 / max(node_count, 1)
    base_score = uniform_score
    for _ in range(iterations):
        observation = Observation()
        targets = state.save(
            _step(targets, target_links, base_score).observe(
                observation, F.sum("mass").alias("mass")
            )
        )
        base_score = (1 - (observation.get["mass"] or 0.0)) * uniform_score
    return nodes.join(targets, "node", "left").select(
        "node", (base_score + coalesce("mass", lit(0.0))).alias("score")
    )


def _step(targets: DataFrame, target_links: DataFrame, base_score: float) -> DataFrame:
    propagated = lookup_join(
        target_links, targets.select("node", "mass").toDF("src", "mass"), ["src"]
    ).select(col("dst").alias("node"), (col("mass") * col("share")).alias("mass"))
    contributions = union_all(
        [targets.withColumn("mass", base_score * col("inflow")), propagated]
    )
    return contributions.groupBy("node").agg(
        F.max("inflow").alias("inflow"), F.sum("mass").alias("mass")
    )
