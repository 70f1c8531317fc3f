"""Earliest arrival times in a temporal graph, where each edge can be traversed only at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import union_all
from watchweir.workspace import IterationState, materialize


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, reached_at, started_at)`` for each node reachable from ``sources`` in non-decreasing time order.

    ``edges`` has ``(src, dst, at)`` and ``sources`` has ``(node, at)``, with integer times;
    ``started_at`` is null for nodes that are not sources.

    The edges are materialized once, and each iteration expands only the nodes whose arrival time
    just improved. That alone is exact but costs one iteration per hop, so each node also has a
    ``shortcut`` for pointer jumping: a path from an ``anchor`` node, with departure and arrival times.
    It starts as the node's earliest incoming edge and is joined to its anchor's shortcut in every
    iteration, which doubles its length. Shortcuts are reset when they stop improving arrival times.
    """
    edges = edges.filter(col("src") != col("dst")).select("src", "dst", "at")
    lower_bounds = (
        sources.select("node", "at")
        .union(edges.select("dst", "at"))
        .groupBy("node")
        .agg(F.min("at"))
    )
    # Prune edges that depart before the earliest possible arrival at their source; no path can use them.
    feasible = lookup_join(
        edges, lower_bounds.toDF("src", "entered_at"), ["src"]
    ).filter(col("entered_at") <= col("at"))
    edges = materialize(feasible.drop("entered_at").distinct())

    shortcut = struct(
        col("at").alias("arrives"),
        col("at").alias("leaves"),
        col("src").alias("anchor"),
    )
    initial = union_all(
        [
            sources.select("node", "at"),
            edges.select("dst", shortcut).toDF("node", "edge"),
        ]
    )
    state = IterationState()
    nodes = state.save(
        initial.groupBy("node").agg(
            *[F.min("at").alias(name) for name in ("reached_at", "started_at")],
            *[F.min("edge").alias(name) for name in ("edge", "shortcut")],
            F.min("at").isNotNull().alias("improved"),
        )
    )
    progress = (col("improved"), col("improved") & col("by_shortcut"))
    while True:
        nodes, (num_improved, num_by_shortcut) = state.save_and_count(
            _propagate_arrival_times(nodes, edges), *progress
        )
        if not num_improved:
            return nodes.filter(col("reached_at").isNotNull()).select(
                "node", "reached_at", "started_at"
            )
        if not num_by_shortcut:
            nodes = nodes.withColumn("shortcut", col("edge"))


def _propagate_arrival_times(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = nodes.filter("improved").select(col("node").alias("src"), "reached_at")
    hops = lookup_join(edges, frontier, ["src"]).filter(col("reached_at") <= col("at"))

    improvable = nodes.filter(
        coalesce(
            col("shortcut.arrives") < col("reached_at"), col("shortcut").isNotNull()
        )
    )
    anchors = nodes.select("node", "reached_at", "shortcut").toDF(
        "anchor", "anchor_reached_at", "before"
    )
    is_traversable = col("anchor_reached_at") <= col("leaves")
    doubled = when(
        col("before.arrives") <= col("leaves"),
        struct("arrives", "before.leaves", "before.anchor"),
    )
    jumps = lookup_join(
        improvable.select("node", "shortcut.*"), anchors, ["anchor"]
    ).select(
        "node",
        when(is_traversable, col("arrives")).alias("jumped_at"),
        doubled.alias("shortcut"),
    )

    current = nodes.select("node", "reached_at", "started_at", "edge")
    earliest = least(F.min("reached_at"), F.min("at"), F.min("jumped_at"))
    return (
        union_all([current, hops.select(col("dst").alias("node"), "at"), jumps])
        .groupBy("node")
        .agg(
            earliest.alias("reached_at"),
            *[F.min(name).alias(name) for name in ("started_at", "edge", "shortcut")],
            (~earliest.eqNullSafe(F.min("reached_at"))).alias("improved"),
            (earliest == F.min("jumped_at")).alias("by_shortcut"),
        )
    )
