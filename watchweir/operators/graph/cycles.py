"""Strongly connected components by trimming and forward-backward decomposition."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    stack,
    substr,
    when,
    xxhash64,
)

from watchweir.functions.draws import to_padded_hex
from watchweir.operators.graph.components import labels_to_components
from watchweir.operators.joins import shuffle_lookup_join
from watchweir.operators.rows import union_all
from watchweir.workspace import IterationState, materialize

_RANK_DIGITS = 8
_FORWARD, _BACKWARD = "f", "b"
# Trimming repeats while each pass removes at least this fraction of the edges.
_TRIM_THRESHOLD = 0.2


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for strongly connected components of two or more nodes.

    Node ids must be strings. Each node is labelled with its minimum ancestor and minimum descendant
    under a random ordering. If the two are equal, they identify its component. Otherwise the pair
    identifies a subgraph that no component crosses, and the process repeats within each subgraph.
    """
    edges = edges.select("src", "dst")
    labels = [edges.limit(0).toDF("node", "label")]
    for level in count():
        edges = _trim_sources_and_sinks(edges)
        if edges.isEmpty():
            break
        subgraphs = materialize(_label_forward_backward(edges, level))
        is_component = col("ancestor") == col("descendant")
        labels.append(
            subgraphs.filter(is_component).select(
                "node", col("ancestor").alias("label")
            )
        )
        unassigned = subgraphs.filter(~is_component)
        labelled_edges = shuffle_lookup_join(
            edges, unassigned.withColumnRenamed("node", "src"), ["src"]
        )
        targets = unassigned.withColumnRenamed("node", "dst")
        join_keys = ["dst", "ancestor", "descendant"]
        edges = shuffle_lookup_join(
            labelled_edges, targets, join_keys, "left_semi"
        ).select("src", "dst")
    return materialize(labels_to_components(union_all(labels)).filter(col("size") > 1))


def find_min_ancestors(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)``, where the label is the smallest node that can reach it, including itself.

    Only labels that just changed are propagated along the edges, which alone is exact but costs one
    iteration per hop. Pointer jumping speeds this up: a node also reads the labels of two known
    ancestors, its own label and a ``pointer`` that starts at a parent and doubles its distance in
    every iteration. Pointers are reset when they stop improving labels.
    """
    state = IterationState()
    endpoints = edges.select(
        stack(lit(2), "src", lit(None), "dst", "src").alias("node", "parent")
    )
    nodes = state.save(
        endpoints.groupBy("node").agg(
            least("node", F.min("parent")).alias("label"),
            *[F.min("parent").alias(name) for name in ("parent", "pointer")],
            lit(True).alias("changed"),
        )
    )
    progress = (col("changed"), col("changed") & col("by_pointer"))
    while True:
        nodes, (num_changed, num_by_pointer) = state.save_and_count(
            _propagate_labels(nodes, edges), *progress
        )
        if not num_changed:
            return nodes.select("node", "label")
        if not num_by_pointer:
            nodes = nodes.withColumn("pointer", col("parent"))


def _propagate_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    hops = shuffle_lookup_join(
        edges,
        nodes.filter("changed").select("node", "label").toDF("src", "offer"),
        ["src"],
    )
    lookups = nodes.select(
        "node", posexplode(array("label", "pointer")).alias("is_pointer", "ancestor")
    ).dropna()
    ancestors = nodes.select("node", "label", "pointer").toDF(
        "ancestor", "offer", "further"
    )
    jumps = shuffle_lookup_join(lookups, ancestors, ["ancestor"])

    def min_via_pointer(name: str) -> Column:
        return F.min(when(col("is_pointer") == 1, col(name)))

    min_label = least(F.min("label"), F.min("offer"))
    candidates = union_all(
        [
            nodes.select("node", "label", "parent"),
            hops.withColumnRenamed("dst", "node"),
            jumps,
        ]
    )
    return candidates.groupBy("node").agg(
        min_label.alias("label"),
        F.min("parent").alias("parent"),
        min_via_pointer("further").alias("pointer"),
        (min_label < F.min("label")).alias("changed"),
        (min_label == min_via_pointer("offer")).alias("by_pointer"),
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, which cannot lie on a cycle."""
    state, previous_count = IterationState(), None
    edges = edges.filter(col("src") != col("dst"))
    while True:
        endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
        internal = (
            endpoints.groupBy("node")
            .agg((F.min("end") < F.max("end")).alias("both"))
            .filter("both")
            .select("node")
        )
        edges = shuffle_lookup_join(edges, internal.toDF("src"), ["src"], "left_semi")
        edges = shuffle_lookup_join(edges, internal.toDF("dst"), ["dst"], "left_semi")
        edges, [edge_count] = state.save_and_count(edges, lit(True))
        if not edge_count or (
            previous_count and edge_count > (1 - _TRIM_THRESHOLD) * previous_count
        ):
            return edges
        previous_count = edge_count


def _label_forward_backward(edges: DataFrame, level: int) -> DataFrame:
    """Return ``(node, ancestor, descendant)`` from one search over the disjoint union of the graph and its reverse."""

    def encode(direction: str, endpoint: str) -> Column:
        rank = to_padded_hex(
            shiftrightunsigned(xxhash64(lit(level), endpoint), 64 - 4 * _RANK_DIGITS),
            _RANK_DIGITS,
        )
        return concat(lit(direction), rank, endpoint)

    def decode(name: str) -> Column:
        return substr(name, lit(_RANK_DIGITS + 2))

    def min_label(direction: str) -> Column:
        return F.min(when(col("node").startswith(direction), decode("label")))

    endpoints = [
        encode(_FORWARD, "src"),
        encode(_FORWARD, "dst"),
        encode(_BACKWARD, "dst"),
        encode(_BACKWARD, "src"),
    ]
    labels = find_min_ancestors(
        edges.select(stack(lit(2), *endpoints).alias("src", "dst"))
    )
    return labels.groupBy(decode("node").alias("node")).agg(
        min_label(_FORWARD).alias("ancestor"), min_label(_BACKWARD).alias("descendant")
    )
