"""Local connected components within bounded blocks of edges, which avoids a shuffle per hop."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_BLOCK = 500_000


def map_blocks(
    edges: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    block_edges: int,
) -> DataFrame:
    """Apply ``func`` to each partition in consecutive blocks of at most ``block_edges`` rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, remaining = [], block_edges
        for batch in batches:
            while len(batch) >= remaining:
                yield from func(
                    pa.Table.from_batches([*block, batch[:remaining]])
                ).to_batches()
                block = []
                batch = batch[remaining:]
                remaining = block_edges
            block.append(batch)
            remaining -= len(batch)
        if remaining < block_edges:
            yield from func(pa.Table.from_batches(block)).to_batches()

    return edges.mapInArrow(map_partition, schema)


def label_components(block: pa.Table) -> pa.Table:
    """Return ``(node, label)``, where the label is the lowest-ranked node of its component within the block."""
    node_ids, src, dst = _index_nodes(block)
    rank = np.empty(len(node_ids), np.int64)
    rank[src], rank[dst] = block["src_rank"].to_numpy(), block["dst_rank"].to_numpy()
    sort_order = np.argsort(rank)
    pos = np.argsort(sort_order)
    node_ids = node_ids.take(sort_order)
    return pa.table(
        {
            "node": node_ids,
            "label": node_ids.take(
                find_component_roots(len(node_ids), pos[src], pos[dst])
            ),
        }
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return, for each node index below ``num_nodes``, the smallest index in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _index_nodes(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the block's nodes, returning the distinct ids and the source and destination indices."""
    endpoints = pc.dictionary_encode(
        pa.concat_arrays(block["src"].chunks + block["dst"].chunks)
    )
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, src, dst
