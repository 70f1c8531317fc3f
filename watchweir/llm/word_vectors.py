"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren et al., 2008).

Every token has a sparse random *index vector* determined by its hash. Its *context vector* is the
sum of its neighbours' index vectors over the whole corpus, rotated to distinguish left from right
context. Integer sums need no training loop and are independent of partitioning. Tokens are hashed to
a fixed number of rows, so the embedding table has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchweir.llm.hashing import iter_text_bytes, hash_tokens
from watchweir.llm.packing import pack_integers, unpack_integers

ROWS, DIMENSIONS = 65_536, 64
# Pooled features are the mean vector plus the similarity between tokens at each of these distances.
_POOLED_DISTANCES = (1, 2)
POOLED_WIDTH = DIMENSIONS + len(_POOLED_DISTANCES)

_SIGNS = np.array([1, -1, 1, -1])
_SLICES = 256
_SLICE_SCHEMA = "slice long, sums binary"


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per embedding row from all of ``text``, weighting context and index vectors equally.

    Each task computes partial sums for its texts and emits the table in slices, which Spark sums incrementally.
    """
    partial_sums = (
        docs.select("text").toDF("text").mapInArrow(_sum_contexts, _SLICE_SCHEMA)
    )
    context_vectors = np.zeros((_SLICES, ROWS * DIMENSIONS // _SLICES), np.float32)
    for slice_id, sums in (
        partial_sums.groupBy("slice").applyInArrow(_sum_slices, _SLICE_SCHEMA).collect()
    ):
        context_vectors[slice_id] = unpack_integers(sums)
    context_vectors = context_vectors.reshape(ROWS, DIMENSIONS)
    # Remove the common component: all tokens co-occur with the same few frequent ones, so it carries no signal.
    common_direction = _l2_normalize(context_vectors.sum(axis=0))
    context_vectors -= np.outer(context_vectors @ common_direction, common_direction)
    index_vectors = np.zeros_like(context_vectors)
    np.put_along_axis(index_vectors, _index_dimensions(), _SIGNS[None, :], axis=1)
    return _l2_normalize(_l2_normalize(context_vectors) + _l2_normalize(index_vectors))


def pool_word_vectors(vectors: np.ndarray, text: bytes) -> np.ndarray:
    """Pool all token vectors of a text into ``POOLED_WIDTH`` features; return zeros if it has no tokens."""
    row_indices = _token_row_indices(text)
    totals = np.zeros(POOLED_WIDTH)
    chunk_size = 16_384
    for start in range(0, len(row_indices), chunk_size):
        chunk = vectors.take(
            row_indices[start : start + chunk_size + max(_POOLED_DISTANCES)], axis=0
        )
        totals[:DIMENSIONS] += chunk[:chunk_size].sum(axis=0)
        totals[DIMENSIONS:] += [
            np.vdot(chunk[:-lag][:chunk_size], chunk[lag:][:chunk_size])
            for lag in _POOLED_DISTANCES
        ]
    return totals / max(len(row_indices), 1)


def _token_row_indices(text: bytes) -> np.ndarray:
    """Hash tokens to embedding rows, preserving case and punctuation because both are strong quality signals."""
    return (hash_tokens(text, with_marks=True) % ROWS).astype(np.int64)


def _index_dimensions() -> np.ndarray:
    """Return the non-zero dimensions of each row's index vector, one for each value in ``_SIGNS``."""
    all_dims = np.tile(np.arange(DIMENSIONS, dtype=np.uint8), (ROWS, 1))
    return np.random.default_rng(0).permuted(all_dims, axis=1)[:, : len(_SIGNS)].copy()


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        if sums is None:
            sums, left_dims = np.zeros(ROWS * DIMENSIONS, np.int64), _index_dimensions()
            right_dims = (left_dims + 1) % DIMENSIONS
        for row_indices in map(_token_row_indices, iter_text_bytes(batch["text"])):
            row_offsets = row_indices[:, None] * DIMENSIONS
            left_context = left_dims.take(row_indices[:-1], axis=0)
            right_context = right_dims.take(row_indices[1:], axis=0)
            flat_indices = np.concatenate(
                [row_offsets[1:] + left_context, row_offsets[:-1] + right_context]
            )
            np.add.at(sums, flat_indices.ravel(), np.tile(_SIGNS, len(flat_indices)))
    if sums is not None:
        yield pa.record_batch(
            {
                "slice": np.arange(_SLICES),
                "sums": [pack_integers(part) for part in np.split(sums, _SLICES)],
            }
        )


def _sum_slices(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        unpack_integers(sums)
        for batch in batches
        for sums in iter_text_bytes(batch["sums"])
    )
    yield pa.record_batch({"slice": [key[0].as_py()], "sums": [pack_integers(total)]})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
