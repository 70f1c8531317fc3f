"""Exact top-k inner product search, based on FEXIPRO (Li et al., 2017).

Two Cauchy-Schwarz bounds avoid most of the multiplications:

- Vectors are scanned in descending norm order, and a query terminates early once the product of the
  norms falls below its k-th best score.
- In the corpus's SVD basis, the leading coordinates account for most of a score. Their partial inner
  product plus the product of the residual norms is an upper bound that prunes nearly all other vectors.

Remaining candidates are scored on the original components, so rounding errors from the rotation never
affect results. Spark splits queries and vectors into bounded blocks and merges the top k of each block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from watchweir.llm.hashing import find_run_starts
from watchweir.operators.ranking import top_k_per_group
from watchweir.workspace import materialize

BLOCK_COMPONENTS = 2_000_000

_SEED_COMPONENTS = 65_536
_STEP_VECTORS = 256
_STEP_QUERIES = 1_024
# Upper bounds are padded by this fraction of the product of the norms, which far exceeds any rounding error.
_SLACK = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    energy: float = 0.85,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` vectors, excluding its own id.

    Both inputs have an integer ``vec_id`` and a numeric array ``embedding``. Ranks start at 1 and
    ties go to the smaller id. If both inputs have integer embeddings, scores are exact longs, and norms
    large enough to risk overflow raise an error; otherwise scores are doubles. ``energy`` is the fraction
    of the squared singular values covered by the partial inner products, and ``block_components`` is the
    approximate number of vector components per block. Neither affects the result.

    Rows with a null id, a null vector or a null or non-finite component are dropped, and rows are
    deduplicated. Shorter vectors, including empty ones, are zero-padded. A query with fewer than
    ``k`` candidates returns all of them. Other columns are ignored, and either input may be empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, vectors = materialize(
        _select_valid_vectors(queries, numeric_type)
    ), materialize(_select_valid_vectors(vectors, numeric_type))
    (num_queries, query_dim), (num_vectors, vector_dim) = (
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (queries, vectors)
    )
    dim = max(query_dim or 1, vector_dim or 1)
    sc = vectors.sparkSession.sparkContext
    basis = sc.broadcast(_compute_svd_basis(vectors, dim, energy))

    # Use the largest-norm vectors to seed a lower bound on each query's k-th score, so every block can prune below it.
    seed_vectors = vectors.orderBy(desc("length"), "vec_id").limit(
        max(_SEED_COMPONENTS // dim, k + 1)
    )
    seeds = sc.broadcast(seed_vectors.toArrow())

    def add_score_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = np.full(len(batch), -np.inf)
            _search_top_k(
                _VectorBlock.of(pa.table(batch), *basis.value),
                _VectorBlock.of(seeds.value, *basis.value),
                floors,
                k,
            )
            yield batch.append_column("floor", pa.array(floors))

    def search_blocks(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        floors = query_block["floor"].to_numpy().copy()
        return _search_top_k(
            _VectorBlock.of(query_block, *basis.value),
            _VectorBlock.of(vector_block, *basis.value),
            floors,
            k,
        )

    queries_with_floors = queries.mapInArrow(
        add_score_floors,
        f"vec_id long, embedding array<{numeric_type}>, length double, floor double",
    )
    num_query_blocks = max(math.ceil(num_queries * dim / block_components), 1)
    min_blocks_for_parallelism = math.ceil(sc.defaultParallelism / num_query_blocks)
    num_vector_blocks = max(
        math.ceil(num_vectors * dim / block_components), min_blocks_for_parallelism
    )
    block_counts = {"query_block": num_query_blocks, "vector_block": num_vector_blocks}
    block_top_k = (
        _replicate_across_blocks(
            queries_with_floors, "query_block", "vector_block", block_counts
        )
        .groupBy(*block_counts)
        .cogroup(
            _replicate_across_blocks(
                vectors, "vector_block", "query_block", block_counts
            ).groupBy(*block_counts)
        )
        .applyInArrow(
            search_blocks, f"query_id long, vec_id long, score {numeric_type}"
        )
    )
    ranked = top_k_per_group(block_top_k, ["query_id"], "score", ["vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


class _VectorBlock(NamedTuple):
    """A block of vectors with the precomputed norms and projections used for pruning."""

    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    residuals: np.ndarray

    @staticmethod
    def of(
        rows: pa.Table, leading_basis: np.ndarray, residual_basis: np.ndarray
    ) -> _VectorBlock:
        components = _to_matrix(rows["embedding"], len(leading_basis))
        float_components = components.astype(np.float64, copy=False)
        norms = np.linalg.norm(float_components, axis=1)
        residual_norms = np.linalg.norm(float_components @ residual_basis, axis=1)
        return _VectorBlock(
            rows["vec_id"].to_numpy(),
            components,
            norms,
            float_components @ leading_basis,
            residual_norms,
        )


def _select_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    ).dropna()
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return rows.filter(is_finite).distinct().withColumn("length", norm)


def _replicate_across_blocks(
    rows: DataFrame,
    block_column: str,
    other_block_column: str,
    block_counts: dict[str, int],
) -> DataFrame:
    """Hash each row into one block of its own input, then replicate it for every block of the other input."""
    with_block_id = rows.withColumn(
        block_column,
        pmod(xxhash64("vec_id"), lit(block_counts[block_column])).cast("int"),
    )
    return with_block_id.withColumn(
        other_block_column,
        explode(sequence(lit(0), lit(block_counts[other_block_column] - 1))),
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values = np.asarray(pc.list_flatten(embeddings))
    matrix = np.zeros((len(embeddings), dim), values.dtype)
    matrix[np.arange(dim) < np.asarray(pc.list_value_length(embeddings))[:, None]] = (
        values
    )
    return matrix


def _compute_svd_basis(
    vectors: DataFrame, dim: int, energy: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading and residual right singular vectors, from a Gram matrix summed element-wise in Spark."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            block = _to_matrix(batch["embedding"], dim).astype(np.float64)
            gram += block.T @ block
        cell_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": cell_indices, "value": gram.ravel()[cell_indices]}
        )

    partials = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    singular_vectors, squared_singular_values, _ = np.linalg.svd(
        gram.reshape(dim, dim), hermitian=True
    )
    num_leading = (
        np.searchsorted(
            np.cumsum(squared_singular_values), energy * squared_singular_values.sum()
        )
        + 1
    )
    return singular_vectors[:, :num_leading], singular_vectors[:, num_leading:]


def _search_top_k(
    queries: _VectorBlock, vectors: _VectorBlock, floors: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors, pruning those whose upper bound is below its score floor.

    ``floors`` holds a lower bound on each query's k-th best score and is tightened in place.
    """
    score_type = queries.components.dtype
    if (
        score_type == np.int64
        and queries.lengths.max(initial=0) * vectors.lengths.max(initial=0) >= 2.0**63
    ):
        raise OverflowError(
            "These vectors are too long for integer scores; cast them to double"
        )
    norm_order = np.argsort(-vectors.lengths, kind="stable")
    empty_result = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, score_type),
    )
    results = [empty_result]
    for query_start in range(0, len(queries.ids), _STEP_QUERIES):
        active = np.arange(
            query_start, min(query_start + _STEP_QUERIES, len(queries.ids))
        )
        top_k = empty_result
        for vector_start in range(0, len(norm_order), _STEP_VECTORS):
            vector_indices = norm_order[vector_start : vector_start + _STEP_VECTORS]
            active = active[
                queries.lengths[active]
                * vectors.lengths[vector_indices[0]]
                * (1 + _SLACK)
                >= floors[active]
            ]
            if not len(active):
                break
            candidates = _score_survivors(
                queries, active, vectors, vector_indices, floors
            )
            top_k = _select_top_k(
                *map(np.concatenate, zip(top_k, candidates)), floors, k
            )
        results.append(top_k)
    query_indices, vec_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"query_id": queries.ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def _score_survivors(
    queries: _VectorBlock,
    active: np.ndarray,
    vectors: _VectorBlock,
    step: np.ndarray,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector ids and exact scores for pairs whose residual bound reaches the score floor."""
    upper_bounds = queries.leading[active] @ vectors.leading[step].T
    upper_bounds += np.outer(queries.residuals[active], vectors.residuals[step])
    thresholds = (
        floors[active] - _SLACK * queries.lengths[active] * vectors.lengths[step[0]]
    )
    query_indices, vector_indices = np.nonzero(
        (upper_bounds >= thresholds[:, None])
        & (queries.ids[active, None] != vectors.ids[step])
    )
    query_indices = active[query_indices]
    vector_indices = step[vector_indices]
    scores = np.empty(len(query_indices), queries.components.dtype)
    for start in range(0, len(query_indices), _STEP_QUERIES):
        batch = slice(start, start + _STEP_QUERIES)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.components[query_indices[batch]],
            vectors.components[vector_indices[batch]],
        )
    return query_indices, vectors.ids[vector_indices], scores


def _select_top_k(
    rows: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    floors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((vec_ids, -scores, rows))
    group_starts = find_run_starts(rows[order])
    ranks = np.arange(len(order)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(order))
    )
    kth_indices = order[ranks == k - 1]
    top_k_indices = order[ranks < k]
    floors[rows[kth_indices]] = np.maximum(
        floors[rows[kth_indices]], scores[kth_indices]
    )
    return rows[top_k_indices], vec_ids[top_k_indices], scores[top_k_indices]
