from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from tests.llm.corpus import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, table
from watchweir.llm import inner_products, queries
from watchweir.llm.inner_products import top_inner_products
from watchweir.schemas import DOUBLE, LONG, build_schema


def create_vectors_df(spark, rows, element_type=LONG):
    schema = build_schema(vec_id=LONG, embedding=ArrayType(element_type))
    return table(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).repartition(3)


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    top_k = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidate_rows
            if candidate_id != query_id
        )
        top_k += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(scores[:k], 1)
        ]
    return top_k


def generate_skewed_vectors(num_vectors: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    return (
        rng.normal(size=(num_vectors, dim))
        * 0.6 ** np.arange(dim)
        @ rotation
        * rng.lognormal(4, 1, (num_vectors, 1))
    )


def test_stored_embeddings_match_sql(spark, data_dir):
    result = queries.nearest_by_inner_product(spark, data_dir)
    assert_matches_corpus_sql(result, data_dir, queries.NEAREST_BY_INNER_PRODUCT_SQL)


@pytest.mark.parametrize(
    ("number", "kind"), [(LONG, int), (DOUBLE, float)], ids=["integers", "doubles"]
)
def test_multi_block_search_with_heavily_duplicated_vector_matches_brute_force(
    spark, as_if_large, monkeypatch, number, kind
):
    monkeypatch.setattr(inner_products, "_SEED_COMPONENTS", 120)
    matrix = generate_skewed_vectors(1_500, 12).astype(kind)
    matrix[::3], matrix[7] = 3 * matrix[1], 0
    rows = list(enumerate(matrix.tolist()))
    result = top_inner_products(
        create_vectors_df(spark, rows[::7], number),
        create_vectors_df(spark, rows, number),
        4,
        0.7,
        1_500,
    )
    assert_same_rows(result, brute_force_top_k(rows[::7], rows, 4))


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = generate_skewed_vectors(20_000, 16)
    scored_batches = []
    rotated = matrix @ np.linalg.svd(matrix, full_matrices=False)[2].T
    norms = np.linalg.norm(matrix, axis=1)
    residual_norms = np.linalg.norm(rotated[:, 4:], axis=1)
    block = inner_products._VectorBlock(
        np.arange(len(matrix)), matrix, norms, rotated[:, :4], residual_norms
    )
    original_scorer = inner_products._score_survivors
    monkeypatch.setattr(
        inner_products,
        "_score_survivors",
        lambda *args: scored_batches.append(original_scorer(*args))
        or scored_batches[-1],
    )
    inner_products._search_top_k(
        block._make(column[:50] for column in block), block, np.full(50, -np.inf), 5
    )
    assert len(scored_batches) < 20 and sum(
        len(scores) for _, _, scores in scored_batches
    ) < 0.02 * 50 * len(matrix)


def test_skips_invalid_vectors_and_pads_short_vectors(spark, folder):
    valid_rows = [
        (0, [1.0, -0.001]),
        (50, []),
        (1, [0.5]),
        (2, [0.5, 0.0, 9.0]),
        (-50, [-2.0, 3.0]),
    ]
    invalid_rows = [
        (100, None),
        (150, [1.0, None]),
        (3, [math.nan, 1.0]),
        (200, [math.inf]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_vectors_df(spark, valid_rows * 2 + invalid_rows, FloatType()),
        "length",
        "floor",
        "score",
    )
    embeddings_df.write.parquet(f"{folder}/embeddings.parquet")
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = brute_force_top_k(
        [row for row in quantized if row[0] % 50 == 0], quantized, 5
    )
    assert_same_rows(queries.nearest_by_inner_product(spark, folder), expected)


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [2**30, 2])]
    assert_same_rows(
        top_inner_products(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 2
        ),
        brute_force_top_k(rows, rows, 2),
    )
    overflow_df = create_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(Exception, match="too long for integer scores"):
        top_inner_products(overflow_df, overflow_df, 1).collect()


def test_no_queries_or_no_candidates_returns_empty_result(spark):
    single_row_df = create_vectors_df(spark, [(0, [1])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        top_inner_products(*inputs, 3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )
