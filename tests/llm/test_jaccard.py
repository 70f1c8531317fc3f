from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from watchweir.llm import jaccard, queries
from watchweir.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from watchweir.llm.shingles import (
    MinHashPlan,
    similarity_lower_bound,
    compute_min_matches,
    prune_candidate_pairs,
)


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").lower().encode().split())
        shingle_sets[doc_id] = {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    cluster_ids, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            >= threshold
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            if low < high:
                cluster_ids = {
                    doc_id: low if cluster_id == high else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def test_stored_documents_match_sql(spark, small_data_dir):
    assert_matches_corpus_sql(
        queries.jaccard_join(spark, small_data_dir),
        small_data_dir,
        queries.JACCARD_JOIN_SQL,
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_documents"), [(5, 0.8, 12), (2, 0.5, 500)]
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, configure, width, threshold, block_documents
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(4, 25))}" for _ in range(40)
    ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts) > 190 else generate_text(rng, 100), 1
            )
        )
    for pair_index in range(20):
        words = [f"w{pair_index}.{pos}" for pos in range(55)]
        texts += [" ".join(words[:length]) for length in (44, 54 + pair_index % 2)]
    texts += [
        base_text.upper().replace(" ", "\n"),
        long_text,
        apply_random_edits(rng, long_text, 9),
        long_text[: len(long_text) // 3],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))
    docs = create_documents_df(
        spark,
        [*texts_by_id.items(), *list(texts_by_id.items())[::9], (None, base_text)],
    )
    clusters_df = find_jaccard_clusters(
        docs, width, threshold, block_documents=block_documents
    )
    assert_same_rows(
        clusters_df, brute_force_jaccard_clusters(texts_by_id, width, threshold)
    )


@pytest.fixture
def visitors(monkeypatch) -> list[int]:
    """Record the IDs of documents assigned to tiles for pairwise comparison."""
    doc_ids = []
    compare_tiles = jaccard._compare_tiles

    def spy_compare_tiles(texts, tile_assignments, plan):
        doc_ids.extend(row.doc_id for row in tile_assignments.collect())
        return compare_tiles(texts, tile_assignments, plan)

    monkeypatch.setattr(jaccard, "_compare_tiles", spy_compare_tiles)
    return doc_ids


def test_counts_dense_cluster_edges_without_pairwise_comparison(spark, visitors):
    page = generate_text(random.Random(8), 200)
    rows = [
        (doc_id, f"visit {doc_id // 2} {page} served in {doc_id // 2} ms")
        for doc_id in range(6_000)
    ]
    assert_same_rows(
        find_jaccard_clusters(create_documents_df(spark, rows)),
        [(doc_id, 0, len(rows) - 1) for doc_id, _ in rows],
    )
    assert not visitors


def test_deduplication_follows_transitive_matches_beyond_cluster_core(spark):
    rng = random.Random(9)
    base_texts = [generate_text(rng, 150), generate_text(rng, 150)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7))
        for base_text in base_texts
        for _ in range(120)
    ]
    edited_text = base_texts[0]
    texts += [edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(20)]
    texts_by_id = dict(zip(rng.sample(range(1_000), len(texts)), texts))
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, list(texts_by_id.items())), block_documents=12
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {
            (cluster_id,)
            for _, cluster_id, _ in brute_force_jaccard_clusters(texts_by_id, 5, 0.8)
        },
    )


def test_pivot_lower_bound_never_exceeds_exact_similarity():
    rng = np.random.default_rng(10)
    for _ in range(500):
        pivot, left, right = (
            np.flatnonzero(rng.random(60) < rng.uniform(0.8, 1)) for _ in range(3)
        )
        exact_similarity = len(np.intersect1d(left, right)) / len(
            np.union1d(left, right)
        )
        assert similarity_lower_bound(left, right) == exact_similarity
        assert (
            min(
                similarity_lower_bound(left, pivot, 2),
                similarity_lower_bound(right, pivot, 2),
            )
            <= exact_similarity
        )


@pytest.mark.parametrize("compared", [32, 200])
def test_pruning_thresholds_match_posterior(compared):
    similarity = np.linspace(0, 1, 400_001)

    def compute_posterior(matches: int) -> float:
        likelihood = similarity**matches * (1 - similarity) ** (compared - matches)
        return likelihood[similarity >= 0.8].sum() / likelihood.sum()

    min_matches = compute_min_matches(compared, 0.8, 1e-4)
    assert compute_posterior(min_matches - 1) < 1e-4 <= compute_posterior(min_matches)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    plan = MinHashPlan.of(5, 0.8, 1e-7)
    rng = np.random.default_rng(6)
    shingle_sets = rng.integers(2**64, size=(500, 100), dtype=np.uint64)
    signatures = np.array(
        [
            plan.signature(shingles[:size])
            for size in (100, 80, 45)
            for shingles in shingle_sets
        ]
    )
    _, retained_indices = prune_candidate_pairs(
        signatures, np.tile(np.arange(500), 2), np.arange(500, 1_500), plan.min_matches
    )
    assert retained_indices.tolist() == list(range(500, 1_000))


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(7), 60)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (9, text),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "class_id")
    )
    assert_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "class_id"),
        [(doc_id, "class_id") for doc_id in (2, 2, None, 4, 5, 6)],
    )


def test_empty_input_returns_empty_result(spark):
    assert find_jaccard_clusters(create_documents_df(spark, [])).isEmpty()
