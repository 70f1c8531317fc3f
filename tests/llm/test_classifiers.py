"""Evaluate the quality and toxicity classifiers on held-out labels. The toxic phrases here are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    dicts,
    get_physical_plan,
    read_stored_rows,
    table,
    collect_tuples,
)
from watchweir.llm import queries, word_vectors
from watchweir.llm.network import fit_temperature, fit_network
from watchweir.llm.quality import score_quality, train_quality
from watchweir.llm.tables import is_held_out
from watchweir.llm.toxicity import score_toxicity, train_toxicity
from watchweir.llm.training import sample_labelled_docs, sigmoid
from watchweir.schemas import INT, LONG, build_schema

LABEL_SCHEMA = build_schema(doc_id=LONG, label=INT)


def create_labels_df(spark, rows):
    return table(
        spark, LABEL_SCHEMA, [dict(zip(LABEL_SCHEMA.names, row)) for row in rows]
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold", "least_recalls"),
    [
        (queries.quality_scores, "quality", 0.7, (0.97, 0.98)),
        (queries.toxicity_scores, "toxic", 0.3, (0.98, 0.85)),
    ],
    ids=["quality", "toxicity"],
)
def test_meets_minimum_recall_on_held_out_labels(
    spark, large_data_dir, query, column, threshold, least_recalls
):
    labels = {
        row["doc_id"]: row[column] for row in read_stored_rows(large_data_dir, "labels")
    }
    rows = dicts(query(spark, large_data_dir))
    assert len(rows) == len(read_stored_rows(large_data_dir, "documents"))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
    for label, min_recall in enumerate(least_recalls):
        class_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) >= min_recall


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores],
    ids=["quality", "toxicity"],
)
def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, small_data_dir, folder, query
):
    flipped_labels = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    spark.read.parquet(f"{small_data_dir}/labels.parquet").withColumns(
        flipped_labels
    ).write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{small_data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    result = query(spark, folder)
    assert sorted(collect_tuples(result)) == sorted(
        collect_tuples(query(spark, small_data_dir))
    )
    filter_plan = get_physical_plan(result.filter("predicted = 1"))
    assert filter_plan.count("ArrowEvalPython") == 1 and "Exchange" not in filter_plan


def test_quality_scores_edge_cases_and_long_texts_without_truncation(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, generate_text(rng, 80).replace(" ", " " if doc_id % 2 else "### "))
        for doc_id in range(120)
    ]
    noisy_tail_text = generate_text(rng, 3_000) + generate_text(rng, 40_000).replace(
        " ", "### "
    )
    edge_case_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 40_000), noisy_tail_text], 200
        ),
        (None, rows[1][1]),
    ] * 2
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows), "quality"
    )
    scored_df = score_quality(
        docs,
        train_quality(
            docs,
            create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(203)]),
        ),
    )
    assert_columns_preserved(scored_df)
    scored_rows = collect_tuples(scored_df.select("doc_id", "quality"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_rows) and len(
        set(scored_rows)
    ) == len(scores)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[200] == scores[201] == scores[202] == 0 and scores[None] == scores[1]
    assert scores[207] > 0.7 > scores[208]


def test_toxicity_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark):
    rng = random.Random(12)

    def generate_example(toxic: bool, phrase_index: int, num_words: int = 40) -> str:
        phrases = [
            ("blorp", "grubnax"),
            ("snail soggy", "soggy snail"),
            ("muffin {} go", "go {} muffin"),
        ]
        return f"{generate_text(rng, num_words)} {phrases[phrase_index][toxic].format(generate_text(rng, 1))}"

    rows = [
        (doc_id, generate_example(doc_id % 2 == 1, doc_id % 3)) for doc_id in range(900)
    ]
    long_rows = [
        (1_000 + toxic, generate_example(toxic, 0, 40_000).upper())
        for toxic in (False, True)
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 2_000), (None, "Grubnax!")] * 2
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + long_rows + edge_case_rows), "toxicity"
    )
    model = train_toxicity(
        docs,
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(600)]),
        learner_bytes=100_000,
    )
    assert len(model.weights) < 200
    scored_df = score_toxicity(docs, model)
    assert_columns_preserved(scored_df)
    scored_rows = collect_tuples(scored_df.select("doc_id", "toxicity"))
    assert len(scored_rows) == len(rows + long_rows + edge_case_rows)
    assert {doc_id for doc_id, score in scored_rows if score >= 0.3} == {
        *range(1, 900, 2),
        1_001,
        None,
    }


@pytest.mark.parametrize(
    ("label", "quality", "is_toxic"),
    [(None, 1.0, False), (0, 0.0, False), (1, 1.0, True)],
)
def test_single_class_or_no_labels_give_constant_predictions(
    spark, label, quality, is_toxic
):
    docs = create_documents_df(spark, [(1, "some text"), (2, "more")])
    labels = create_labels_df(spark, [(1, label), (9, 0)])
    assert (
        collect_tuples(
            score_quality(docs, train_quality(docs, labels)).select("quality")
        )
        == [(quality,)] * 2
    )
    assert (
        collect_tuples(
            score_toxicity(docs, train_toxicity(docs, labels)).selectExpr(
                "toxicity > 0.5"
            )
        )
        == [(is_toxic,)] * 2
    )


def test_empty_input_returns_empty_result(spark):
    docs = create_documents_df(spark, [])
    labels = create_labels_df(spark, [])
    assert score_quality(docs, train_quality(docs, labels)).isEmpty()
    assert score_toxicity(docs, train_toxicity(docs, labels)).isEmpty()


def test_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    docs = create_documents_df(spark, [(doc_id, "text") for doc_id in range(1_020)] * 2)
    invalid_labels = [
        (1_010, 0),
        (1_010, 1),
        (1_011, None),
        (1_012, 2),
        (None, 1),
        (5_000, 1),
    ]
    sample = sample_labelled_docs(
        docs,
        create_labels_df(
            spark,
            [(doc_id, int(doc_id >= 1_000)) for doc_id in range(1_010)] * 2
            + invalid_labels,
        ),
        50,
    )
    sampled_rows = collect_tuples(sample.rows.select("label", "doc_id"))
    assert sorted(doc_id for label, doc_id in sampled_rows if label) == list(
        range(1_000, 1_010)
    )
    assert 30 <= len(sampled_rows) - 10 <= 50 and sample.logit_shift == pytest.approx(
        math.log(50 / 1_000)
    )


def test_words_with_same_context_get_similar_vectors(spark):
    rng = random.Random(13)
    contexts = {
        "cat": "furry {} sleeps",
        "dog": "furry {} sleeps",
        "bus": "crowded {} departs",
    }
    texts = [
        f"{generate_text(rng, 30)} {context.format(word)}"
        for word, context in contexts.items()
        for _ in range(20)
    ]
    vectors = word_vectors.learn_word_vectors(
        create_documents_df(spark, enumerate(texts))
    )
    cat, dog, bus = (
        word_vectors.pool_word_vectors(vectors, word.encode()) for word in contexts
    )
    assert cat @ dog > 0.3 + max(cat @ bus, dog @ bus) / 2 and np.linalg.norm(
        cat
    ) == pytest.approx(1)


def test_hidden_layer_learns_xor():
    inputs = np.random.default_rng(14).choice([-1.0, 1.0], (400, 2))
    labels = (inputs[:, 0] != inputs[:, 1]).astype(int)
    assert (
        np.abs(sigmoid(fit_network(inputs, labels).logits(inputs)) - labels).max() < 0.1
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
