from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dicts, read_stored_rows, collect_tuples
from watchweir.llm import queries
from watchweir.llm.mixing import cyclic_weights, explode_copies, named_weights, plan_mix


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = Fraction(
            source_sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_targets = {
            source: 3 * source_sizes[source]
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_mix_plan(plan_df, rows: list[tuple]) -> None:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, count_words(text), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in dicts(plan_df.select("source", "copies")):
        rate = Fraction(targets[row["source"]], source_sizes[row["source"]] or 1)
        assert math.floor(rate) <= row["copies"] <= math.ceil(rate) <= 3


def test_stored_documents_match_reference_targets(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    assert_valid_mix_plan(
        plan_df,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_stored_rows(data_dir, "documents")
        ],
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in dicts(plan_df))


def test_handles_edge_case_rows_and_successively_capped_sources(spark, as_if_large):
    source_sizes = {"hot": 900, None: 1, "": 3, "Z": 20, "é": 60, "🙂": 90, "Ｘ": 120}
    rows = [
        (doc_id, "w " * num_words, source)
        for doc_id, (source, num_words) in enumerate(source_sizes.items())
    ]
    rows += [(100 + i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [(None, "no id", "Z"), (200, None, "wordless")]
    plan_df = plan_mix(
        with_conflicting_columns(
            create_documents_df(spark, rows), "size", "target", "copies"
        ),
        cyclic_weights([1, 2, 3]),
    )
    assert_valid_mix_plan(plan_df, rows)
    assert_columns_preserved(explode_copies(plan_df))


def test_output_word_counts_approximate_targets_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "a b c", ["hot", "hot", "hot", None, "unwanted"][doc_id % 5])
            for doc_id in range(10_000)
        ],
    )
    weight_fn = named_weights({"hot": 1, None: 1})
    mixed_rows = collect_tuples(
        explode_copies(plan_mix(docs, weight_fn)).select("source", "doc_id", "copy")
    )
    assert Counter(row[0] for row in mixed_rows) == pytest.approx(
        {"hot": 5_000, None: 5_000}, rel=0.02
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row[2] for row in mixed_rows
    } == {0, 1, 2}
    assert_same_rows(
        explode_copies(plan_mix(docs.repartition(7), weight_fn)).select(
            "source", "doc_id", "copy"
        ),
        mixed_rows,
    )
    assert set(
        collect_tuples(
            explode_copies(plan_mix(docs, weight_fn, seed=1)).select(
                "source", "doc_id", "copy"
            )
        )
    ) != set(mixed_rows)


def test_oversized_budget_is_capped_at_max_rate(spark):
    plan_df = plan_mix(
        create_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")]),
        named_weights({}, 1),
        budget=10,
        max_rate=2,
    )
    assert_same_rows(plan_df.select("target", "copies"), [(4.0, 2), (2.0, 2)])


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "x")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_empty_result(spark, rows):
    assert explode_copies(
        plan_mix(create_documents_df(spark, rows), cyclic_weights([1, 2, 3]))
    ).isEmpty()
