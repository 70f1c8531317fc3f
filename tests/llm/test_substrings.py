from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dicts
from watchweir.llm import queries, substrings
from watchweir.llm.substrings import remove_duplicate_substrings


def reference_removed_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words, removed[doc_id] = tuple((texts[doc_id] or "").encode().split()), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(words[start : start + window])
    return removed


def test_substring_dedup_matches_sql(spark, small_data_dir):
    assert_matches_corpus_sql(
        queries.substring_dedup(spark, small_data_dir),
        small_data_dir,
        queries.SUBSTRING_DEDUP_SQL,
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"bucket_bytes": 10_000, "max_fan_out": 4}],
    ids=["one shuffle", "several"],
)
def test_matches_reference_regardless_of_block_and_shuffle_count(
    spark, as_if_large, monkeypatch, sizes
):
    monkeypatch.setattr(substrings, "_BLOCK_ENTRIES", 500)
    rng = random.Random(1)
    passage = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage}\n{generate_text(rng, rng.randrange(9))}"
        for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 40)] * 30,
        "again " * 300,
        f"{generate_text(rng, 40_000)} {passage}",
    ]
    texts_by_id = dict(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts))],
            texts,
        )
    )
    removed_by_id = reference_removed_positions(texts_by_id, 6)
    rows = dicts(
        remove_duplicate_substrings(
            create_documents_df(spark, texts_by_id.items()), 6, **sizes
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        words, removed = (
            texts_by_id[row["doc_id"]] or ""
        ).encode().split(), removed_by_id[row["doc_id"]]
        assert (row["text"] or "").encode().split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        assert [
            endpoint for interval in row["removed"] for endpoint in interval.values()
        ] == boundaries


def test_preserves_whitespace_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c\n"),
        (1, "a b c\n"),
        (2, " é\ta  b\nc y\r\n"),
        (3, None),
        (None, "a b c"),
        (4, "a b c"),
        (5, "A b c"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(
            create_documents_df(spark, rows), "removed", "n_words"
        ),
        3,
    )
    assert_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed"),
        [
            (1, "a b c\n", 3, 0),
            (1, "a b c\n", 3, 0),
            (2, " é\ty\r\n", 5, 3),
            (3, None, 0, 0),
            (None, "a b c", 3, 0),
            (4, "", 3, 3),
            (5, "A b c", 3, 0),
        ],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()
