from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dicts, get_physical_plan, table
from watchweir.llm import decontamination, queries
from watchweir.llm.decontamination import AUTOMATON_BYTES, find_contamination
from watchweir.schemas import LONG, STRING, build_schema

BENCHMARK_ITEM_SCHEMA = build_schema(item_id=LONG, question=STRING, answer=STRING)
FIELDS = ("question", "answer")
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def create_benchmark_df(spark, rows):
    return table(
        spark,
        BENCHMARK_ITEM_SCHEMA,
        [dict(zip(BENCHMARK_ITEM_SCHEMA.names, row)) for row in rows],
    )


def folded(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> dict:
    words = folded(text)
    word_matches = list(WORD_PATTERN.finditer(text or ""))
    hit_positions = set()
    matched_ids = set()
    positions_by_word = defaultdict(list)
    for start, word in enumerate(words):
        positions_by_word[word].append(start)
    for item_id, *fields in items:
        for field_words in filter(None, map(folded, fields)):
            for ngram in [
                field_words[start : start + ngram_size]
                for start in range(max(len(field_words) - ngram_size + 1, 1))
            ]:
                for start in (
                    start
                    for start in positions_by_word[ngram[0]]
                    if words[start : start + len(ngram)] == ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    hit_ranges = zip(
        sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
        sorted(pos for pos in hit_positions if pos + 1 not in hit_positions),
    )
    spans = [
        {
            "start": word_matches[first].start(),
            "end": word_matches[last].end(),
            "first_word": first,
            "end_word": last + 1,
        }
        for first, last in hit_ranges
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "hit_spans": spans,
    }


def test_stored_documents_match_sql_in_one_scan_without_shuffle(spark, small_data_dir):
    result = queries.benchmark_contamination(spark, small_data_dir)
    assert_matches_corpus_sql(
        result, small_data_dir, queries.BENCHMARK_CONTAMINATION_SQL
    )
    contaminated_df = result.filter("contaminated")
    assert get_physical_plan(contaminated_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(contaminated_df)
    assert not contaminated_df.isEmpty()


@pytest.mark.parametrize(
    "automaton_bytes", [AUTOMATON_BYTES, 70], ids=["one automaton", "several"]
)
def test_hits_and_original_offsets_match_brute_force(spark, automaton_bytes):
    rng = random.Random(2)

    def generate_noisy_text(num_words: int) -> str:
        vocabulary = ["ab", "AB", "b", "abb", "É", "é", "7", "🙂"]
        separators = [" ", ", ", "\n", "_", "-\0-"]
        return "".join(
            rng.choice(separators) + rng.choice(vocabulary) for _ in range(num_words)
        )

    items = [
        (9, generate_noisy_text(8), "Ab, b!"),
        (10, generate_noisy_text(6), None),
        (10, "", generate_noisy_text(3)),
        (None, "7 7", "?"),
        (2, "ab b", generate_noisy_text(5)),
    ]
    texts = [generate_noisy_text(rng.randrange(60)) for _ in range(80)] + [
        f"é{generate_noisy_text(3)} {items[0][1].upper()}",
        "ab b",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, "AB;B"),
        (None, "AB;B"),
        (500, f"{generate_text(rng, 30_000)} {items[1][1]}"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_hit", "item_ids"
    )
    contamination_df = find_contamination(
        docs, create_benchmark_df(spark, items), FIELDS, 4, automaton_bytes
    )
    assert_columns_preserved(contamination_df)
    results = dicts(
        contamination_df.select("text", "n_words", "n_hit", "item_ids", "hit_spans")
    )
    assert len(results) == len(rows)
    for row in results:
        assert row == {
            "text": row["text"],
            **reference_contamination(row["text"], items, 4),
        }


def test_benchmark_ngrams_are_extracted_on_executors(spark, monkeypatch):
    original_windows = decontamination._windows

    def extract_ngrams_on_executor(words: list[bytes], width: int) -> set[str]:
        if TaskContext.get() is None:
            raise RuntimeError("Windows were built outside a task")
        return original_windows(words, width)

    monkeypatch.setattr(decontamination, "_windows", extract_ngrams_on_executor)
    contamination_df = find_contamination(
        create_documents_df(spark, [(1, "x b c y")]),
        create_benchmark_df(spark, [(7, "A, b c", None)]),
        FIELDS,
        2,
    )
    assert_same_rows(contamination_df.select("n_hit", "item_ids"), [(2, ["7"])])


def test_chunks_are_bounded_and_complete_when_all_items_share_an_ngram(
    spark, as_if_large
):
    benchmark_df = create_benchmark_df(
        spark, [(item_id, "all say this", f"own {item_id}") for item_id in range(200)]
    )
    chunks = list(
        decontamination._chunk_ngrams(
            decontamination._extract_benchmark_ngrams(benchmark_df, FIELDS, 3), 300
        )
    )
    assert (
        max(
            sum(len(ngram) + sum(map(len, ids)) for ngram, ids in chunk.items())
            for chunk in chunks
        )
        < 340
    )
    pairs = sorted(
        (ngram, item_id)
        for chunk in chunks
        for ngram, ids in chunk.items()
        for item_id in ids
    )
    assert pairs == sorted(
        (ngram, str(item_id))
        for item_id in range(200)
        for ngram in (" all say this ", f" own {item_id} ")
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, "a", "b")]),
        FIELDS,
    ).isEmpty()
    result = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, []), FIELDS
    )
    assert_same_rows(result.select("n_words", "n_hit", "item_ids"), [(2, 0, [])])
