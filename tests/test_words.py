"""Tests for word counts, including long documents whose vocabulary far exceeds a report's top-k limit."""

from __future__ import annotations

import re
from collections import Counter

from tests.support import read_stored_rows, table, collect_tuples
from watchweir.analytics.reports import explode_words, top_words, words_by_attack_type
from watchweir.schemas import EVENT_SCHEMA


def test_explode_words_splits_on_all_but_ascii_alphanumerics(spark):
    events = table(
        spark,
        EVENT_SCHEMA,
        [{"payload": text} for text in (None, "", "---", "Año_1", "A a  007")],
    )
    assert [word for (word,) in collect_tuples(explode_words(events))] == [
        "a",
        "o",
        "1",
        "a",
        "a",
        "007",
    ]


def test_attack_types_without_words_are_excluded(spark):
    events = table(
        spark,
        EVENT_SCHEMA,
        [{"tipo_ataque": "XSS", "payload": "<b>bold</b>"}, {"tipo_ataque": "DDoS"}],
    )
    assert collect_tuples(words_by_attack_type(events, distinct=True)) == [
        ("XSS", 3, 2)
    ]


def test_top_words_matches_python_reference_on_full_documents(spark, data_dir):
    texts = [
        (document["text"] or "").lower()
        for document in read_stored_rows(data_dir, "documents")
    ]
    counts = Counter(word for text in texts for word in re.findall("[a-z0-9]+", text))
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert collect_tuples(top_words(documents, "text")) == expected[:20]
    assert collect_tuples(top_words(documents, "text", k=None)) == expected
