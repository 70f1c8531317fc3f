from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dicts, read_stored_rows
from watchweir.llm import queries
from watchweir.llm.line_templates import (
    TemplateTree,
    _mine_chunk,
    _parse_lines,
    find_recurring_lines,
    remove_template_lines,
)


def reference_template_groups(lines: list[tuple], similarity: float) -> set[frozenset]:
    """Group lines by comparing each with every existing template, omitting singleton groups."""
    min_matches = math.ceil(similarity * len(lines[0]))
    groups = []
    for line_id, line in enumerate(lines):
        match_counts = [
            sum(a == b for a, b in zip(template, line)) for template, _ in groups
        ]
        if match_counts and max(match_counts) >= min_matches:
            template, members = groups[match_counts.index(max(match_counts))]
            template[:] = [a if a == b else None for a, b in zip(template, line)]
            members.add(line_id)
        else:
            groups.append((list(line), {line_id}))
    return {frozenset(members) for _, members in groups if len(members) > 1}


@pytest.mark.parametrize(
    ("width", "kinds", "similarity"),
    [(4, 6, 0.5), (8, 3, 0.75), (16, 2, 0.75), (3, 40, 0.5)],
)
def test_indexed_mining_matches_brute_force(width, kinds, similarity):
    lines = sorted(
        set(
            map(
                tuple,
                np.random.default_rng(8).integers(1, kinds + 1, (400, width)).tolist(),
            )
        )
    )
    rows = [
        (0, 0, line_id, np.array(line, np.uint16).tobytes())
        for line_id, line in enumerate(lines)
    ]
    groups = defaultdict(set)
    for line_id, template in _mine_chunk(rows, similarity):
        groups[template].add(line_id)
    assert (
        set(map(frozenset, groups.values()))
        == reference_template_groups(lines, similarity)
        != set()
    )


def test_lines_share_a_leaf_only_if_length_and_leading_tokens_match():
    lines = [
        f"{first} {second}" + " x" * suffix_length
        for first in "aeyAEY"
        for second in "aeoy"
        for suffix_length in range(300)
    ]
    assert len(
        {leaf for _, _, leaf, _, _ in _parse_lines(0, "\n".join(lines).encode(), 2)}
    ) == len(lines)


@pytest.mark.parametrize(
    "tree",
    [TemplateTree(), TemplateTree(part_tokens=225)],
    ids=["whole leaves", "crowded leaves"],
)
def test_removes_templates_with_variable_tokens_and_keeps_prose(
    spark, as_if_large, tree
):
    rng, rows, expected = random.Random(9), [], []

    def generate_name() -> str:
        return "".join(rng.choices("abcdefghij", k=9))

    for doc_id in range(100):
        content_lines = [
            generate_text(rng, rng.randrange(8, 30)),
            "",
            f"Posted by {generate_text(rng, 9)}",
            f"{doc_id} 2.5 {doc_id}%",
        ]
        content_lines += [f"Rare notice for {generate_name()} alone to read"] * (
            doc_id < 4
        )
        content_lines += ["said twice in one text"] * 9 * (doc_id == 0)
        boilerplate = [
            f"Posted by {generate_name()} on 2025-06-{doc_id} in the forum of {generate_name()} today",
            " All\trights reserved.\r",
        ]
        boilerplate += [
            f"{doc_id} readers liked this",
            *[f"Thanks to {generate_name()} for the fine photo"] * (doc_id < 5),
        ]
        rows.append(
            (doc_id, "\n".join([boilerplate[0], *content_lines, *boilerplate[1:]]))
        )
        expected.append(
            (
                doc_id,
                "\n".join(content_lines),
                len(content_lines) + len(boilerplate),
                len(boilerplate),
            )
        )
    cleaned_df = remove_template_lines(create_documents_df(spark, rows), tree=tree)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )


@pytest.mark.parametrize("part_tokens", [1, 200, 1_500, 200_000])
def test_finds_five_document_template_in_skewed_leaf(spark, part_tokens):
    rng = random.Random(11)

    def generate_words(count: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(count))

    # These synthetic bylines all map to the same leaf.
    retained_lines = [f"Posted by {generate_words(8)}" for _ in range(400)]
    retained_lines += [
        f"Posted by {generate_words(1)} who is seen four times and no-more"
        for _ in range(4)
    ]
    recurring_lines = [
        f"Posted by {generate_words(1)} in the forum of {generate_words(1)} this morning"
        for _ in range(5)
    ]
    docs = create_documents_df(spark, enumerate(retained_lines + recurring_lines))
    cleaned_df = remove_template_lines(docs, tree=TemplateTree(part_tokens=part_tokens))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), list(enumerate(retained_lines + [""] * 5))
    )


def test_merging_across_chunks_leaves_no_similar_or_overgeneralized_templates(spark):
    rng = random.Random(12)
    lines = sorted({tuple(rng.choices("abcd", k=5)) for _ in range(60)})
    docs = create_documents_df(
        spark, enumerate(" ".join(["one", "leaf", *line]) for line in lines * 2)
    )
    lines_by_template = defaultdict(list)
    for row in dicts(find_recurring_lines(docs, 2, TemplateTree(part_tokens=30))):
        lines_by_template[row["template"]].append(
            set(enumerate(lines[row["doc_id"] % len(lines)]))
        )
    constant_tokens = [set.intersection(*group) for group in lines_by_template.values()]
    assert sum(map(len, lines_by_template.values())) == 2 * len(lines)
    assert min(map(len, constant_tokens)) >= 3
    assert (
        max(len(left & right) for left, right in combinations(constant_tokens, 2)) < 3
    )


def test_preserves_edge_case_rows_and_compares_long_lines_without_truncation(spark):
    rng = random.Random(10)
    long_line = generate_text(rng, 20_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_line),
        (20, f"{long_line[:len(long_line) // 5]} {generate_text(rng, 16_000)}"),
    ] * 2
    rows = [*unchanged_rows, (30, f"{long_line} one\n"), (31, f"kept\n{long_line} two")]
    cleaned_df = remove_template_lines(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_lines", "removed_lines"
        ),
        min_documents=2,
    )
    assert_columns_preserved(cleaned_df)
    expected = [
        *[(*row, []) for row in unchanged_rows],
        (30, "", [0]),
        (31, "kept", [1]),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "removed_lines"), expected)


def test_empty_input_returns_empty_result(spark):
    assert remove_template_lines(create_documents_df(spark, [])).isEmpty()


def test_removes_repeated_lines_and_keeps_most_unique_lines_in_stored_documents(
    spark, data_dir
):
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_stored_rows(data_dir, "documents")
    }
    doc_frequencies = Counter(
        line for lines in lines_by_doc.values() for line in set(lines) if line.strip()
    )
    rows = dicts(queries.line_dedup(spark, data_dir))
    assert {row["doc_id"]: row["n_lines"] for row in rows} == {
        doc_id: len(lines) for doc_id, lines in lines_by_doc.items()
    }
    retained_lines = {line for row in rows for line in row["text"].split("\n")}
    repeated_lines = {line for line, count in doc_frequencies.items() if count >= 5}
    unique_lines = {line for line, count in doc_frequencies.items() if count == 1}
    assert repeated_lines and not repeated_lines & retained_lines
    assert len(unique_lines - retained_lines) < 0.02 * len(unique_lines)
