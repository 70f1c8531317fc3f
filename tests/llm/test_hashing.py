from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import generate_text
from watchweir.llm.hashing import BASE, hash_tokens, compute_rolling_hashes, hash_words


@pytest.mark.parametrize(
    ("words", "width"), [(0, 1), (4, 5), (5, 5), (300, 1), (300, 20)]
)
def test_rolling_hash_matches_polynomial_hash_of_each_window(words, width):
    hashes = hash_words(generate_text(random.Random(1), words).split())
    expected = [
        sum(
            int(word_hash) * BASE**offset
            for offset, word_hash in enumerate(hashes[start : start + width])
        )
        % 2**64
        for start in range(words - width + 1)
    ]
    assert compute_rolling_hashes(hashes, width).tolist() == expected


@pytest.mark.parametrize(
    ("with_marks", "pattern"), [(False, "[abé7]+"), (True, "[abé7]+|[!_]+|[“¿。🙂]")]
)
def test_hashes_are_equal_iff_tokens_are_equal(with_marks, pattern):
    text = "".join(
        random.Random(2).choices("aaaaaaaaaaaaaaaaaaaabé7 \n!_“¿。🙂", k=50_000)
    )
    tokens = re.findall(pattern, text)
    hashes = hash_tokens(text.encode(), with_marks).tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
    assert max(map(len, tokens)) > 16 and not len(hash_tokens(b"", with_marks))
