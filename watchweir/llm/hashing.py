"""Executor-side helpers for hashing the words and word n-grams of a single text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Odd 64-bit bases for two independent Rabin-Karp hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte <= 0x20 else _MARK if chr(byte) in string.punctuation else _LETTER
    for byte in range(256)
)
# UTF-8 sequences for Latin-1 symbols, general punctuation and symbols, CJK punctuation, and emoji.
_MULTIBYTE_PUNCTUATION = re.compile(rb"(?s)\xc2.|\xe2..|\xe3\x80.|\xf0\x9f..")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_document_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(doc_id, text)`` for each row, with the text as bytes."""
    for batch in batches:
        yield from zip(batch["doc_id"].to_pylist(), iter_text_bytes(batch["text"]))


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def hash_words(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_tokens(text: bytes, with_marks: bool) -> np.ndarray:
    """Return a 64-bit hash of each alphanumeric run and, if ``with_marks`` is set, each punctuation run.

    Tokens of up to 16 bytes are loaded as two integers and mixed, which avoids allocating a Python object per token.
    """
    padded = (
        b" "
        + _MULTIBYTE_PUNCTUATION.sub(rb" \g<0> " if with_marks else b" ", text)
        + b" " * 16
    )
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    run_starts = find_run_starts(byte_classes)
    is_token = (
        byte_classes[run_starts] != _SPACE
        if with_marks
        else byte_classes[run_starts] == _LETTER
    )
    starts = run_starts[is_token]
    lengths = np.diff(run_starts)[is_token[:-1]]
    uint64_at_offset = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = _mix_bits(
        uint64_at_offset[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    hashes = _mix_bits(
        hashes
        + (
            uint64_at_offset[starts + 8]
            & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
        )
    )
    for index in np.flatnonzero(lengths > 16).tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            padded[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def compute_rolling_hashes(
    word_hashes: np.ndarray, width: int, base: int = BASE
) -> np.ndarray:
    """Return the Rabin-Karp hash of every window of ``width`` word hashes, in constant time per window.

    The hash is a polynomial in ``base`` with the word hashes as coefficients, modulo 2**64. Each
    window's hash is a difference of prefix sums, divided by the power of ``base`` at the window's start.
    """
    num_windows = len(word_hashes) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(base, -1, 2**64), num_windows
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects every output bit."""
    for multiplier in (BASE, OTHER_BASE):
        values = (values ^ (values >> 32)) * np.uint64(multiplier)
    return values ^ (values >> 32)
