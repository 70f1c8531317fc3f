"""Benchmark contamination detection using an Aho-Corasick automaton.

The benchmark and corpus use the same normalisation: A-Z are lowercased, and each run of
non-alphanumeric ASCII characters becomes a single space. The automaton holds every benchmark n-gram,
so a text is scanned once regardless of the number of items, and the corpus is never shuffled. N-grams
are built and grouped on the executors; the driver only collects one size-bounded chunk per broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from watchweir.llm.columns import with_struct_fields
from watchweir.llm.hashing import iter_text_bytes
from watchweir.operators.running import PreviousValue, RunningSum, with_running
from watchweir.workspace import IterationState, materialize

# An automaton uses about 50 bytes of memory per byte of n-gram text, in every Python worker.
AUTOMATON_BYTES = 4_000_000

_KEPT = (string.ascii_letters + string.digits).encode()
_FOLDED = bytes(
    byte if byte in _KEPT or byte > 0x7F else 0x20 for byte in range(256)
).lower()
_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("hit_spans", pa.list_(_SPAN)),
    ]
)
_WINDOWS = pa.schema([("words", pa.string()), ("item", pa.string())])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` to every document.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as question and answer.
    Documents are searched for every n-gram of ``window`` words in a field, or for the whole field if it
    is shorter. A document word inside any match is a *hit*. ``item_ids`` lists the matched items, sorted
    as strings. ``hit_spans`` holds the maximal runs of hit words as zero-based, end-exclusive ranges of
    code points in the original text (``start``, ``end``) and of word indices (``first_word``, ``end_word``).

    N-grams totalling up to ``automaton_bytes`` share one automaton, which bounds the broadcast size.
    A larger benchmark needs one extra scan per additional automaton and gives the same result.

    Null and empty texts in either input have no words and never match. Texts are never truncated and
    rows are scanned independently, so duplicate rows and null ids need no special handling. Benchmark
    rows with the same id form one item; rows with a null id produce hits but are omitted from
    ``item_ids``. Either input may be empty. Other columns pass through, unless they share a name with
    an output column, in which case they are overwritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    state = IterationState()
    previous_findings = lit(None).cast(from_arrow_type(_FINDINGS))
    for chunk_index, chunk in enumerate(
        _chunk_ngrams(
            _extract_benchmark_ngrams(benchmark, fields, window), automaton_bytes
        )
    ):
        if chunk_index:
            docs = state.save(docs)
            previous_findings = struct(*_FINDINGS.names)
        docs = with_struct_fields(
            docs,
            _scan_for_contamination(
                docs.sparkSession.sparkContext.broadcast(chunk), previous_findings
            ),
            _FINDINGS.names,
        )
    return docs


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(_FOLDED).split()


def _join_with_word_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _windows(words: list[bytes], width: int) -> set[str]:
    return {
        _join_with_word_boundaries(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def _extract_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], width: int
) -> DataFrame:
    """Return a ``(words, item)`` row for each distinct n-gram of each benchmark item."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            row
            for batch in batches
            for row in zip(batch["item"].to_pylist(), iter_text_bytes(batch["text"]))
        )
        rows = (
            (ngram, item_id)
            for item_id, text in texts
            for ngram in _windows(_tokenize(text), width)
        )
        return (
            pa.record_batch(list(map(list, zip(*batch_rows))), _WINDOWS)
            for batch_rows in batched(rows, 10_000)
        )

    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields).cast("array<binary>"))
    )
    return (
        items.toDF("item", "text")
        .mapInArrow(extract_ngrams, from_arrow_schema(_WINDOWS))
        .distinct()
    )


def _chunk_ngrams(ngrams: DataFrame, max_bytes: int) -> Iterator[dict[str, set[str]]]:
    """Yield one or more chunks mapping n-grams to item ids, each with about ``max_bytes`` of both combined.

    An n-gram's size counts once however many items contain it. Its item ids may continue in the next chunk.
    """
    sort_columns = ["words", "item"]
    with_previous = with_running(
        ngrams, [], sort_columns, previous=PreviousValue("words")
    )
    ngram_size = when(col("words") == col("previous"), 0).otherwise(length("words"))
    with_size = with_previous.select(
        *sort_columns, (ngram_size + coalesce(length("item"), lit(0))).alias("size")
    )
    with_running_size = with_running(
        with_size, [], sort_columns, filled=RunningSum("size")
    )
    with_chunk_id = with_running_size.withColumn(
        "part", floor((col("filled") - col("size")) / max_bytes)
    )
    grouped = with_chunk_id.groupBy("part", "words").agg(
        collect_list("item").alias("items")
    )
    chunks = materialize(grouped.sortWithinPartitions("part"))
    for chunk_id in sorted(
        row.part for row in chunks.select("part").distinct().collect()
    ) or [0]:
        chunk = chunks.where(col("part") == chunk_id).select("words", "items").toArrow()
        yield dict(
            zip(chunk["words"].to_pylist(), map(set, chunk["items"].to_pylist()))
        )


def _scan_for_contamination(
    chunk_broadcast: Broadcast, previous_findings: Column
) -> Column:
    """The findings of one automaton in ``text``, merged with ``earlier`` ones."""

    @arrow_udf(from_arrow_type(_FINDINGS))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for ngram in chunk_broadcast.value:
            automaton.add_word(ngram, ngram)
        automaton.make_automaton()
        for texts, previous_results in batches:
            pairs = zip(iter_text_bytes(texts), previous_results.to_pylist())
            yield pa.array(
                [
                    _compute_findings(automaton, chunk_broadcast.value, text, previous)
                    for text, previous in pairs
                ],
                _FINDINGS,
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on the result.
    return scan.asNondeterministic()("text", previous_findings)


def _compute_findings(
    automaton: ahocorasick.Automaton,
    items_by_ngram: dict[str, set[str]],
    text: bytes,
    before: dict | None,
) -> dict:
    words = _tokenize(text)
    before = before or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "hit_spans": [],
    }
    matches = (
        list(automaton.iter(_join_with_word_boundaries(words)))
        if items_by_ngram
        else []
    )
    if not matches:
        return before

    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    space_offsets = np.concatenate([[0], np.cumsum(word_lengths + 1)])
    hit_ranges = np.searchsorted(
        space_offsets,
        [(last_index - len(ngram) + 1, last_index) for last_index, ngram in matches],
    ).tolist()
    hit_ranges += [
        (span["first_word"], span["end_word"]) for span in before["hit_spans"]
    ]
    is_hit = np.zeros(len(words), bool)
    for start, end in hit_ranges:
        is_hit[start:end] = True

    first_words, end_words = _find_true_runs(is_hit)
    word_starts, word_ends = _find_true_runs(
        np.frombuffer(text.translate(_FOLDED), np.uint8) != 0x20
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    byte_offsets = np.stack([word_starts[first_words], word_ends[end_words - 1]])
    spans = np.vstack(
        [
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets),
            first_words,
            end_words,
        ]
    )
    return {
        "n_words": len(words),
        "n_hit": int(is_hit.sum()),
        "item_ids": sorted(
            set(before["item_ids"]).union(
                *[items_by_ngram[ngram] for ngram in {ngram for _, ngram in matches}]
            )
        ),
        "hit_spans": [dict(zip(_SPAN.names, span)) for span in spans.T.tolist()],
    }


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
