"""Substring deduplication based on the Rabin-Karp hash of every sliding word window.

There is a window for nearly every word, so one Spark row per window would shuffle several times the
corpus size. Instead, windows are shuffled in compressed *packs* of about nine bytes per window:

1. Each task hashes a bounded block of text and deduplicates its windows map-side. Only the first
   occurrence is emitted, so even a passage in a third of all documents emits each window once per block.
2. The remaining windows are hash-partitioned into buckets, and Spark groups the packs by bucket. To
   keep packs large, each shuffle has a bounded fan-out, and a corpus that needs more buckets repeats
   the first two steps on each bucket. Two shuffles suffice for 500 TB.
3. Each final bucket fits in memory and is deduplicated as a whole.
4. Duplicate windows are shuffled back to their documents the same way, as packs of intervals partitioned
   by document id. Intervals are merged at every stage and are maximal after the last shuffle.

Windows are treated as equal if one 64-bit hash matches and a second hash routes them to the same
bucket. Even at 100 TB, the false positive rate is about one window in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from watchweir.llm.columns import (
    hint_shuffle_hash,
    select_non_null_texts,
    join_lookup,
    with_struct_fields,
)
from watchweir.llm.hashing import (
    BASE,
    OTHER_BASE,
    iter_document_bytes,
    iter_text_bytes,
    find_run_starts,
    compute_rolling_hashes,
    hash_words,
)
from watchweir.llm.packing import pack_integers, unpack_integers
from watchweir.workspace import materialize

BUCKET_BYTES = 8_000_000
MAX_FAN_OUT = 8_192

_BLOCK_ENTRIES = 1_000_000
# Each entry holds a document id, a word offset and a value (a window hash or an interval length).
_PACKS = pa.schema(
    [
        ("bucket", pa.int64()),
        ("kind", pa.string()),
        ("places", pa.binary()),
        ("values", pa.binary()),
    ]
)
_INTERVAL = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_REMOVED = pa.schema([("doc_id", pa.int64()), ("removed", pa.list_(_INTERVAL))])
_CUT = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_intervals` from ``text``.

    Adds ``n_words`` (the original word count), ``n_removed`` and ``removed`` (the list of intervals).
    Remaining words keep their trailing whitespace, and a text without duplicates is unchanged.

    A null text stays null and has zero words. Texts shorter than a window are unchanged, and long
    texts are not truncated. Among identical texts, the one with the lowest id is kept. Duplicate rows
    count as one document and are not deduplicated against each other. Rows with a null id are ignored
    and returned unchanged. Empty input gives empty output. Other columns are preserved, unless they
    share a name with an output column, in which case they are overwritten.
    """
    intervals = materialize(
        find_duplicate_intervals(docs, window, bucket_bytes, max_fan_out)
    )

    def apply_removals(df: DataFrame, lookup: Column) -> DataFrame:
        removed = coalesce(lookup["removed"], array())
        result = arrow_udf(
            _remove_intervals_batch, from_arrow_type(_CUT)
        ).asNondeterministic()("text", removed)
        return with_struct_fields(df, result, _CUT.names).withColumns(
            {"text": col("text").cast("string"), "removed": removed}
        )

    return join_lookup(docs, hint_shuffle_hash(intervals), "doc_id", apply_removals)


def find_duplicate_intervals(
    docs: DataFrame,
    window: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, removed)`` for each document in which ``window`` consecutive words duplicate earlier ones.

    Words are split on ASCII whitespace. *Earlier* means in a document with a lower id, or at a lower
    offset in the same document. ``removed`` lists the maximal zero-based, half-open intervals
    ``(first_word, end_word)`` covered by duplicate windows. Each final bucket holds the windows for
    ``bucket_bytes`` of text; neither that setting nor ``max_fan_out`` affects the result.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError(
            "A window needs at least one word, and a shuffle at least two buckets"
        )
    texts = select_non_null_texts(docs)
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(corpus_bytes / bucket_bytes, num_partitions, 2)
    num_shuffles = math.ceil(math.log(num_buckets, max_fan_out))
    fan_out = math.ceil(num_buckets ** (1 / num_shuffles))

    packs = texts.mapInArrow(
        partial(_hash_texts, window=window, fan_out=fan_out), from_arrow_schema(_PACKS)
    )
    for level, next_fan_out in enumerate([fan_out] * (num_shuffles - 1) + [0], 1):
        deduplicate = partial(
            _find_duplicate_windows,
            window=window,
            fan_out=fan_out,
            further=next_fan_out,
        )
        packs = _map_buckets(
            _repartition_round_robin(
                packs, min(fan_out**level, max(fan_out, num_partitions))
            ),
            "windows",
            deduplicate,
            next_fan_out,
        )
    for _ in range(num_shuffles - 1):
        packs = _map_buckets(
            packs, "intervals", partial(_partition_intervals, fan_out=fan_out), fan_out
        )
    return _map_buckets(packs, "intervals", _group_intervals_by_document, 0, _REMOVED)


def _hash_texts(
    batches: Iterator[pa.RecordBatch], window: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_entries = [], 0

    def flush_buffer() -> Iterator[pa.RecordBatch]:
        buffer.sort(key=lambda doc_entries: doc_entries[0, 0])
        block = _drain_and_concatenate(buffer)
        return _find_duplicate_windows(
            block[:3], 0, window, fan_out, fan_out, routing=block[3]
        )

    for doc_id, text in iter_document_bytes(batches):
        word_hashes = hash_words(text.split())
        if (num_windows := len(word_hashes) - window + 1) > 0:
            hashes = [
                compute_rolling_hashes(word_hashes, window, base).view(np.int64)
                for base in (BASE, OTHER_BASE)
            ]
            buffer.append(
                np.array(
                    [np.full(num_windows, doc_id), np.arange(num_windows), *hashes]
                )
            )
            num_entries += num_windows
        if num_entries >= _BLOCK_ENTRIES:
            yield from flush_buffer()
            num_entries = 0
    if buffer:
        yield from flush_buffer()


def _repartition_round_robin(packs: DataFrame, num_partitions: int) -> DataFrame:
    """Assign the similarly sized buckets to partitions round-robin; hash partitioning would introduce skew."""
    return packs.withColumn(
        "task", (col("bucket") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")


def _map_buckets(
    packs: DataFrame,
    kind: str,
    transform: Callable[[np.ndarray, int], Iterator[pa.RecordBatch]],
    further: int,
    schema: pa.Schema = _PACKS,
) -> DataFrame:
    """Apply ``transform`` to each bucket's ``kind`` entries: per block if it is split ``further``, else all at once.

    Packs of the other kind pass through unchanged.
    """

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = [], 0
        for batch in batches:
            matching_packs = batch.filter(pc.equal(batch["kind"], kind))
            if len(matching_packs) < len(batch):
                yield batch.filter(pc.not_equal(batch["kind"], kind)).select(
                    _PACKS.names
                ).cast(_PACKS)
            for positions, values in zip(
                iter_text_bytes(matching_packs["places"]),
                iter_text_bytes(matching_packs["values"]),
            ):
                deltas = unpack_integers(positions).reshape(2, -1)
                buffer.append(
                    np.vstack([deltas.cumsum(axis=1), np.frombuffer(values, np.int64)])
                )
                num_entries += buffer[-1].shape[1]
                if further and num_entries >= _BLOCK_ENTRIES:
                    yield from transform(_drain_and_concatenate(buffer), key[0].as_py())
                    num_entries = 0
        if buffer:
            yield from transform(_drain_and_concatenate(buffer), key[0].as_py())

    group_keys = [name for name in ("task", "bucket") if name in packs.columns]
    return packs.groupBy(*group_keys).applyInArrow(
        process_bucket, from_arrow_schema(schema)
    )


def _drain_and_concatenate(buffer: list[np.ndarray]) -> np.ndarray:
    block = np.concatenate(buffer, axis=1)
    buffer.clear()
    return block


def _find_duplicate_windows(
    block: np.ndarray,
    bucket: int,
    window: int,
    fan_out: int,
    further: int,
    routing: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit duplicate windows as intervals and partition the first occurrences into ``further`` buckets."""
    doc_ids, starts, hashes = block
    order = np.argsort(hashes)
    group_starts = find_run_starts(hashes[order])
    group_sizes = np.diff(group_starts, append=len(order))
    order, group_sizes = (
        order[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, np.cumsum(group_sizes) - group_sizes),
            group_sizes,
        )

    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order] = ~is_group_min(
        np.where(is_group_min(doc_ids[order]), starts[order], np.iinfo(np.int64).max)
    )
    if is_duplicate.any():
        duplicates = block.compress(is_duplicate, axis=1)
        duplicates[2] = window
        yield from _partition_intervals(duplicates, 0, fan_out)
    if further:
        partition_keys = hashes if routing is None else routing
        yield _pack_into_buckets(
            block,
            np.flatnonzero(~is_duplicate),
            partition_keys,
            "windows",
            bucket,
            further,
        )


def _partition_intervals(
    block: np.ndarray, bucket: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    merged = _merge_intervals(block)
    yield _pack_into_buckets(
        merged, np.arange(merged.shape[1]), merged[0], "intervals", bucket, fan_out
    )


def _group_intervals_by_document(block: np.ndarray, _: int) -> Iterator[pa.RecordBatch]:
    doc_ids, starts, lengths = _merge_intervals(block)
    doc_offsets = find_run_starts(doc_ids)
    intervals = pa.StructArray.from_arrays([starts, starts + lengths], _INTERVAL.names)
    removed = pa.ListArray.from_arrays([*doc_offsets, len(starts)], intervals)
    yield pa.record_batch([doc_ids[doc_offsets], removed], _REMOVED)


def _merge_intervals(block: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals within each document."""
    # Encode the document index in the high 32 bits so that one sweep merges the intervals of all documents.
    doc_ids, doc_indices = np.unique(block[0], return_inverse=True)
    positions = (doc_indices << 32) + block[1]
    starts = np.sort(positions)
    ends = np.sort(positions + block[2])
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    return np.array([doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends - starts])


def _pack_into_buckets(
    block: np.ndarray,
    indices: np.ndarray,
    partition_keys: np.ndarray,
    kind: str,
    bucket: int,
    fan_out: int,
) -> pa.RecordBatch:
    """Hash-partition the entries at ``indices`` into child buckets of ``bucket`` and serialize each as a pack."""
    # Each bucket rehashes with a different odd multiplier so that its keys spread evenly over its children.
    hashed_keys = partition_keys[indices].view(np.uint64) * np.uint64(
        pow(OTHER_BASE, bucket + 1, 2**64)
    )
    child_buckets = ((hashed_keys >> 32) * np.uint64(fan_out) >> 32).astype(
        np.min_scalar_type(fan_out)
    )
    order = np.argsort(child_buckets, kind="stable")
    bucket_starts = find_run_starts(child_buckets[order])
    parts = (
        block.take(part, axis=1) for part in np.split(indices[order], bucket_starts[1:])
    )
    positions, values = zip(
        *[
            (pack_integers(np.diff(part[:2], prepend=0)), part[2].tobytes())
            for part in parts
        ]
    )
    bucket_ids = (
        bucket * fan_out + 1 + child_buckets[order[bucket_starts]].astype(np.int64)
    )
    return pa.record_batch(
        [bucket_ids, [kind] * len(bucket_ids), list(positions), list(values)], _PACKS
    )


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    rows = zip(
        texts.is_valid().to_pylist(), iter_text_bytes(texts), removed.to_pylist()
    )
    return pa.array(
        [
            _remove_intervals(text, intervals) if is_valid else (None, 0, 0)
            for is_valid, text, intervals in rows
        ],
        _CUT,
    )


def _remove_intervals(text: bytes, intervals: list[dict]) -> tuple[bytes, int, int]:
    word_starts = np.flatnonzero(
        np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True)
    )[::2]
    num_words = len(word_starts)
    offsets = np.append(word_starts, len(text))
    segments, position, num_removed = [], 0, 0
    for interval in intervals:
        start = min(interval["first_word"], num_words)
        end = min(interval["end_word"], num_words)
        segments.append(text[position : offsets[start]])
        position = offsets[end]
        num_removed = num_removed + end - start
    return b"".join([*segments, text[position:]]), num_words, num_removed
