"""Helpers for adding derived columns to a corpus while preserving its existing columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    shiftright,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of 64-bit words in the Bloom filter, one per row. Caps the broadcast size at 64 MB.
_FILTER_WORDS = 1 << 22


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once per row and add the fields in ``field_names`` as top-level columns."""
    temp_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``join_key``, and derive columns with ``transform``.

    ``transform`` receives the joined DataFrame and a struct of the non-key lookup columns, which is
    null for unmatched rows. The join is null-safe. Spark broadcasts ``lookup_df`` only if its measured
    size is small, and otherwise splits skewed keys in ``df`` across multiple tasks.
    """
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_facts")
    nested_df = lookup_df.select(
        col(join_key).alias(key_col),
        F.struct(*lookup_df.drop(join_key).columns).alias(struct_col),
    )
    joined_df = df.join(nested_df, col(join_key).eqNullSafe(col(key_col)), "left")
    return transform(joined_df, col(struct_col)).drop(key_col, struct_col)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join for a build side that grows with the corpus.

    Without the hint, Spark would broadcast it while its compressed size is small, then switch to a
    sort-merge join that sorts the larger side.
    """
    return df.hint("shuffle_hash")


def select_non_null_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` where both are non-null. Only these rows count toward corpus-wide statistics."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    ).dropna()


def prefilter_by_join_key(
    df: DataFrame, keys_df: DataFrame, join_key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys_df`` on the integer ``join_key``.

    The split does not shuffle ``df``, and a later join only needs to shuffle the possible matches.
    It uses a fixed-size Bloom filter, so the false positive rate grows beyond roughly a hundred
    million keys, but there are no false negatives.
    """
    key_hash = xxhash64(col(join_key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    index_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom_filter_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    probed_df = df.join(
        broadcast(bloom_filter_df), word_index == col(index_col), "left"
    )
    might_match = coalesce(col(bits_col).bitwiseAND(bit_mask) != 0, lit(False))
    return probed_df.filter(might_match).drop(index_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(index_col, bits_col)
