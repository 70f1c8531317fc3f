"""Source mixing: upsample and downsample documents to match target source weights.

The corpus is scanned twice, once to compute source sizes and once to emit the copies. Per-source data
is never collected to the driver, so this scales to high-cardinality sources such as web hosts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from watchweir.llm.columns import join_lookup, word_count
from watchweir.operators.running import RunningSum, with_running
from watchweir.workspace import materialize

# Takes ``(source, source_size)`` and adds each source's ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. The ``None`` key matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed_sources = sources.withColumns(
            {"is_null": col("source").isNull(), "one": lit(1)}
        )
        ranked_sources = with_running(
            keyed_sources, ["one"], ["is_null", "source"], place=RunningSum("one")
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_sources.select(
            *sources.columns,
            get(lit([float(weight) for weight in weights]), weight_index).alias(
                "weight"
            ),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    source_col: str = "source",
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies``.

    ``budget`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_rate`` times the source size; the excess is redistributed, or left unused if every source is capped.
    With ``rate = target / source_size``, a document gets ``floor(rate)`` copies, plus one with probability
    ``rate - floor(rate)``. Sampling hashes ``seed`` and ``doc_id``, so reruns and task retries are deterministic.

    A null source is treated as a separate source, and a null or empty text has size 0. A source with no
    words or no positive weight gets target 0 and no copies. Long texts are counted without truncation.
    Duplicate rows are counted separately and sampled identically; rows with a null ID are sampled by
    a hash of their text. Empty input gives empty output.
    Other columns are preserved, except that output columns overwrite any of the same name.
    """
    if budget < 0 or not 0 < max_rate < math.inf:
        raise ValueError(
            "The budget must not be negative, and the highest rate must be positive and finite"
        )
    doc_sizes = docs.select(col(source_col).alias("source"), word_count().alias("size"))
    sources = materialize(
        weight_fn(
            materialize(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    target = least(
        max_rate * col("source_size"),
        _solve_words_per_weight(sources, budget, max_rate) * _non_negative_weight(),
    )
    targets = sources.select(
        col("source").alias(source_col), "source_size", target.alias("target")
    )

    def add_copies(df: DataFrame, lookup: Column) -> DataFrame:
        rate = least(
            coalesce(try_divide(lookup["target"], lookup["source_size"]), lit(0.0)),
            lit(max_rate),
        )
        copies = floor(rate) + (_uniform(seed) < rate - floor(rate)).cast("long")
        return df.withColumns(
            {
                "size": word_count(),
                "source_size": lookup["source_size"],
                "target": lookup["target"],
                "copies": copies,
            }
        )

    return join_lookup(docs, targets, source_col, add_copies)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_docs = mix_plan.filter(col("copies") > 0)
    return sampled_docs.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_rate: float
) -> float:
    """Return the words allocated per unit of weight after redistributing the excess from capped sources.

    Uses water-filling: the value never decreases, so every iteration but the last caps at least one more source.
    """
    capacity = max_rate * col("source_size")
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = words_per_weight * _non_negative_weight() < capacity
        totals = sources.agg(
            count_if(is_uncapped).alias("open_sources"),
            F.sum(when(is_uncapped, _non_negative_weight())).alias("open_weight"),
            F.sum("source_size").alias("all_words"),
            F.sum(when(~is_uncapped, col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
        ).first()
        if not totals.open_weight or totals.open_sources == prev_uncapped_count:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget * totals.all_words - max_rate * totals.full_words)
            / totals.open_weight,
        )
        prev_uncapped_count = totals.open_sources


def _non_negative_weight() -> Column:
    return greatest(col("weight").cast("double"), lit(0.0))


def _uniform(seed: int) -> Column:
    doc_hash = xxhash64(
        lit("mix"), lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
    )
    return shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)
