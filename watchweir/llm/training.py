"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from watchweir.llm.columns import select_non_null_texts
from watchweir.operators.rows import union_all
from watchweir.workspace import materialize


class TrainingSample(NamedTuple):
    """Sampled ``(doc_id, text, label, draw)`` rows and the logit offset that corrects for class balancing."""

    rows: DataFrame
    logit_shift: float


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> TrainingSample:
    """Sample at most ``rows_per_class`` documents, with their full text, for each of the labels 0 and 1.

    ``labels`` has columns ``(doc_id, label)``. Sampling uses ``draw``, a hash of the id scaled to [0, 1),
    so it is independent of partitioning. Null or non-binary labels, ids with conflicting labels, and
    documents with a null id or text are excluded. Duplicate rows count once.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter(col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sample_key = shiftrightunsigned(xxhash64(lit("sample"), "doc_id"), 11) / float(
        2**53
    )
    doc_labels = doc_labels.filter(col("label") == col("highest")).select(
        "doc_id", "label", sample_key.alias("draw")
    )
    eligible = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    class_counts = dict(eligible.groupBy("label").count().collect())
    rates = [min(1.0, rows_per_class / class_counts.get(label, 1)) for label in (0, 1)]
    sampled = union_all(
        eligible.filter((col("label") == label) & (col("draw") < rate))
        .orderBy("draw", "doc_id")
        .limit(rows_per_class)
        for label, rate in enumerate(rates)
    )
    return TrainingSample(
        select_non_null_texts(docs).join(broadcast(sampled), "doc_id").distinct(),
        math.log(rates[0] / rates[1]),
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
