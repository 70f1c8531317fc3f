"""Quality scoring with a calibrated two-layer network over random-indexing word vectors pooled per document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from watchweir.llm.hashing import iter_text_bytes
from watchweir.llm.network import MLPClassifier, fit_network
from watchweir.llm.training import sample_labelled_docs, sigmoid
from watchweir.llm.word_vectors import (
    POOLED_WIDTH,
    learn_word_vectors,
    pool_word_vectors,
)


class QualityModel(NamedTuple):
    """Word vectors (a fixed 16 MB), a classifier (``None`` unless training had both classes) and a logit offset."""

    vectors: np.ndarray
    network: MLPClassifier | None
    offset: float


def train_quality(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the classifier on at most ``rows_per_class`` rows of each class.

    ``labels`` has ``(doc_id, label)``, where 1 means good quality; see :func:`sample_labelled_docs` for row selection.
    With no negative examples the model accepts every text, and with only negative examples it accepts none.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    @arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_embed_texts(broadcast_vectors.value, texts)), pa.list_(pa.float64())
        )

    sample = sample_labelled_docs(docs, labels, rows_per_class)
    examples = sample.rows.select(
        "draw", xxhash64("text").alias("tie"), "label", embed("text").alias("inputs")
    )
    examples = examples.toArrow().sort_by([("draw", "ascending"), ("tie", "ascending")])
    inputs = np.asarray(pc.list_flatten(examples["inputs"])).reshape(-1, POOLED_WIDTH)
    has_tokens = inputs.any(axis=1)
    inputs = inputs[has_tokens]
    targets = examples["label"].to_numpy()[has_tokens]
    if targets.all() or not targets.any():
        return QualityModel(vectors, None, np.inf if targets.all() else -np.inf)
    return QualityModel(vectors, fit_network(inputs, targets), sample.logit_shift)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add ``output_col`` with the probability that ``text`` is of good quality, without a shuffle.

    The score depends only on the full, untruncated text, so identical texts and duplicate rows
    get the same score. A null, empty or blank text scores 0, and empty input gives empty output.
    Other columns are preserved, except that an existing ``output_col`` is overwritten.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network
    offset = model.offset

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            inputs = _embed_texts(broadcast_vectors.value, texts)
            # Score row by row, because floating-point rounding in a matrix product depends on the batch shape.
            logits = np.array(
                [network.logits(row)[0] if network else 0.0 for row in inputs]
            )
            yield pa.array(sigmoid(logits + offset) * inputs.any(axis=1))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter on the score.
    return docs.withColumn(output_col, score.asNondeterministic()("text"))


def _embed_texts(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    return np.array(
        [pool_word_vectors(vectors, text) for text in iter_text_bytes(texts)]
    ).reshape(-1, POOLED_WIDTH)
