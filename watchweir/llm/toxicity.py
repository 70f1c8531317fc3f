"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are lowercased unigrams, bigrams and skip-grams, each hashed to 64 bits. They record presence
only, so an insult has the same weight in a long text as in a short one. Learning rates are
per-coordinate, and L1 regularization drives all but a few weights to exactly zero. Only the non-zero
weights are broadcast, and scoring is a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64

from watchweir.llm.hashing import (
    BASE,
    OTHER_BASE,
    decode_utf8,
    iter_text_bytes,
    find_run_starts,
    sorted_distinct,
    hash_tokens,
)
from watchweir.llm.training import sample_labelled_docs, sigmoid
from watchweir.operators.ranking import top_k
from watchweir.workspace import materialize

# Distance between the tokens of a pair: 1 is a bigram, anything greater is a skip-gram.
_TOKEN_PAIR_DISTANCES = (1, 2, 3)
# Bias feature, present in every text.
_INTERCEPT = np.zeros(1, np.uint64)


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters.

    A feature must occur in at least ``min_documents`` examples to be included. Its value uses additive
    smoothing: a pseudocount of ``smoothing`` toxic texts and a proportional number of clean ones.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 6
    min_documents: int = 2
    smoothing: float = 2.0


class ToxicityModel(NamedTuple):
    """Sparse linear model holding the sorted hashed ``features`` and their non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    offset: float

    def logit(self, text: bytes) -> float:
        """Return the log-odds that a text is toxic."""
        return (
            self.offset
            + self.weights[
                _find_feature_indices(self.features, extract_text_features(text))
            ].sum()
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    settings: FtrlSettings = FtrlSettings(),
    learner_bytes: int = 10_000_000,
    max_weights: int = 200_000,
) -> ToxicityModel:
    """Fit a model on at most ``rows_per_class`` documents per class, drawn by :func:`sample_labelled_docs`.

    The sample has far too many features for one process, so it is hash-partitioned across parallel
    learners with about ``learner_bytes`` of text each. The final model is then fitted on the full sample,
    using only features with a non-zero weight in any learner. These are capped at the top ``max_weights``
    by absolute weight to bound the broadcast size; L1 regularization normally leaves far fewer.
    If there are no toxic examples, every text scores 0.
    """
    sample = sample_labelled_docs(docs, labels, rows_per_class)
    train_df = materialize(sample.rows)
    text_bytes, num_toxic = train_df.agg(
        F.sum(octet_length("text")), F.sum("label")
    ).first()
    if not num_toxic:
        return ToxicityModel(_INTERCEPT, np.zeros(1), -math.inf)
    selected_features = _select_features(
        train_df, text_bytes // learner_bytes + 1, settings, max_weights
    )

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        encoded = [
            _find_feature_indices(selected_features, extract_text_features(text))
            .astype(np.int32)
            .tobytes()
            for text in iter_text_bytes(texts)
        ]
        return pa.array(encoded, pa.binary())

    examples = sorted(
        train_df.select("draw", "label", encode_features("text")).collect()
    )
    feature_sets = [
        selected_features[np.frombuffer(indices, np.int32)]
        for _, _, indices in examples
    ]
    return ToxicityModel(
        *fit_ftrl(feature_sets, [example.label for example in examples], settings),
        sample.logit_shift,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that ``text`` is toxic as the column ``output_col``.

    The score depends only on the text, which is never truncated, so identical texts and duplicate
    rows get the same score. A null or empty text is scored as having no known features, and empty
    input gives empty output. Other columns are preserved, but an existing ``output_col`` is
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        logit = ToxicityModel(*broadcast_model.value).logit
        for texts in batches:
            yield pa.array(
                sigmoid(
                    np.fromiter(
                        map(logit, iter_text_bytes(texts)), np.float64, len(texts)
                    )
                )
            )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the score.
    return docs.withColumn(output_col, score.asNondeterministic()("text"))


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed features of a text in ascending order."""
    token_hashes = hash_tokens(decode_utf8(text).lower().encode(), with_marks=False)
    pair_hashes = [
        token_hashes[:-distance] * np.uint64(BASE)
        + token_hashes[distance:] * np.uint64(OTHER_BASE)
        + np.uint64(distance)
        for distance in _TOKEN_PAIR_DISTANCES
    ]
    return sorted_distinct(np.concatenate([_INTERCEPT, token_hashes, *pair_hashes]))


def fit_ftrl(
    feature_sets: Sequence[np.ndarray], labels: Sequence[int], settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Run online FTRL on :func:`extract_text_features` outputs and return features with their non-zero weights."""
    all_features = np.concatenate(feature_sets)
    all_features.sort()
    shifted = all_features[settings.min_documents - 1 :]
    frequent_features = np.concatenate(
        [_INTERCEPT, shifted[shifted == all_features[: len(shifted)]]]
    )
    features = frequent_features[find_run_starts(frequent_features)]
    examples = [
        (_find_feature_indices(features, feature_set), label)
        for feature_set, label in zip(feature_sets, labels)
    ]
    feature_values = _compute_log_count_ratios(
        examples, len(features), settings.smoothing
    )

    z = np.zeros(len(features))
    n = np.zeros(len(features))
    l1 = np.where(features == _INTERCEPT, 0.0, settings.l1)

    def compute_weights(active: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = z[active] - np.clip(z[active], -l1[active], l1[active])
        return -soft_thresholded / (
            (settings.beta + np.sqrt(n[active])) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for active, label in examples:
            weights = compute_weights(active)
            inputs = feature_values[active]
            n_old = n[active]
            gradient = (sigmoid(np.sum(weights * inputs)) - label) * inputs
            n[active] = n_new = n_old + gradient**2
            z[active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
            )
    weights = compute_weights(slice(None)) * feature_values
    return features[weights != 0], weights[weights != 0]


def _select_features(
    train_df: DataFrame, num_learners: int, settings: FtrlSettings, max_weights: int
) -> np.ndarray:
    def fit_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
        feature_sets = [
            extract_text_features(text) for text in iter_text_bytes(examples["text"])
        ]
        features, weights = fit_ftrl(
            feature_sets, examples["label"].to_pylist(), settings
        )
        return pa.table({"feature": features.view(np.int64), "weight": np.abs(weights)})

    sharded_df = train_df.withColumn(
        "learner", pmod(xxhash64(lit("learner"), "doc_id"), lit(num_learners))
    )
    shard_weights = sharded_df.groupBy("learner").applyInArrow(
        fit_shard, "feature long, weight double"
    )
    weights = shard_weights.groupBy("feature").agg(F.max("weight").alias("weight"))
    top_features = top_k(weights, "weight", ["feature"], max_weights)
    return sorted_distinct(
        np.append(
            _INTERCEPT, top_features.toArrow()["feature"].to_numpy().view(np.uint64)
        )
    )


def _compute_log_count_ratios(
    examples: Sequence[tuple[np.ndarray, int]], num_features: int, smoothing: float
) -> np.ndarray:
    """Return each feature's value when present: its log-count ratio (Wang and Manning, 2012), floored at zero.

    Words that are at least as frequent in clean texts get zero, so padding cannot mask an insult.
    """
    counts = np.zeros((2, num_features))
    for active, label in examples:
        counts[label, active] += 1
    class_counts = np.maximum(counts[:, :1], 1)
    clean_freq, toxic_freq = counts / class_counts + smoothing / class_counts[1]
    return np.concatenate([[1.0], np.maximum(np.log(toxic_freq / clean_freq), 0)[1:]])


def _find_feature_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocabulary``, skipping unknown features."""
    indices = np.searchsorted(vocabulary, features)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == features[in_bounds]]
