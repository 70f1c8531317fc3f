"""Vectorized naive Bayes scoring of attack types for one size-bounded block of payloads."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize these functions with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = pa.schema(
    {
        "_payload": pa.binary(),
        "predicted_attack": pa.string(),
        "confidence": pa.float64(),
    }
)

_MATCH_BATCH_SIZE = 100_000


def classify_payloads(
    payloads: pa.Table, model: pa.Table, evidence_scale: float
) -> pa.Table:
    """Predict the most likely class of each ``_payload`` from the model rows for its space-separated ``words``.

    ``evidence_scale`` converts integer evidence to log-likelihood. Ties go to the class that sorts first.
    """
    model = model.sort_by([("word", "ascending"), ("type", "ascending")])
    classes = pc.unique(model["type"]).sort()
    class_idx = pc.index_in(model["type"], classes).to_numpy()
    prior, unseen_log_likelihood, evidence, is_first = (
        model[name].to_numpy() for name in ("prior", "unseen", "evidence", "is_first")
    )
    log_prior = np.log(prior)
    predictions = [PREDICTION_SCHEMA.empty_table()]
    for payload_idx, model_idx in _iter_word_matches(payloads["words"], model["word"]):
        pair_keys = payload_idx * len(classes) + class_idx[model_idx]
        order = np.argsort(pair_keys, kind="stable")
        model_idx, (pair_starts, _) = model_idx[order], _find_runs(pair_keys[order])
        evidence_sums, token_counts = (
            np.add.reduceat(values[model_idx], pair_starts, dtype=np.int64)
            for values in (evidence, is_first)
        )
        # From here on there is one entry per (payload, candidate class) pair.
        payload_idx, model_idx = payload_idx[pair_starts], model_idx[pair_starts]
        payload_starts, candidate_counts = _find_runs(payload_idx)
        in_vocab_counts = np.add.reduceat(token_counts, payload_starts)
        scores = (
            log_prior[model_idx]
            + in_vocab_counts.repeat(candidate_counts)
            * unseen_log_likelihood[model_idx]
            + evidence_sums * evidence_scale
        )
        odds = np.exp(
            scores
            - np.maximum.reduceat(scores, payload_starts).repeat(candidate_counts)
        )
        max_score_idx = np.flatnonzero(odds == 1)
        best_model_idx = model_idx[
            max_score_idx[np.searchsorted(max_score_idx, payload_starts)]
        ]
        confidence = np.where(
            in_vocab_counts == 0,
            prior[best_model_idx],
            1 / np.add.reduceat(odds, payload_starts),
        )
        columns = [
            payloads["_payload"].take(payload_idx[payload_starts]),
            classes.take(class_idx[best_model_idx]),
            confidence,
        ]
        predictions.append(
            pa.table(columns, PREDICTION_SCHEMA.names).cast(PREDICTION_SCHEMA)
        )
    return pa.concat_tables(predictions).combine_chunks()


def _iter_word_matches(
    texts: pa.ChunkedArray, sorted_tokens: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``texts`` and ``sorted_tokens`` for every token match, in ordered batches of whole texts."""
    vocabulary = pc.dictionary_encode(sorted_tokens.combine_chunks())
    token_lists = pc.split_pattern(texts, " ")
    first_rows, row_counts = _find_runs(vocabulary.indices.to_numpy())
    vocab_idx = pc.index_in(pc.list_flatten(token_lists), vocabulary.dictionary)
    text_idx = (
        pc.list_parent_indices(token_lists).filter(vocab_idx.is_valid()).to_numpy()
    )
    token_ids = vocab_idx.drop_null().to_numpy()
    match_counts, (text_starts, _) = row_counts[token_ids], _find_runs(text_idx)
    match_offsets = np.cumsum(match_counts) - match_counts
    batch_starts, _ = _find_runs(match_offsets[text_starts] // _MATCH_BATCH_SIZE)
    for start, end in pairwise([*text_starts[batch_starts], len(text_idx)]):
        batch = slice(start, end)
        row_offsets = (
            first_rows[token_ids[batch]] - match_offsets[batch] + match_offsets[start]
        ).repeat(match_counts[batch])
        yield text_idx[batch].repeat(match_counts[batch]), row_offsets + np.arange(
            len(row_offsets)
        )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))
