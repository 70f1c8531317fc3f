"""Shingle sets, MinHash signatures, and pairwise similarity search within one bounded tile of texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from watchweir.llm.hashing import (
    decode_utf8,
    find_run_starts,
    sorted_distinct,
    compute_rolling_hashes,
    hash_words,
)

_HASHES_PER_STEP = 32
_MAX_CELLS_PER_BATCH = 1_000_000


class MinHashPlan(NamedTuple):
    """MinHash LSH parameters; ``min_matches[n]`` is the number of matches a pair needs in its first n hashes."""

    shingle_words: int
    threshold: float
    band_rows: int
    multipliers: np.ndarray
    min_matches: dict[int, int]

    @staticmethod
    def of(shingle_words: int, threshold: float, tolerance: float) -> MinHashPlan:
        """Build a plan with enough bands to keep the false negative rate at the threshold below ``tolerance``."""
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < tolerance < 1:
            raise ValueError(
                "Shingles need a word, the threshold must lie in (0, 1] and the tolerance in (0, 1)"
            )
        # Use the longest band for which a pair at the threshold still collides with probability about 1/3.
        target_similarity = min(threshold, 0.95)
        band_rows = max(round(math.log(1 / 3, target_similarity)), 1)
        num_hashes = band_rows * math.ceil(
            math.log(tolerance, 1 - target_similarity**band_rows)
        )
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=num_hashes, dtype=np.uint32)
            | 1
        )
        prefix_lengths = [
            *range(_HASHES_PER_STEP, num_hashes, _HASHES_PER_STEP),
            num_hashes,
        ]
        min_matches = {
            length: compute_min_matches(length, target_similarity, tolerance)
            for length in prefix_lengths
        }
        return MinHashPlan(
            shingle_words, threshold, band_rows, multipliers, min_matches
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of the lowercased text; a short text is a single shingle."""
        word_hashes = hash_words(decode_utf8(text).lower().encode().split())
        return sorted_distinct(
            compute_rolling_hashes(
                word_hashes, max(min(self.shingle_words, len(word_hashes)), 1)
            )
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set: its minimum under each hash function."""
        hashes32 = (shingles >> 32).astype(np.uint32)
        chunk_size = max(_MAX_CELLS_PER_BATCH // len(self.multipliers) // 8, 1)
        chunks = [
            hashes32[start : start + chunk_size]
            for start in range(0, len(hashes32), chunk_size)
        ]
        return np.minimum.reduce(
            [np.outer(chunk, self.multipliers).min(axis=0) for chunk in chunks]
        )

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH key per band, offset by band index to avoid collisions across bands."""
        keys = compute_rolling_hashes(signature.astype(np.uint64), self.band_rows)[
            :: self.band_rows
        ]
        return (keys + (np.arange(len(keys), dtype=np.uint64) << 40)).view(np.int64)


def compute_min_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``num_hashes`` for which P(similarity >= threshold) is at least ``tolerance``.

    With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above t
    equals the binomial probability of at most m successes in n + 1 trials with success probability t.
    """
    trials, posterior = num_hashes + 1, 0.0
    for matches in range(num_hashes):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if posterior >= tolerance:
            return matches
    return num_hashes


def find_similar_pairs(
    plan: MinHashPlan, texts: Sequence[bytes], pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that meet the Jaccard threshold, among those set in the square ``pair_mask``."""
    shingle_sets = [plan.shingles(text) for text in texts]
    signatures = np.array([plan.signature(shingles) for shingles in shingle_sets])
    has_band_match = np.zeros_like(pair_mask)
    for keys in np.array([plan.band_keys(signature) for signature in signatures]).T:
        has_band_match |= keys[:, None] == keys
    left, right = prune_candidate_pairs(
        signatures, *np.nonzero(has_band_match & pair_mask), plan.min_matches
    )
    if not len(left):
        return left, right
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _intersection_sizes(shingle_sets, left, right)
    is_similar = overlaps / (sizes[left] + sizes[right] - overlaps) >= plan.threshold
    return left[is_similar], right[is_similar]


def similarity_lower_bound(
    shingles: np.ndarray, pivot: np.ndarray, steps: int = 1
) -> float:
    """Return a set's similarity to ``pivot`` with the differences between them counted ``steps`` times.

    ``steps=1`` gives the exact Jaccard similarity. Relative to the pivot, two sets together are missing
    at most the sum of their missing shingles and add at most the sum of their extra shingles, so the
    smaller of their ``steps=2`` values is a lower bound on their similarity to each other.
    """
    overlap = len(np.intersect1d(shingles, pivot, assume_unique=True))
    return (len(pivot) - steps * (len(pivot) - overlap)) / (
        len(pivot) + steps * (len(shingles) - overlap)
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping a pair as soon as it falls below ``min_matches``."""
    matches, start = np.zeros(len(left), np.int64), 0
    for end, required_matches in min_matches.items():
        hashes = signatures[:, start:end].copy()
        for batch in _batch_slices(len(left), _HASHES_PER_STEP):
            matches[batch] += np.count_nonzero(
                hashes[left[batch]] == hashes[right[batch]], axis=1
            )
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        start = end
    return left, right


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes using bitsets over the shingles found in at least two of the paired sets."""
    paired_indices = sorted_distinct(np.concatenate([left, right]))
    shingles = np.sort(
        np.concatenate([shingle_sets[index] for index in paired_indices])
    )
    shared_shingles = shingles[1:][shingles[1:] == shingles[:-1]]
    shared_shingles = shared_shingles[find_run_starts(shared_shingles)]
    bitsets = np.zeros((len(shingle_sets), len(shared_shingles) // 64 + 1), np.uint64)
    for index in paired_indices:
        starts, ends = (
            np.searchsorted(shared_shingles, shingle_sets[index], side)
            for side in ("left", "right")
        )
        is_present = np.zeros(bitsets.shape[1] * 64, bool)
        is_present[starts[starts < ends]] = True
        bitsets[index] = np.packbits(is_present).view(np.uint64)
    overlaps = np.empty(len(left), np.int64)
    for batch in _batch_slices(len(left), bitsets.shape[1]):
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps


def _batch_slices(num_pairs: int, cells_per_pair: int) -> list[slice]:
    batch_size = max(_MAX_CELLS_PER_BATCH // cells_per_pair, 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_pairs, batch_size)
    ]
