"""MinHash signatures, Bayesian pruning of candidate pairs, and exact Jaccard similarity."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from clickloom.llm.kernels.runs import reduce_segments, offsets_to_segment_ids
from clickloom.llm.kernels.words import mix64

# Number of MinHash values compared between evaluations of the posterior.
HASHES_PER_ROUND = 32
_CHUNK_SIZE = 2**12
_WORDS_PER_BATCH = 2**19


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures with ``n_hashes`` permutations, one row per text."""
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full((n_hashes, len(offsets) - 1), 2**32 - 1, np.uint32)
    buffer = np.empty((n_hashes, min(_CHUNK_SIZE, len(values))), np.uint32)

    def permute_chunk(low: int, high: int) -> np.ndarray:
        return np.multiply(
            multipliers[:, None], values[low:high], out=buffer[:, : high - low]
        )

    return np.ascontiguousarray(
        reduce_segments(np.minimum, min_hashes, offsets, permute_chunk, _CHUNK_SIZE).T
    )


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature to one key per LSH band, salted so that different bands' keys differ."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) << 32
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def min_matches_by_round(
    n_hashes: int, threshold: float, tolerance: float
) -> dict[int, int]:
    """Map each round's cumulative hash count to the matches a pair needs to avoid pruning.

    Under a uniform prior, the similarity after m matches among n hashes has the posterior
    Beta(m + 1, n - m + 1). Its mass above t equals the probability of at most m successes in n + 1
    trials with success probability t (Satuluri and Parthasarathy, 2012).
    """
    min_matches = {}
    for n_compared in [*range(HASHES_PER_ROUND, n_hashes, HASHES_PER_ROUND), n_hashes]:
        binomial_pmf = [
            math.comb(n_compared + 1, k)
            * threshold**k
            * (1 - threshold) ** (n_compared + 1 - k)
            for k in range(n_compared)
        ]
        min_matches[n_compared] = int(
            np.searchsorted(np.cumsum(binomial_pmf), tolerance)
        )
    return min_matches


def prune_candidates(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Return the pairs of text indices that pass every round of ``min_matches_by_round``."""
    matches, start = np.zeros(len(pairs), np.int64), 0
    for end, required in min_matches.items():
        values = signatures[:, start:end]
        matches += np.count_nonzero(values[pairs[:, 0]] == values[pairs[:, 1]], axis=1)
        pairs = pairs[matches >= required]
        matches = matches[matches >= required]
        start = end
    return pairs


def shingle_memberships(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles and, as two index arrays, the distinct (text, shingle) pairs."""
    codes, distinct = pd.factorize(shingles)
    return distinct, *np.divmod(
        pd.unique(offsets_to_segment_ids(offsets) * len(distinct) + codes),
        len(distinct),
    )


def match_consensus(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[int, np.ndarray]:
    """Return a hash of the consensus set and a mask of the texts that match it.

    The consensus set holds the shingles found in more than half of the texts. A match requires a
    Jaccard similarity of at least ``threshold``.
    """
    distinct, text_idx, shingle_idx = shingle_memberships(shingles, offsets)
    in_consensus = 2 * np.bincount(shingle_idx) > len(offsets) - 1
    intersection = np.bincount(
        text_idx[in_consensus[shingle_idx]], minlength=len(offsets) - 1
    )
    union = np.bincount(text_idx) + in_consensus.sum() - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    return int(distinct[in_consensus].view(np.int64).sum()), is_similar


class ShingleSets:
    """Shingle sets for a bounded group of texts, stored as bitsets over their shared shingles."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        _, text_idx, shingle_idx = shingle_memberships(shingles, offsets)
        is_shared = np.bincount(shingle_idx) > 1
        self._sizes = np.bincount(text_idx)
        text_idx = text_idx[is_shared[shingle_idx]]
        column = np.cumsum(is_shared)[shingle_idx[is_shared[shingle_idx]]] - 1
        self._bits = np.zeros((len(self._sizes), is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = text_idx * self._bits.shape[1] + (column >> 6)
        bit = (column & 63).astype(np.uint64)
        np.add.at(self._bits.reshape(-1), flat_idx, np.uint64(1) << bit)

    def similar(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the pairs with Jaccard similarity >= ``threshold``, using integer arithmetic."""
        intersection = np.zeros(len(pairs), np.int64)
        batch_size = _WORDS_PER_BATCH // self._bits.shape[1] + 1
        for low in range(0, len(pairs), batch_size):
            left, right = self._bits[pairs[low : low + batch_size].T]
            intersection[low : low + batch_size] = np.bitwise_count(left & right).sum(
                axis=1
            )
        union = self._sizes[pairs].sum(axis=1) - intersection
        return pairs[
            intersection * threshold.denominator >= union * threshold.numerator
        ]


def find_component_roots(n_texts: int, pairs: np.ndarray) -> np.ndarray:
    """Return the lowest index in each text's connected component, for a bounded group of texts."""
    root = np.arange(n_texts)
    while len(pairs):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return root
