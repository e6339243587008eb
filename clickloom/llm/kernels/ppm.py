"""Prediction by partial matching over bytes: escape method C with exclusion (Moffat, 1990).

An n-gram is a byte and the ``order`` bytes before it, packed into one big-endian integer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from clickloom.llm.kernels.runs import reduce_segments, sizes_to_offsets
from clickloom.llm.kernels.words import sliding_int64_view

# This byte never occurs in UTF-8. It pads the contexts at the start of a text and is never encoded.
_START_BYTE = 0xFF
_CHUNK_SIZE = 2**20


class _ContextLevel(NamedTuple):
    """Next-byte statistics for all contexts of one length."""

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    escapes: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in each context.
    excluded: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from the counts of its distinct n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels = {}
        for length in range(order, -1, -1):
            contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
            suffixes, suffix_idx = np.unique(
                grams & (256**length - 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            self._levels[length] = _ContextLevel(
                grams=pd.Index(grams),
                counts=counts,
                contexts=pd.Index(contexts),
                totals=np.bincount(context_idx, counts),
                escapes=np.bincount(context_idx),
                excluded=np.bincount(context_idx, suffix_counts[suffix_idx]),
            )
            grams, counts = suffixes, suffix_counts

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        probs = np.ones(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in self._levels.items():
            suffixes = grams[pending] & (256 ** (length + 1) - 1)
            context_idx = level.contexts.get_indexer(suffixes >> 8)
            gram_idx = level.grams.get_indexer(suffixes)
            weight = np.where(
                gram_idx >= 0, level.counts[gram_idx], level.escapes[context_idx]
            )
            has_context = context_idx >= 0
            matched = pending[has_context]
            context_idx = context_idx[has_context]
            denominator = (
                level.totals[context_idx]
                + level.escapes[context_idx]
                - excluded[matched]
            )
            probs[matched] *= weight[has_context] / denominator
            excluded[matched] = level.excluded[context_idx]
            pending = pending[gram_idx < 0]
        probs[pending] /= 256 - len(self._levels[0].grams)
        return -np.log2(probs)


def _byte_windows(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Pad each text with ``order`` start bytes and return the 8-byte window ending at each byte."""
    return sliding_int64_view(
        bytes([_START_BYTE] * order).join([bytes(7), *texts]), ">i8"
    )


def extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return one n-gram for every byte of the texts."""
    grams = _byte_windows(texts, order) & (256 ** (order + 1) - 1)
    return grams[grams & 0xFF != _START_BYTE]


def compute_code_lengths(
    trees: Sequence[ContextTree], texts: Sequence[bytes], order: int
) -> np.ndarray:
    """Return the code length in bits of each text (column) under each tree (row)."""
    windows = _byte_windows(texts, order)

    def compute_chunk_bits(low: int, high: int) -> np.ndarray:
        gram_idx, grams = pd.factorize(
            windows[low:high] & (256 ** (order + 1) - 1), size_hint=2**16
        )
        bits = np.stack([tree.bits(grams) for tree in trees]) * (
            grams & 0xFF != _START_BYTE
        )
        return bits.take(gram_idx, axis=1)

    offsets = sizes_to_offsets([order + len(text) for text in texts])
    return reduce_segments(
        np.add,
        np.zeros((len(trees), len(texts))),
        offsets,
        compute_chunk_bits,
        _CHUNK_SIZE,
    )
