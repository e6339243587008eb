"""An FM-index over the words of one shard of texts (Ferragina and Manzini, 2000)."""

import numpy as np
import pandas as pd

from clickloom.llm.kernels.runs import pad_segments, concat_ranges

# Suffix array sampling interval. Locating an occurrence takes fewer steps than this.
_SAMPLE_RATE = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling.

    Zero separates texts and must be the last symbol. Earlier separators sort before later ones, so
    no comparison crosses a text boundary. Only suffixes that are still tied are re-sorted.
    """
    size = len(symbols)
    separators = np.flatnonzero(symbols == 0)
    codes = symbols.astype(np.int64) + len(separators)
    codes[separators] = np.arange(len(separators))
    bits = max(int(codes.max()).bit_length(), 1)
    prefix_len = min(63 // bits, size)
    keys = codes.copy()
    for shift in range(1, prefix_len):
        keys <<= bits
        keys[:-shift] |= codes[shift:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._ones_before = np.cumulative_sum(
            counts, dtype=np.int64, include_initial=True
        )
        self.n_zeros = len(bits) - self._ones_before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of ones before it)."""
        word_idx = positions >> 6
        word = self._words[word_idx]
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return word & mask != 0, self._ones_before[word_idx] + np.bitwise_count(
            word & (mask - 1)
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    The leaves are in symbol order, so descending from a position yields the number of smaller
    symbols plus the symbol's rank. This is the LF mapping of the Burrows-Wheeler transform.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_one))
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )

    def last_to_first(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows`` for ``symbols``, defaulting to the stored symbols."""
        for level, bits in enumerate(self._levels):
            stored_bits, ranks = bits.read(rows)
            is_one = stored_bits if symbols is None else symbols >> level & 1
            rows = np.where(is_one, bits.n_zeros + ranks, rows - ranks)
        return rows


class FmIndex:
    """A phrase search index built from the word hashes and offsets of a set of texts."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        codes, vocabulary = pd.factorize(hashes)
        symbols, self._separators = pad_segments(codes.astype(np.int32) + 1, offsets, 1)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        # Also sample the start of every text, so LF steps never reach a separator.
        is_sampled = (suffix_array % _SAMPLE_RATE == 0) | (bwt == 0)
        self._vocabulary = pd.Index(vocabulary)
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of the non-empty phrases ``hashes[start:start + size]``.

        Returns each match's phrase index and the position of its first word in the indexed words.
        """
        low, high = self._backward_search(
            self._vocabulary.get_indexer(hashes) + 1, starts, sizes
        )
        positions = self._locate(concat_ranges(low, high - low))
        phrase_ids = np.repeat(np.arange(len(starts)), high - low)
        return phrase_ids, positions - np.searchsorted(self._separators, positions)

    def _backward_search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        cursors = starts + sizes - 1
        while len(active):
            # Out-of-vocabulary words map to symbol zero, which empties the range.
            new_bounds = self._tree.last_to_first(
                bounds[:, active], symbols[cursors]
            ) * (symbols[cursors] > 0)
            bounds[:, active] = new_bounds
            is_active = (new_bounds[0] < new_bounds[1]) & (cursors > starts[active])
            active = active[is_active]
            cursors = cursors[is_active] - 1
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_idx = self._is_sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._tree.last_to_first(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions
