"""A MurmurHash3 implementation that matches Spark ML's ``FeatureHasher``.

Spark SQL's ``hash`` is not a substitute: they agree only when the byte length is a multiple of 4.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = 42

# The published constants of MurmurHash3 x86-32.
_BLOCK_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
_BLOCK_OFFSET = 0xE6546B64
_FINALIZER_STEPS = ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1))

# Once at most this many strings remain, a scalar loop is faster than vectorised operations.
_SCALAR_FALLBACK_THRESHOLD = 32


def _rotate_left[Words: (int, np.ndarray)](words: Words, bits: int) -> Words:
    return (words << bits) | (words >> (32 - bits))


def _mix_block[Words: (int, np.ndarray)](state: Words, words: Words) -> Words:
    return (_rotate_left(state ^ words, 13) * 5 + _BLOCK_OFFSET) & 0xFFFFFFFF


def murmur3(texts: pa.Array) -> pa.Array:
    """Return the signed 32-bit MurmurHash3 of each string's UTF-8 bytes. Nulls are not allowed."""
    texts = texts.cast(pa.binary())
    sizes = pc.binary_length(texts).to_numpy()
    n_blocks, tail_sizes = np.divmod(sizes, 4)
    # Zero-pad each string's tail, even an empty one, to align all strings to 32-bit words.
    padding = pa.array([bytes(4 - size) for size in range(4)]).take(tail_sizes)
    padded = pc.binary_join_element_wise(texts, padding, b"")
    words = np.frombuffer(
        padded.buffers()[2] or b"", "<u4", count=n_blocks.sum() + len(texts)
    )
    words = _rotate_left(words * _BLOCK_MULTIPLIERS[0], 15) * _BLOCK_MULTIPLIERS[1]

    tail_offsets = np.cumsum(n_blocks + 1) - 1
    state = np.full(len(texts), _SEED, np.uint32)
    cursors = tail_offsets - n_blocks
    active = np.flatnonzero(n_blocks)
    while len(active) > _SCALAR_FALLBACK_THRESHOLD:
        state[active] = _mix_block(state[active], words[cursors[active]])
        cursors[active] += 1
        active = active[cursors[active] < tail_offsets[active]]
    for i in active:
        state[i] = reduce(
            _mix_block, words[cursors[i] : tail_offsets[i]].tolist(), int(state[i])
        )

    state ^= words[tail_offsets] ^ sizes.astype(np.uint32)
    for shift, factor in _FINALIZER_STEPS:
        state = (state ^ (state >> shift)) * factor
    return pa.array(state.view(np.int32))


def term_indexes(terms: Sequence[str], num_features: int) -> np.ndarray:
    """Return the hashed feature indexes for a small list of terms."""
    return (
        murmur3(pa.array(terms, pa.string())).to_numpy().astype(np.int64) % num_features
    )
