"""Vectorised tokenization of UTF-8 texts, and hashing of words and word shingles."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clickloom.llm.kernels.runs import sizes_to_offsets, pad_segments, concat_ranges

# Tables for ``bytes.translate`` that map word delimiters to zero.
# Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z are lowercased.
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()
# Words are delimited by ASCII spaces and control characters, and keep their punctuation.
WHITESPACE_TABLE = bytes(b if b > 32 else 0 for b in range(256))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts as flat arrays. Positions are byte offsets into one buffer."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = (values ^ (values >> 30)) * _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def sliding_int64_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of the 64-bit integer starting at each byte except the last seven."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    windows = sliding_int64_view(data, "<u8")
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_word_idx = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    extra_blocks = (
        windows[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(extra_blocks) + offsets.astype(np.uint64)))
    return hashes


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` with one of the translation tables above and hash each word to 64 bits."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
    hashes = _hash_words(data, starts, ends - starts)
    return TokenizedTexts(
        hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


def hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, and each text's offsets into them.

    A text with fewer words, or none, produces a single shingle.
    """
    hashes, padded_offsets = pad_segments(words.hashes, words.offsets, width)
    n_windows = len(hashes) - width + 1
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += hashes[shift : shift + n_windows]
    counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    return mix64(
        window_hashes[concat_ranges(padded_offsets[:-1] + width, counts)]
    ), sizes_to_offsets(counts)
