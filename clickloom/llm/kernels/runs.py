"""Flat arrays with one segment per text. Segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each segment with ``pad_width`` zeros so that no sliding window spans two segments.

    The same padding follows the last segment, outside the returned offsets.
    """
    padded_offsets = offsets + pad_width * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1] + pad_width, values.dtype)
    padded[concat_ranges(padded_offsets[:-1] + pad_width, np.diff(offsets))] = values
    return padded, padded_offsets


def reduce_segments(
    ufunc: np.ufunc,
    totals: np.ndarray,
    offsets: np.ndarray,
    get_chunk: Callable[[int, int], np.ndarray],
    chunk_size: int,
) -> np.ndarray:
    """Reduce each non-empty segment into its entry on the last axis of ``totals``, in place.

    Each ``get_chunk(low, high)`` call covers at most ``chunk_size`` positions, which bounds memory
    use regardless of text length.
    """
    for low in range(0, offsets[-1], chunk_size):
        high = min(low + chunk_size, offsets[-1])
        first = np.searchsorted(offsets, low, "right") - 1
        last = np.searchsorted(offsets, high)
        segment_starts = np.maximum(offsets[first:last], low) - low
        acc = totals[..., first:last]
        ufunc(
            acc, ufunc.reduceat(get_chunk(low, high), segment_starts, axis=-1), out=acc
        )
    return totals
