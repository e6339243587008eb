"""Remap the indexes of sparse vectors.

Spark ML's ``VectorSlicer`` gives the same result, but scans all selected indexes for each row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def _replace_vector_column(
    batch: pa.RecordBatch,
    column: str,
    size: int,
    offsets: pa.Array,
    indexes: np.ndarray,
    values: pa.Array,
) -> pa.RecordBatch:
    vector_type, _, old_indexes, old_values = batch[column].flatten()
    fields = [
        vector_type,
        pa.array(np.full(len(batch), size, np.int32)),
        pa.ListArray.from_arrays(offsets, indexes.astype(np.int32), old_indexes.type),
        pa.ListArray.from_arrays(offsets, values, old_values.type),
    ]
    vectors = pa.StructArray.from_arrays(fields, type=batch[column].type)
    return batch.set_column(batch.schema.get_field_index(column), column, vectors)


def narrowed(
    column: str, used: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remap each vector index in ``column`` to its position in the ascending array ``used``."""
    index_lookup = pd.Index(used.astype(np.int32))
    for batch in batches:
        _, _, indexes, values = batch[column].flatten()
        new_indexes = index_lookup.get_indexer(indexes.values.to_numpy())
        yield _replace_vector_column(
            batch, column, len(used), indexes.offsets, new_indexes, values.values
        )


def folded(
    column: str, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each vector index in ``column`` modulo ``width``, summing entries that collide."""
    for batch in batches:
        _, _, indexes, values = batch[column].flatten()
        row_starts = np.arange(len(batch) + 1) * width
        keys = (
            np.repeat(row_starts[:-1], np.diff(indexes.offsets))
            + indexes.values.to_numpy() % width
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = pa.array(np.bincount(inverse, values.values.to_numpy()), pa.float64())
        offsets = pa.array(np.searchsorted(keys, row_starts), pa.int32())
        yield _replace_vector_column(batch, column, width, offsets, keys % width, sums)
