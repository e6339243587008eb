"""Spark utilities shared by the operators: batched text processing and skew-aware joins."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickloom.runtime.session import get_shuffle_partitions

# Approximate bytes of text per kernel call, to keep intermediate arrays small.
SLICE_BYTES = 2**21
_KEYS_PER_FLUSH = 2**22
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def pack_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and the input row, nested in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_row(packed_df: DataFrame, *names: str) -> DataFrame:
    """Flatten the ``row`` struct and add the named columns, replacing any with the same name."""
    temp_col = f"added_{uuid.uuid4().hex}"
    flat_df = packed_df.select("row.*", F.struct(*names).alias(temp_col))
    return flat_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


class _PickleByValue:
    """Wrapper that serializes an object along with its class and unpickles as that object."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_batch_slices(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[list[list]]:
    """Yield an Arrow batch's columns as lists, in slices of about ``SLICE_BYTES`` of text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes, strict=True):
        yield [column.slice(start, size).to_pylist() for column in (texts, *extra_cols)]


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to two slices instead of 64 MB, unless the session sets its own limit.

    Several copies of each batch are held off-heap, which executor heap sizing does not cover.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))


def annotate(
    docs: DataFrame, kernel: Callable[..., Sequence], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the ``schema`` columns returned by ``kernel(texts, *extra_cols)``, without a shuffle."""
    _set_default_arrow_batch_size(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for inputs in iter_batch_slices(*columns):
            results = zip(kernel(*inputs), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Wrap the UDF in a generator so it runs once even if its result is both filtered and selected.
    return unpack_row(
        pack_row(docs, inline(array(apply_kernel(utf8_bytes(), *extra_cols)))),
        *struct.names,
    )


def partial_counts(
    docs: DataFrame, extract_keys: Callable[..., np.ndarray], *extra_cols: Column | str
) -> DataFrame:
    """Return partial counts (key, n) of the long keys from ``extract_keys(texts, *extra_cols)``.

    Millions of occurrences are aggregated map-side before any row is emitted. Sum ``n`` by key to
    get the totals.
    """
    _set_default_arrow_batch_size(docs.sparkSession)

    def count_keys(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.table({"key": keys, "n": counts}).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for inputs in iter_batch_slices(*batch.columns):
                buffer.append(extract_keys(*inputs))
                if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                    yield from count_keys(buffer)
                    buffer = []
        if buffer:
            yield from count_keys(buffer)

    return docs.select(utf8_bytes().alias("text"), *extra_cols).mapInArrow(
        count_partition, "key long, n long"
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    count_col: str,
    salt_by: Column | str,
) -> DataFrame:
    """Join ``df`` to a materialized lookup of scalars with one row per key, handling key skew.

    ``count_col`` is the lookup column holding the number of rows in ``df`` with each key. The
    lookup is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise each key is salted in proportion to its row count, using the hash of ``salt_by``.
    ``how`` must not keep unmatched lookup rows.
    """
    varlen_cols = [
        name for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum((zeroifnull(octet_length(name)) for name in varlen_cols), lit(0))
    stats = lookup.agg(F.sum(row_bytes + 16 * len(lookup.columns)), F.sum(count_col))
    n_bytes, n_rows = stats.fillna(0).first()
    if n_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return df.join(broadcast(lookup), key, how)

    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_salts = greatest(
        ceil(col(count_col) / max(n_rows, 1) * n_partitions), lit(1)
    ).cast("int")
    # Safe to broadcast: fewer than ``n_partitions`` keys can exceed one partition's share of rows.
    hot_keys = lookup.where(n_salts > 1).select(key, n_salts.alias("_salts"))
    salt = pmod(F.hash(salt_by), coalesce("_salts", lit(1)))
    salted_df = (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")
