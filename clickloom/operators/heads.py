"""Select exact, ordered prefixes of logs stored as rows of ``file_id``, ``line_id`` and ``line``.

Lines are first counted per chunk (one file and one id range) using only the id columns. This gives
each chunk's start offset, so chunks past the limit are pruned before any text is shuffled and the
rest go directly to their target partition. Lines are ordered within and across output partitions.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, unix_micros

from clickloom.operators.joins import lookup_join
from clickloom.operators.ordering import (
    RANGE_COL,
    preceding_rows_window,
    with_prefix_sums,
    with_range_id,
)
from clickloom.runtime.session import get_shuffle_partitions
from clickloom.runtime.storage import checkpoint_df

_CHUNK = ["file_id", "id_range"]

# Minimum lines per partition, to avoid tiny tasks and small files.
_MIN_LINES_PER_PART = 20_000


def head_of_each_file(lines: DataFrame, count: int) -> DataFrame:
    """Return each file's first ``count`` lines by ``line_id``, with a 1-based ``line_no``."""
    bucketed = _with_id_range(lines)
    start = coalesce(
        F.sum("count").over(preceding_rows_window(["file_id"], "id_range")), lit(0)
    )
    chunks = bucketed.groupBy(_CHUNK).count().withColumn("start", start)
    head_chunks = checkpoint_df(chunks.filter(col("start") < count))
    numbered = _number_and_order_lines(
        bucketed, with_prefix_sums(head_chunks, [], ["file_id", "start"], ["count"])
    )
    return numbered.filter(col("line_no") <= count)


def head_of_concatenated_files(
    lines: DataFrame, uploads: DataFrame, percent: int
) -> DataFrame:
    """Return the first ``percent`` of the concatenated uploads, rounded up, with a ``line_no``.

    Uploads are ordered by ``uploaded_at``, then ``file_id``. Lines of unknown uploads are ignored.
    """
    bucketed = _with_id_range(lines)
    upload_times = uploads.select(
        "file_id", unix_micros("uploaded_at").alias("uploaded")
    )
    chunks = checkpoint_df(
        bucketed.groupBy(_CHUNK).count().join(upload_times, "file_id")
    )
    limit = percent_of(chunks.agg(F.sum("count")).first()[0] or 0, percent)
    chunk_offsets = with_prefix_sums(chunks, [], ["uploaded", *_CHUNK], ["count"])
    head_chunks = chunk_offsets.withColumn("start", col("count_before")).filter(
        col("start") < limit
    )
    return _number_and_order_lines(bucketed, head_chunks).filter(
        col("line_no") <= limit
    )


def percent_of(total: int, percent: int) -> int:
    """Return the given percentage of ``total``, rounded up."""
    return (total * percent + 99) // 100


def _with_id_range(lines: DataFrame) -> DataFrame:
    return with_range_id(lines, "line_id").withColumnRenamed(RANGE_COL, "id_range")


def _number_and_order_lines(bucketed: DataFrame, chunks: DataFrame) -> DataFrame:
    """Number each chunk's lines from its ``start`` offset and partition by ``count_before``."""
    chunks = checkpoint_df(chunks)
    n_chunks, n_lines = chunks.selectExpr("count(*)", "coalesce(sum(count), 1)").first()
    n_partitions = min(
        get_shuffle_partitions(bucketed.sparkSession),
        math.ceil(n_lines / _MIN_LINES_PER_PART),
    )
    partition_id = expr(
        f"int(count_before div {math.ceil(n_lines / n_partitions)}) AS part"
    )
    chunk_partitions = chunks.select(*_CHUNK, "start", partition_id)
    chunk_line_no = row_number().over(
        Window.partitionBy("part", *_CHUNK).orderBy("line_id")
    )
    return (
        lookup_join(bucketed, chunk_partitions, _CHUNK, "inner", "line_id", n_chunks)
        .repartitionById(n_partitions, "part")
        .withColumn("line_no", col("start") + chunk_line_no)
        .drop("id_range", "start", "part")
    )
