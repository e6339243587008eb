"""Read text logs as raw lines or typed rows, and extract their first N lines."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from clickloom.operators.joins import lookup_join
from clickloom.operators.ordering import preceding_rows_window
from clickloom.operators.parsing import parse_lines
from clickloom.runtime.session import get_total_cores, session_setting
from clickloom.runtime.storage import checkpoint_df, qualify_path, replace_output
from clickloom.schema import CLICK_SCHEMA


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the files under ``path`` into a ``line`` column, split on LF, CRLF or CR by default."""
    return spark.read.schema("line string").text(path, lineSep=line_sep)


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``file_name``, ``split`` (byte offset) and ``tick`` (row ID) to ``read_lines`` output.

    ``tick`` is consecutive within a split, so (split, tick) gives the line order within a file.
    """
    return lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS tick",
        "line",
    )


def read_click_log(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    schema: StructType = CLICK_SCHEMA,
    keep_line: bool = False,
    line_sep: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Permissively parse headerless delimited files into typed rows, without schema inference.

    ``numbered`` adds the ``line_no`` column from ``read_head_lines``, required for a random split.
    """
    passthrough_cols = ["line_no"] * numbered + ["line"] * keep_line
    if numbered:
        return parse_lines(
            read_head_lines(spark, path, math.inf, line_sep),
            sep,
            schema,
            passthrough_cols,
        )
    return parse_lines(read_lines(spark, path, line_sep), sep, schema, passthrough_cols)


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits stable as the executor count changes."""
    conf_key = "spark.sql.files.minPartitionNum"
    return session_setting(
        spark, conf_key, spark.conf.get(conf_key, None) or str(get_total_cores(spark))
    )


def read_head_lines(
    spark: SparkSession, path: str, limit: float, line_sep: str | None = "\n"
) -> DataFrame:
    """Read the first ``limit`` lines under ``path``, in file name order, and add ``line_no``.

    Counts the lines per split over a growing set of files until the limit is reached. The counts
    give each split's line offset, and a second scan keeps the splits that start within the limit.
    The line text is never shuffled.
    """
    split_keys = ["file_name", "split"]
    raw_lines = read_lines(spark, path, line_sep)
    with fixed_file_splits(spark):
        for file_filter in (
            _iter_expanding_file_filters(spark, path) if limit < math.inf else ["true"]
        ):
            lines = with_line_positions(raw_lines.filter(file_filter))
            split_sizes = checkpoint_df(
                lines.groupBy(*split_keys).agg(
                    count("*").alias("size"), F.min("tick").alias("first")
                )
            )
            n_splits, n_lines = split_sizes.selectExpr(
                "count(*)", "coalesce(sum(size), 0)"
            ).first()
            if n_lines >= limit:
                break
        # This global window sorts only one row per split, the same list Spark plans the scan from.
        line_offset = coalesce(
            F.sum("size").over(preceding_rows_window([], *split_keys)), lit(0)
        )
        selected_splits = split_sizes.withColumn("start", line_offset).filter(
            col("start") < limit
        )
        numbered_lines = lookup_join(
            lines, selected_splits, split_keys, "inner", "tick", n_splits
        ).selectExpr("start + tick - first + 1 AS line_no", "line")
        return checkpoint_df(numbered_lines.filter(col("line_no") <= limit))


def _iter_expanding_file_filters(spark: SparkSession, path: str) -> Iterator[Column]:
    """Yield filters for the first 1, 8, 64, ... files, then all. Spark prunes unmatched files."""
    file_path = col("_metadata.file_path")
    sorted_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .select(file_path)
        .orderBy("file_path")
    )
    n_files = 1
    while last_file := sorted_paths.offset(n_files - 1).first():
        yield file_path <= last_file.file_path
        n_files *= 8
    yield lit(True)


def write_lines(
    lines: DataFrame, destination: str, folders: Sequence[str] = ()
) -> None:
    """Write the ``line`` column as plain text, overwriting any previous output.

    The output is partitioned by the columns in ``folders``. Part files follow the DataFrame's
    partition order, and each is sorted by ``line_no`` if that column exists.
    """
    if "line_no" in lines.columns:
        lines = lines.sortWithinPartitions(*folders, "line_no")
    writer = lines.select(*folders, "line").write.partitionBy(*folders).format("text")
    replace_output(lines.sparkSession, writer, destination)


def write_head_lines(
    spark: SparkSession, source: str, destination: str, limit: int
) -> None:
    """Copy the first ``limit`` lines of ``source``, unchanged and in order, via ``write_lines``."""
    shorter, longer = sorted(
        f"{qualify_path(spark, path)}/" for path in (source, destination)
    )
    if longer.startswith(shorter.rstrip("/") + "/"):
        raise ValueError(
            f"The source {source} and the destination {destination} overlap."
        )
    write_lines(
        read_head_lines(spark, source, limit).repartitionByRange("line_no"), destination
    )
