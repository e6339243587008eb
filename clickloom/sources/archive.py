"""Restore text files from tables of archived lines, for jobs that need file input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from clickloom.kernels.files import write_text_files
from clickloom.runtime.storage import make_unique_path, make_dirs, qualify_path
from clickloom.sources.text import read_lines, write_lines

# LF is the only line terminator in restored files, so embedded carriage returns are data.
LINE_SEP = "\n"


def restore_log(lines: DataFrame) -> str:
    """Write all lines as text files to a new directory and return its path."""
    output_dir = make_unique_path(lines.sparkSession, "log")
    write_lines(lines, output_dir)
    return output_dir


def restore_uploads(lines: DataFrame) -> str:
    """Like ``restore_log``, but write each upload to its own ``file_id=<id>`` partition."""
    output_dir = make_unique_path(lines.sparkSession, "uploads")
    write_lines(lines, output_dir, folders=["file_id"])
    return output_dir


def sort_lines(lines: DataFrame) -> DataFrame:
    """Range-partition and add a sort key so lines are restored by ``file_id``, then ``line_id``."""
    sort_cols = ("file_id", "line_id")
    return lines.repartitionByRange(*sort_cols).withColumn(
        "line_no", struct(*sort_cols)
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``line`` and ``file_id`` from a directory of uploads partitioned by ``file_id``."""
    lines = read_lines(spark, folder, LINE_SEP)
    file_id = col("file_id") if "file_id" in lines.columns else lit(None)
    return lines.select("line", file_id.cast("bigint").alias("file_id"))


def restore_ledger(lines: DataFrame) -> str:
    """Restore the archived ledger files, lines unchanged, to a new directory; return its path."""
    spark = lines.sparkSession
    output_dir = make_unique_path(spark, "ledger")
    make_dirs(spark, output_dir)
    # Sanitize file names so they are valid, unique, and not treated as hidden or compressed.
    name_expr = r"concat(md5(file_name), '-', left(regexp_replace(file_name, r'[^\w.-]', '_'), 99), '.txt')"
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    write_partition = partial(write_text_files, qualify_path(spark, output_dir))
    sorted_lines.selectExpr(f"{name_expr} AS name", "line").mapInArrow(
        write_partition, "name string"
    ).count()
    return output_dir
