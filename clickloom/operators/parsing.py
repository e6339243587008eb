"""Parse raw click log lines into typed rows: permissive for experiments, strict for loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from clickloom.functions.fields import (
    BLANK,
    ERROR_TYPES,
    VALID,
    is_blank,
    is_valid_line,
    classify_line,
    parse_fields,
)
from clickloom.operators.joins import lookup_join
from clickloom.runtime.storage import checkpoint_df
from clickloom.schema import CLICK_SCHEMA, WAREHOUSE_SCHEMA


def parse_lines(
    lines_df: DataFrame,
    sep: str = "\t",
    schema: StructType = CLICK_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse every non-blank line into a typed row, including malformed lines.

    Empty, missing and unparseable fields become null, and extra fields are dropped.
    """
    fields = parse_fields(sep, schema, quotes=True, validated=False)
    return lines_df.filter(~is_blank()).select(*keep, fields)


def filter_valid_lines(
    lines_df: DataFrame, sep: str = "\t", schema: StructType = WAREHOUSE_SCHEMA
) -> DataFrame:
    """Return the lines whose fields all conform to ``schema``."""
    return lines_df.filter(is_valid_line(sep, schema))


def filter_invalid_lines(
    lines_df: DataFrame, sep: str = "\t", schema: StructType = WAREHOUSE_SCHEMA
) -> DataFrame:
    """Return invalid, non-blank lines unchanged, with their error type in ``fault``."""
    invalid_df = lines_df.filter(~is_valid_line(sep, schema) & ~is_blank())
    return invalid_df.withColumn("fault", classify_line(sep, schema))


def cast_to_schema(
    valid_df: DataFrame,
    sep: str = "\t",
    schema: StructType = WAREHOUSE_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the output of ``filter_valid_lines`` into typed columns.

    The default schema has a boolean label, 13 doubles and 26 strings.
    """
    fields = parse_fields(sep, schema, quotes=False, validated=True)
    return valid_df.select(*keep, fields)


def validate_uploads(
    uploads_df: DataFrame, lines_df: DataFrame, sep: str = "\t"
) -> DataFrame:
    """Report each upload's line counts by status, first invalid line and whether it is loadable.

    The line number is found by counting IDs up to the lowest invalid one, which avoids a sort.
    """
    statuses = (BLANK, *ERROR_TYPES, VALID)
    status = col("verdict")
    file_stats_df = checkpoint_df(
        lines_df.withColumn("verdict", classify_line(sep))
        .groupBy("file_id", "verdict")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
        .groupBy("file_id")
        .agg(
            *[
                F.sum(when(status == s, col("n_lines"))).alias(f"n_{s}")
                for s in statuses
            ],
            F.min(when(status.isin(*ERROR_TYPES), col("first_id"))).alias(
                "first_bad_id"
            ),
        )
    )
    invalid_files_df = file_stats_df.select("file_id", "first_bad_id").dropna()
    ids_df = lines_df.select("file_id", "line_id")
    first_errors_df = (
        lookup_join(
            ids_df,
            invalid_files_df,
            ["file_id"],
            "inner",
            "line_id",
            invalid_files_df.count(),
        )
        .filter(col("line_id") <= col("first_bad_id"))
        .groupBy("file_id")
        .agg(count("*").alias("first_bad_line"))
    )
    return (
        uploads_df.select("file_id", "file_name")
        .join(file_stats_df.drop("first_bad_id"), "file_id", "left")
        .fillna(0, [f"n_{name}" for name in statuses])
        .join(first_errors_df, "file_id", "left")
        .withColumn("loadable", col("first_bad_line").isNull())
    )
