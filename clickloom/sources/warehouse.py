"""Load raw logs into typed catalog tables.

Each load writes to a new directory and only then switches the table or partition location to it.
Readers see either the old rows or the new ones, and a rejected or interrupted load changes
nothing. Cleanup of superseded directories is left to the storage retention policy.
"""

import uuid
from collections.abc import Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, spark_partition_id, struct
from pyspark.sql.types import StructType

from clickloom.functions.fields import is_blank
from clickloom.operators.joins import lookup_join
from clickloom.operators.parsing import (
    filter_invalid_lines,
    cast_to_schema,
    filter_valid_lines,
)
from clickloom.runtime.storage import (
    checkpoint_df,
    make_unique_path,
    make_dirs,
    replace_output,
)
from clickloom.schema import LOG_COLUMNS, WAREHOUSE_SCHEMA
from clickloom.sources.text import read_lines

_PARTITIONS_PER_STATEMENT = 100


class LoadValidationError(ValueError):
    """The input failed schema validation, so nothing was loaded."""


class LoadResult(NamedTuple):
    """The table contents after a load, and the rejected input."""

    rows: DataFrame
    rejected: DataFrame


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> str:
    """Create the namespace if it doesn't exist and return its storage location."""
    create_sql = f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}"
    if location:
        spark.sql(f"{create_sql} LOCATION ?", [location])
    else:
        spark.sql(create_sql)
    namespace_path = dict(
        spark.sql(f"DESCRIBE NAMESPACE {_quote_identifier(namespace)}").collect()
    )["Location"]
    is_default = namespace_path.startswith(f"file:{Path.cwd() / 'spark-warehouse'}")
    if is_default and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that all executors share."
        )
    return namespace_path


def create_unique_namespace(spark: SparkSession) -> str:
    """Create a uniquely named namespace in the cluster's shared directory."""
    namespace = f"clickloom_{uuid.uuid4().hex}"
    ensure_namespace(spark, namespace, make_unique_path(spark, "warehouse"))
    return namespace


def _make_load_path(table_path: str) -> str:
    return f"{table_path}/load-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Overwrite the table with ``df`` and return it, creating the namespace and table if needed."""
    spark = df.sparkSession
    qualified_name = _quote_identifier(namespace, table)
    load_path = _make_load_path(f"{ensure_namespace(spark, namespace)}/{table}")
    is_new = not spark.catalog.tableExists(qualified_name)
    if not is_new and spark.table(qualified_name).dtypes != df.dtypes:
        raise LoadValidationError(
            f"{qualified_name} has other columns than the rows to be loaded."
        )
    df.write.parquet(load_path)
    if is_new:
        spark.catalog.createTable(qualified_name, load_path, "parquet", df.schema)
    else:
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION ?", [load_path])
    return spark.table(qualified_name)


def load_table(
    spark: SparkSession,
    path: str,
    namespace: str,
    table: str,
    sep: str = "\t",
    schema: StructType = WAREHOUSE_SCHEMA,
    line_sep: str | None = None,
) -> DataFrame:
    """Overwrite a table with the headerless delimited files at ``path``.

    Raises ``LoadValidationError`` if the input fails schema validation.
    """
    lines = read_lines(spark, path, line_sep)
    if error_counts := dict(
        filter_invalid_lines(lines, sep, schema).groupBy("fault").count().collect()
    ):
        raise LoadValidationError(f"{path} has bad lines: {error_counts}")
    parsed_df = cast_to_schema(lines.filter(~is_blank()), sep, schema)
    return replace_table(parsed_df, namespace, table)


def load_with_quarantine(
    lines: DataFrame, namespace: str, table: str, quarantine_path: str, sep: str = "\t"
) -> LoadResult:
    """Overwrite a table with the valid lines and ``quarantine_path`` with the invalid ones.

    Columns other than ``line`` are passed through to both outputs.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    invalid_lines = filter_invalid_lines(lines, sep)
    replace_output(
        lines.sparkSession, invalid_lines.write.format("parquet"), quarantine_path
    )
    table_df = replace_table(
        cast_to_schema(filter_valid_lines(lines, sep), sep, keep=passthrough_cols),
        namespace,
        table,
    )
    return LoadResult(
        table_df,
        lines.sparkSession.read.schema(invalid_lines.schema).parquet(quarantine_path),
    )


def load_uploads(
    uploads: DataFrame, lines: DataFrame, namespace: str, table: str, sep: str = "\t"
) -> LoadResult:
    """Load uploads into a table partitioned by ``file_name``.

    Each upload overwrites its partition, so only the latest valid upload per file name is written.
    An upload with any invalid line is rejected entirely. ``rejected`` lists those uploads with
    their ``n_bad_lines``.
    """
    spark = lines.sparkSession
    qualified_name = _quote_identifier(namespace, table)
    error_counts = (
        filter_invalid_lines(lines, sep)
        .groupBy("file_id")
        .agg(count("*").alias("n_bad_lines"))
    )
    validation_results = checkpoint_df(uploads.join(error_counts, "file_id", "left"))
    latest_valid_uploads = (
        validation_results.filter(col("n_bad_lines").isNull())
        .groupBy("file_name")
        .agg(max_by("file_id", struct("uploaded_at", "file_id")).alias("file_id"))
    )
    file_ids = latest_valid_uploads.select("file_id")
    partition_id = spark_partition_id()
    selected_lines = lookup_join(
        lines, file_ids, ["file_id"], "left_semi", partition_id, uploads.count()
    )
    parsed_df = cast_to_schema(
        selected_lines.filter(~is_blank()), sep, keep=["file_id"]
    )

    table_path = f"{ensure_namespace(spark, namespace)}/{table}"
    load_path = _make_load_path(table_path)
    parsed_df.withColumn("upload", col("file_id")).write.partitionBy("upload").parquet(
        load_path
    )
    is_new = not spark.catalog.tableExists(qualified_name)
    if is_new:
        spark.sql(
            f"CREATE TABLE {qualified_name} (file_id bigint, {WAREHOUSE_SCHEMA.toDDL()}, file_name string)"
            " USING parquet PARTITIONED BY (file_name) LOCATION ?",
            [table_path],
        )
    for batch in batched(
        latest_valid_uploads.toLocalIterator(), _PARTITIONS_PER_STATEMENT
    ):
        partition_locations = [
            (row.file_name, f"{load_path}/upload={row.file_id}") for row in batch
        ]
        _set_partition_locations(
            spark, qualified_name, partition_locations, may_exist=not is_new
        )

    table_df = (
        spark.table(qualified_name)
        .select("file_name", "file_id", *LOG_COLUMNS)
        .fillna("", ["file_name"])
    )
    return LoadResult(
        table_df, validation_results.filter(col("n_bad_lines").isNotNull())
    )


def _set_partition_locations(
    spark: SparkSession,
    qualified_name: str,
    partition_locations: Sequence[tuple[str, str]],
    may_exist: bool,
) -> None:
    # Use named parameters because Spark 4.1 binds more than four positional ones incorrectly.
    params, clauses = {}, []
    for index, (file_name, path) in enumerate(partition_locations):
        make_dirs(spark, path)
        # The catalog doesn't support empty partition values, so store an empty name as null.
        params |= {f"name_{index}": file_name or None, f"folder_{index}": path}
        clauses.append(
            (f"PARTITION (file_name = :name_{index})", f"LOCATION :folder_{index}")
        )
    spark.sql(
        f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(map(' '.join, clauses))}",
        params,
    )
    for partition, location in clauses if may_exist else ():
        spark.sql(f"ALTER TABLE {qualified_name} {partition} SET {location}", params)
