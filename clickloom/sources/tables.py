"""Batch and streaming readers for a data directory's Parquet tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime.session import get_total_cores
from clickloom.runtime.storage import is_dir, size_in_bytes
from clickloom.schema import CLICK_SCHEMA
from clickloom.settings import SETTINGS_SCHEMA

_LOG_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in CLICK_SCHEMA
)

TABLE_SCHEMAS = {
    "impressions": f"row_id bigint, log_day int, {_LOG_FIELDS}",
    "log_files": "file_id bigint, file_name string, uploaded_at timestamp",
    "log_lines": "line_id bigint, file_id bigint, line string",
    "ledger_lines": "file_name string, line_no bigint, line string",
    "eval_runs": (
        f"run_id bigint, {SETTINGS_SCHEMA}, n_samples bigint, train_time double, eval_time double"
    ),
    "holdout_scores": (
        "run_id bigint, label float, probability double, scored_at timestamp, arrived_at timestamp"
    ),
    "saved_models": (
        "model_id bigint, saved_at timestamp, num_features bigint, intercept double,"
        " reg_param double, elastic_net_param double"
    ),
    "model_weights": "model_id bigint, feature_index bigint, weight double",
    "sweep_settings": f"setting_id bigint, {SETTINGS_SCHEMA}",
}

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 2**38

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 2**22


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a single file or a directory.

    Set ``spread`` before expensive per-row work to repartition a table across all cores if it is
    too small to use half of them. Larger tables are never shuffled here.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    spread: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Like ``read_table``, but return a file stream that also picks up newly arriving files."""
    path = f"{folder}/{name}.parquet"
    # The file source requires a directory or a glob, so pass a single file as a glob.
    source = path if is_dir(spark, path) else f"{folder}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    stream = reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(source)
    return repartition_if_small(stream, path) if spread else stream


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input at ``path`` is too small to use half of them."""
    n_cores = get_total_cores(df.sparkSession)
    is_small = 2 * size_in_bytes(df.sparkSession, path) < n_cores * _MIN_SPLIT_BYTES
    return df.repartition(n_cores) if is_small else df
