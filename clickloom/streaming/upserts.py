"""A merge-on-read table for streaming upserts, with write cost proportional to the changes.

Each batch writes only its changed rows as a new part, and readers take the latest version of each
key. Saving the manifest of parts commits the batch. Small parts are compacted periodically.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from clickloom.runtime.frames import create_local_df
from clickloom.runtime.progress import last_progress, save_progress

MAX_PARTS = 16
_VERSION = "batch_id"


class Part(NamedTuple):
    """A directory of Parquet files with one row per key."""

    name: str
    n_rows: int


def _read_latest_commit(spark: SparkSession, folder: str) -> tuple[int, list[Part]]:
    """Return the last committed batch ID (-1 if none) and that commit's parts, oldest first."""
    commit = last_progress(spark, f"{folder}/commits")
    return (
        (commit.step, [Part(*part) for part in json.loads(commit.content)])
        if commit
        else (-1, [])
    )


def _write_part(rows: DataFrame, folder: str) -> Part:
    name = f"parts/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/{name}")
    return Part(
        name,
        rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}").count(),
    )


def _read_latest_rows(
    spark: SparkSession,
    folder: str,
    parts: Sequence[Part],
    schema: StructType,
    keys: Sequence[str],
) -> DataFrame:
    if not parts:
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).parquet(*[f"{folder}/{part.name}" for part in parts])
    if len(parts) == 1:
        return df
    latest_values = [
        max_by(name, _VERSION).alias(name) for name in schema.names if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values)


def _find_compaction_start(parts: Sequence[Part]) -> int:
    """Return the index of the oldest part with no more rows than all later parts combined.

    This avoids frequent rewrites of large parts. At least the last two parts are compacted.
    """
    for index, part in enumerate(parts):
        if part.n_rows <= sum(later_part.n_rows for later_part in parts[index + 1 :]):
            return min(index, len(parts) - 2)
    return len(parts) - 2


def upsert(changes: DataFrame, batch_id: int, folder: str, keys: Sequence[str]) -> None:
    """Upsert ``changes`` into the table by ``keys``. Replaying a committed batch has no effect."""
    spark = changes.sparkSession
    last_batch_id, parts = _read_latest_commit(spark, folder)
    if batch_id <= last_batch_id:
        # Spark only commits the query's state once the batch has been fully consumed.
        changes.write.format("noop").mode("append").save()
        return
    versioned_df = changes.withColumn(_VERSION, lit(batch_id).cast("bigint"))
    parts.append(_write_part(versioned_df, folder))
    if len(parts) > MAX_PARTS:
        start = _find_compaction_start(parts)
        compacted_df = _read_latest_rows(
            spark, folder, parts[start:], versioned_df.schema, keys
        )
        parts[start:] = [_write_part(compacted_df, folder)]
    save_progress(spark, f"{folder}/commits", batch_id, json.dumps(parts).encode())


def read_upserted_table(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the table as of its last committed batch. Safe while the stream is running."""
    versioned_schema = StructType.fromDDL(f"{schema}, {_VERSION} bigint")
    latest_df = _read_latest_rows(
        spark, folder, _read_latest_commit(spark, folder)[1], versioned_schema, keys
    )
    return latest_df.select(*versioned_schema.names[:-1])
