"""Start streaming queries and write their micro-batches idempotently."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickloom.runtime.frames import create_local_df
from clickloom.runtime.session import session_setting
from clickloom.runtime.storage import (
    exists,
    list_dir,
    write_file_atomically,
    replace_output,
)

_COMPLETION_MARKER = "_complete"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_stream_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered every ``interval`` (e.g. '1 minute'), or else ``availableNow``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay a batch."""
    writer = build_stream_writer(stream, f"{folder}/checkpoint", interval)
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which new queries use RocksDB, so state can exceed the heap."""
    return session_setting(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the ``schema`` columns of a stream's Parquet output; empty before the first batch."""
    empty_df = create_local_df(spark, [], schema)
    if not exists(spark, path):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(path).select(*empty_df.columns)


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition directory, which is overwritten on replay."""
    batch_path = f"{path}/batch={batch_id}"
    replace_output(batch_df.sparkSession, batch_df.write.format("parquet"), batch_path)
    write_file_atomically(batch_df.sparkSession, batch_path, _COMPLETION_MARKER, b"")


def read_last_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest batch completed by ``write_batch``. Safe while the stream is running."""
    batch_dirs = [name for name in list_dir(spark, path) if name.startswith("batch=")]
    for name in sorted(
        batch_dirs, key=lambda name: int(name.removeprefix("batch=")), reverse=True
    ):
        if exists(spark, f"{path}/{name}/{_COMPLETION_MARKER}"):
            return read_output(spark, f"{path}/{name}", schema)
    return create_local_df(spark, [], schema)
