"""Helpers for Spark session creation, configuration and cluster parallelism."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("clickloom")
    return builder.config(map=defaults | dict(config or {})).getOrCreate()


def get_total_cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the cluster's number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def compute_task_count(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``max_rows`` rows."""
    return get_total_cores(spark) * max(
        1, math.ceil(n_rows / (max_rows * get_total_cores(spark)))
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a runtime config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
