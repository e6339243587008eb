"""Extract subsets of stored log files and load them, starting with a small trial subset."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from clickloom.runtime.threads import run_concurrently
from clickloom.sources.text import write_head_lines, fixed_file_splits
from clickloom.sources.warehouse import (
    LoadValidationError,
    ensure_namespace,
    load_table,
)

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_FILES = 8


def load_subsets(
    spark: SparkSession,
    log_paths: Mapping[str, str],
    subset_sizes: Mapping[str, int],
    folder: str,
    namespace: str,
) -> dict[str, str]:
    """Extract and load each subset of each log in order; return the last subset loaded per table.

    ``log_paths`` maps tables to paths, and ``subset_sizes`` maps subset names to line counts. Each
    subset is written to ``<folder>/<table>/<subset>`` and overwrites its table. A subset with an
    invalid line is logged and leaves the table unchanged.
    """

    def load_table_subsets(table: str) -> str | None:
        last_loaded = None
        for subset, n_lines in subset_sizes.items():
            subset_path = f"{folder}/{table}/{subset}"
            write_head_lines(spark, log_paths[table], subset_path, n_lines)
            try:
                load_table(spark, subset_path, namespace, table, line_sep="\n")
            except LoadValidationError as error:
                logger.warning("Refused the %s subset for %s: %s", subset, table, error)
            else:
                last_loaded = subset
        return last_loaded

    ensure_namespace(spark, namespace)
    with fixed_file_splits(spark):
        loaded = dict(
            run_concurrently(
                spark, load_table_subsets, log_paths, _MAX_CONCURRENT_FILES
            )
        )
    return {table: loaded[table] for table in log_paths if loaded[table]}
