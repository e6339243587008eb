"""The run ledger: an append-only directory of CSV files with a header and one record per run."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.runs import parse_all_records, find_header_mismatches
from clickloom.runtime.storage import (
    checkpoint_df,
    write_file_atomically,
    read_file,
    report_rejects,
)
from clickloom.schema import LEDGER_HEADER, LEDGER_SCHEMA
from clickloom.sources.text import read_lines, with_line_positions


class RunRecord(NamedTuple):
    """One run's hyperparameters and metrics, in ``LEDGER_SCHEMA`` order. Times are in seconds."""

    num_features: int
    n_samples: int
    auc: float | None
    accuracy: float | None
    train_time: float
    eval_time: float
    reg_param: float
    elastic_net_param: float
    max_iter: int


def append_run(
    spark: SparkSession, record: RunRecord, path: str, name: str | None = None
) -> None:
    """Atomically append one record to the ledger as a separate file.

    Safe for concurrent writers. Each ``name`` can be used only once, so naming runs prevents
    duplicate records.
    """
    line = ",".join("" if value is None else str(value) for value in record)
    content = f"{LEDGER_HEADER}\n{line}\n".encode()
    write_file_atomically(spark, path, name or f"run-{uuid.uuid4().hex}.csv", content)


def read_run_auc(spark: SparkSession, path: str, name: str) -> float | None:
    """Read the AUC from the record that ``append_run`` wrote under ``name``."""
    header, line = read_file(spark, f"{path}/{name}").decode().splitlines()
    auc = dict(zip(header.split(","), line.split(",")))["AUC"]
    return float(auc) if auc else None


def append_runs(records: DataFrame, path: str) -> None:
    """Append a DataFrame of records to the ledger, preserving existing records."""
    records.select(*LEDGER_SCHEMA.names).write.csv(path, mode="append", header=True)


def read_runs(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read all records as a typed DataFrame. Small files are opened once; large files are split.

    Files with a mismatched header are reported and skipped, since their column order may differ.
    """
    lines_with_positions = with_line_positions(read_lines(spark, path, line_sep))
    lines = checkpoint_df(
        lines_with_positions.selectExpr(
            "file_name", "struct(split, tick) AS line_no", "line"
        )
    )
    header_mismatches = checkpoint_df(find_header_mismatches(lines))
    report_rejects(header_mismatches, "ledger files with another header")
    return parse_all_records(lines, header_mismatches)
