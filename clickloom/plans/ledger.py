"""Plans for writing, reading and comparing run records."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import runs
from clickloom.runtime.storage import make_unique_path
from clickloom.sources import archive
from clickloom.sources.ledger import append_runs, read_runs
from clickloom.sources.tables import read_table


def read_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small CSV files in the results directory into one typed DataFrame of runs."""
    ledger_path = archive.restore_ledger(read_table(spark, data_dir, "ledger_lines"))
    return read_runs(spark, ledger_path, archive.LINE_SEP)


def append_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored run's metrics, append the records to a ledger and read it back."""
    pending_runs_df = read_table(spark, data_dir, "eval_runs")
    scores_df = read_table(spark, data_dir, "holdout_scores")
    ledger_path = make_unique_path(spark, "ledger")
    append_runs(runs.build_run_records(pending_runs_df, scores_df), ledger_path)
    return read_runs(spark, ledger_path)


def ledger_settings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run AUC, accuracy and throughput by hyperparameters and dataset size."""
    return runs.settings_summary(
        runs.parse_complete_runs(read_table(spark, data_dir, "ledger_lines"))
    )


def ledger_time_quality_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs on the Pareto front of AUC and training time for each dataset size."""
    return runs.time_quality_pareto_front(
        runs.parse_complete_runs(read_table(spark, data_dir, "ledger_lines"))
    )
