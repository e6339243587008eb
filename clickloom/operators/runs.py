"""Build ledger records, parse ledger lines and compare recorded runs.

Ledger lines are rows of ``file_name``, ``line_no`` and ``line``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, when
from pyspark.sql.types import IntegralType

from clickloom.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_blank,
    line_matches,
    parse_fields,
)
from clickloom.operators.auc import auc_and_accuracy
from clickloom.operators.joins import salted_join
from clickloom.operators.metrics import filter_valid_scores
from clickloom.operators.ordering import with_prefix_max
from clickloom.runtime.storage import checkpoint_df
from clickloom.schema import LEDGER_HEADER, LEDGER_SCHEMA

_HYPERPARAMETERS = ("numFeatures", "regParam", "elasticNetParam", "maxIter")


def build_run_records(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Build one ledger record per run, with the AUC and accuracy of its scored test rows."""
    metrics_df = auc_and_accuracy(filter_valid_scores(scores_df), ["run_id"])
    return runs_df.join(metrics_df, "run_id", "left").selectExpr(
        "num_features AS numFeatures",
        "n_samples",
        "auc AS AUC",
        "accuracy",
        "train_time AS trainTime",
        "eval_time AS evalTime",
        "reg_param AS regParam",
        "elastic_net_param AS elasticNetParam",
        "max_iter AS maxIter",
    )


def find_header_mismatches(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for files whose first line is not the ledger header."""
    headers_df = lines_df.groupBy("file_name").agg(
        min_by("line", "line_no").alias("header")
    )
    return headers_df.filter(col("header") != LEDGER_HEADER)


def _parse_records(
    lines_df: DataFrame, header_mismatches_df: DataFrame, validated: bool
) -> DataFrame:
    """Parse lines, skipping files with mismatched headers since their columns may be reordered."""
    excluded_files_df = header_mismatches_df.select("file_name")
    filtered_df = salted_join(
        lines_df, excluded_files_df, ["file_name"], "left_anti", "line_no"
    )
    fields = parse_fields(",", LEDGER_SCHEMA, quotes=False, validated=validated)
    return filtered_df.select("file_name", "line_no", fields)


def parse_all_records(
    lines_df: DataFrame, header_mismatches_df: DataFrame
) -> DataFrame:
    """Parse all records, even malformed ones. Empty, missing or unparseable fields become null."""
    records_df = lines_df.filter(~is_blank() & (col("line") != LEDGER_HEADER))
    return _parse_records(records_df, header_mismatches_df, validated=False).select(
        *LEDGER_SCHEMA.names
    )


def parse_complete_runs(lines_df: DataFrame) -> DataFrame:
    """Parse records with exactly nine numeric fields, keeping ``file_name`` and ``line_no``."""
    record_pattern = ",".join(
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
        for field in LEDGER_SCHEMA
    )
    runs_df = _parse_records(
        lines_df.filter(line_matches(record_pattern)),
        find_header_mismatches(lines_df),
        validated=True,
    )
    # An integer that overflows 64 bits matches the pattern but parses to null.
    return runs_df.dropna(subset=["numFeatures", "n_samples", "maxIter"])


def settings_summary(runs_df: DataFrame) -> DataFrame:
    """Summarize AUC, accuracy and training throughput by hyperparameters and sample count."""
    mean_time = avg("trainTime")
    return runs_df.groupBy(*_HYPERPARAMETERS, "n_samples").agg(
        count("*").alias("n_runs"),
        avg("AUC").alias("mean_auc"),
        F.min("AUC").alias("min_auc"),
        F.max("AUC").alias("max_auc"),
        avg("accuracy").alias("mean_accuracy"),
        when(mean_time > 0, col("n_samples") / mean_time).alias("rows_per_second"),
    )


def time_quality_pareto_front(runs_df: DataFrame) -> DataFrame:
    """Return the Pareto-optimal runs by AUC and training time for each sample count.

    To avoid pairwise comparisons, the best AUC at each training time is kept only if it exceeds
    the maximum over all faster runs.
    """
    join_keys = ["n_samples", "AUC", "trainTime"]
    runs_df = checkpoint_df(
        runs_df.select("file_name", "line_no", *join_keys, *_HYPERPARAMETERS)
    )
    best_auc_df = runs_df.groupBy("n_samples", "trainTime").agg(
        F.max("AUC").alias("AUC")
    )
    pareto_df = with_prefix_max(best_auc_df, ["n_samples"], "trainTime", "AUC").filter(
        "AUC_before IS NULL OR AUC > AUC_before"
    )
    salt_key = struct("file_name", "line_no")
    optimal_runs_df = salted_join(
        runs_df, pareto_df.select(*join_keys), join_keys, "left_semi", salt_key
    )
    return optimal_runs_df.select(*runs_df.columns)
