"""Code paths for large inputs return the same rows, and query plans distribute their work."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from clickloom.cli import get_named_queries
from clickloom.operators import auc, joins, monitoring
from clickloom.operators.ordering import RANGE_COL, quantile_boundaries, with_range_id
from clickloom.operators.sampling import holdout_condition
from clickloom.runtime.session import session_setting
from clickloom.runtime.threads import run_concurrently
from clickloom.settings import Settings
from clickloom.sources.tables import read_table
from clickloom.training.dataset import hashed_dataset
from clickloom.training.fit import fit_dataset
from clickloom.training.splits import Split
from tests.helpers import assert_same_rows, run_sql
from tests.test_queries_against_sql import SQL_STATEMENTS


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "score_impressions",
        "explain_scores",
        "model_quality_by_day",
        "feature_residuals",
        "evaluate_saved_models",
        "column_knockout_auc",
        "validate_log_files",
        "cut_log_subsets",
        "head_of_whole_log",
        "load_warehouse_tables",
        "ledger_time_quality_front",
        "roc_curve",
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(auc, "_SAMPLES_PER_RANGE", 2)
    monkeypatch.setattr(monitoring, "MODELS_PER_SCAN", 3)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"),
    ):
        assert_same_rows(
            get_named_queries()[name](spark, awkward),
            run_sql(SQL_STATEMENTS[name], awkward),
        )


def test_small_input_uses_few_ranges_despite_many_shuffle_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "20000"):
        assert len(quantile_boundaries(spark.range(100_000), "id")) < 300


def test_skewed_scores_are_spread_across_ranges(spark):
    skewed_score = when(col("id") % 3 == 0, 0.25).otherwise(0.2 + 1e-9 * rand(1))
    scored = spark.range(90_000).select(
        (col("id") % 2).alias("label"), skewed_score.alias("probability")
    )
    label_counts = auc.count_labels_by_score(scored, [], "probability")
    ranged = with_range_id(
        label_counts, "probability", quantile_boundaries(scored, "probability")
    )
    assert (
        ranged.groupBy(RANGE_COL).count().agg(F.max("count")).first()[0] < 90_000 / 16
    )


@pytest.mark.parametrize(
    "name",
    [
        "read_click_log",
        "split_keyed",
        "split_random",
        "score_impressions",
        "explain_scores",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, medium, name):
    assert "Exchange" not in get_physical_plan(get_named_queries()[name](spark, medium))


@pytest.mark.parametrize(
    "name",
    [
        "hash_features",
        "hashed_feature_stats",
        "hash_collision_report",
        "name_model_weights",
        "feature_residuals",
        "roc_curve",
        "auc_exact",
        "new_values_by_day",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, medium, name):
    plan = get_physical_plan(get_named_queries()[name](spark, medium))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name", ["count_samples", "roc_curve", "average_precision", "auc_standard_error"]
)
def test_totals_and_details_share_one_scan(spark, medium, name):
    result = get_named_queries()[name](spark, medium)
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, medium):
    plan = get_physical_plan(get_named_queries()["split_keyed"](spark, medium))
    assert "ReadSchema: struct<row_id:bigint>" in plan
    plan = get_physical_plan(get_named_queries()["accuracy_by_run"](spark, medium))
    assert "ReadSchema: struct<run_id:bigint,label:float,probability:double>" in plan
    assert "In(label" in plan


@pytest.mark.parametrize("num_features", [16, 2**18])
def test_fit_and_random_split_are_stable_after_cache_eviction(
    spark, awkward, num_features
):
    impressions = read_table(spark, awkward, "impressions")
    jsc = spark.sparkContext._jsc
    split = Split(holdout_condition(impressions))
    with hashed_dataset(impressions, [split], num_features) as data:
        before = fit_dataset(data, Settings(), split)
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        assert fit_dataset(data, Settings(), split).objectives == before.objectives


def test_failed_job_does_not_stop_other_jobs(spark):
    results = {}
    with pytest.raises(ZeroDivisionError):
        results.update(
            run_concurrently(spark, lambda x: 6 // x, [1, 0, 2, 3], at_once=2)
        )
    assert results == {1: 6, 2: 3, 3: 2}
