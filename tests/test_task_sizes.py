"""Tests that per-task data size stays bounded as the log grows, without changing results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from clickloom.kernels.murmur import term_indexes
from clickloom.models import ClickModel, SavedModel
from clickloom.operators import auc, explaining, monitoring
from clickloom.runtime.session import get_total_cores
from clickloom.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from clickloom.settings import Settings
from clickloom.training import dataset, fit, online, refit, trees, trials
from clickloom.training.dataset import hashed_dataset
from clickloom.training.splits import SplitRole, Split
from tests.helpers import assert_same_rows


def make_ordered_log(
    spark: SparkSession, n_rows: int, n_partitions: int = 1
) -> DataFrame:
    """Build a four-day impression log, ordered by day, with 44 distinct terms."""
    exprs = {
        n: f"{'float' if n in COUNT_COLUMNS else 'string'}(NULL)"
        for n in FEATURE_COLUMNS
    }
    exprs |= {
        "col_1": "float(id % 101)",
        "col_14": "string(id % 40)",
        "col_15": "string(id % 3)",
    }
    return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "id AS row_id",
        f"int(4 * id DIV {n_rows}) AS log_day",
        "float(pmod(hash(id), 160) < id % 40 + id % 101) AS label",
        *[f"{expr} AS {name}" for name, expr in exprs.items()],
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_varied_model(spark: SparkSession, model_id: int = 0) -> SavedModel:
    weights = spark.range(64).selectExpr(
        "id AS feature_index", f"sin(id + {model_id}) AS weight"
    )
    return SavedModel(model_id, ClickModel(64), weights)


@pytest.fixture
def fullest_rank_tasks(monkeypatch) -> list[int]:
    """Record the maximum number of score-count rows sorted by one task in each per-case ranking."""
    max_sizes = []
    original_merge = auc._merge_recurring

    def spy_merge(score_counts_df, *args):
        max_sizes.append(max_partition_rows(score_counts_df))
        return original_merge(score_counts_df, *args)

    monkeypatch.setattr(auc, "_merge_recurring", spy_merge)
    return max_sizes


@pytest.fixture
def fullest_fit_tasks(monkeypatch) -> list[int]:
    """Record the row count of the largest input partition in each logistic regression fit."""
    max_sizes = []
    original_fit = fit.LogisticRegression.fit

    def spy_fit(estimator, df):
        max_sizes.append(max_partition_rows(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(dataset, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(fit.LogisticRegression, "fit", spy_fit)
    return max_sizes


@pytest.mark.parametrize("width", [48, 1024])
def test_wide_gradients_exclude_unused_indexes_regardless_of_row_count(
    spark, monkeypatch, width
):
    monkeypatch.setattr(dataset, "_MAX_UNUSED_INDEXES", 4)
    with hashed_dataset(make_ordered_log(spark, 4000), num_features=width) as data:
        assert len(data.indexes) <= 44


def test_online_gradients_include_only_active_features_for_large_batch(
    spark, monkeypatch
):
    index_counts = []

    def spy_fit(data, *args, **kwargs):
        index_counts.append(len(data.indexes))
        return fit.fit_dataset(data, *args, **kwargs)

    monkeypatch.setattr(online, "fit_dataset", spy_fit)
    learner = online.OnlineLearner(ClickModel(1024)).after(
        make_ordered_log(spark, 4000)
    )
    assert index_counts == [len(learner.model.weights)]


def test_day_window_is_balanced_across_cores(spark, monkeypatch):
    monkeypatch.setattr(dataset, "_MIN_ROWS_PER_TASK", 100)
    split = Split(held_out=col("log_day") == 1, scope=col("log_day") <= 1)
    with hashed_dataset(make_ordered_log(spark, 16_000, 4), [split], 64) as data:
        for role in (SplitRole.TRAIN, SplitRole.TEST):
            assert data.side(split, role).count() == 4000
            assert max_partition_rows(
                data.side(split, role)
            ) < 1.5 * 4000 / get_total_cores(spark)


def test_large_test_set_is_scored_once(spark, monkeypatch):
    split = Split.by_row_id()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with hashed_dataset(make_ordered_log(spark, 2000), [split], 16) as data:
        model = fit.fit_dataset(data, Settings(), split).model
        expected = fit.measure(data, split, model)
        monkeypatch.setattr(fit, "_FEW_ROWS_TO_RANK", 0)
        instrumented = replace(
            data, rows=data.rows.mapInArrow(count_rows, data.rows.schema)
        )
        assert fit.measure(instrumented, split, model) == expected
    assert rows_read.value == 2000


def test_model_evaluation_scales_ranking_partitions(
    spark, monkeypatch, fullest_rank_tasks
):
    log_df = make_ordered_log(spark, 4000)
    models = [make_varied_model(spark, i) for i in range(4)]
    expected = monitoring.evaluate_models(log_df, *models).toArrow()
    monkeypatch.setattr(auc, "_TALLIES_PER_TASK", 200)
    assert_same_rows(monitoring.evaluate_models(log_df, *models), expected)
    assert fullest_rank_tasks[-1] < 1000


def test_ablation_sizes_partitions_for_all_columns(
    spark, monkeypatch, fullest_rank_tasks
):
    log_df = make_ordered_log(spark, 2000)
    model = make_varied_model(spark)
    expected = explaining.column_knockouts(log_df, model).toArrow()
    monkeypatch.setattr(auc, "_TALLIES_PER_TASK", 1000)
    assert_same_rows(explaining.column_knockouts(log_df, model), expected)
    assert fullest_rank_tasks[-1] < 3000


@pytest.mark.parametrize(
    ("widths", "n_hashings"), [((2, 12, 1000), 1), ((2, 2**31 - 1), 2)]
)
def test_widths_with_a_common_multiple_are_hashed_once(
    spark, monkeypatch, widths, n_hashings
):
    log_df = make_ordered_log(spark, 1500)
    hash_calls = []
    hash_features = dataset.hash_features
    trial_specs = trials.build_trials(
        [Settings(width) for width in widths], Split.by_row_id()
    )

    def spy_hash_features(*args):
        hash_calls.append(args)
        return hash_features(*args)

    monkeypatch.setattr(dataset, "hash_features", spy_hash_features)
    results = list(trials.run_trials(log_df, trial_specs, timed=True))
    assert (len(results), len(hash_calls)) == (len(widths), n_hashings)
    for result in results:
        (standalone,) = trials.run_trials(log_df, [result.trial])
        assert (
            result.fit.model.indexes.tolist() == standalone.fit.model.indexes.tolist()
        )
        assert result.fit.model.weights == pytest.approx(
            standalone.fit.model.weights, rel=1e-6
        )


@pytest.fixture
def long_splits(spark, monkeypatch) -> DataFrame:
    """Return a log with one 600-row partition per core and set the per-task row limit to 100."""
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 100)
    return make_ordered_log(spark, 600 * get_total_cores(spark), get_total_cores(spark))


def test_lasso_fit_splits_oversized_partitions(long_splits, fullest_fit_tasks):
    fit.fit_feature_weights(
        long_splits, Settings(16, elastic_net_param=1.0, max_iter=2)
    )
    assert max(fullest_fit_tasks) < 150


def test_repartitioning_preserves_ridge_weights(
    long_splits, fullest_fit_tasks, monkeypatch
):
    settings = Settings(16, max_iter=3)
    weights = dict(fit.fit_feature_weights(long_splits, settings).collect())
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 600)
    assert weights == pytest.approx(
        dict(fit.fit_feature_weights(long_splits, settings).collect())
    )
    assert fullest_fit_tasks[0] < 150 and fullest_fit_tasks[1] == 600


def test_resumed_fit_splits_oversized_partitions(
    long_splits, fullest_fit_tasks, tmp_path
):
    with hashed_dataset(long_splits, num_features=16) as data:
        for stop_after in (1, 2):
            refit.resumable_fit(data, str(tmp_path), stop_after=stop_after)
    assert len(fullest_fit_tasks) == 2 and max(fullest_fit_tasks) < 150


def test_warm_start_splits_oversized_partitions(long_splits, fullest_fit_tasks):
    result = refit.warm_start(long_splits, ClickModel(16), Settings(max_iter=2))
    assert result.n_train == long_splits.count()
    assert max(fullest_fit_tasks) < 150


@pytest.fixture
def forest_parts(monkeypatch) -> list[list[tuple]]:
    """Capture the last forest fit's labels and features by partition (target: 200 rows each)."""
    partitions = []
    original_fit = trees.RandomForestRegressor.fit

    def spy_fit(estimator, df):
        rows_by_partition = {}
        for row in df.withColumn("part", spark_partition_id()).collect():
            rows_by_partition.setdefault(row.part, []).append(
                (row.label, *row.features)
            )
        partitions[:] = rows_by_partition.values()
        return original_fit(estimator, df)

    monkeypatch.setattr(trees, "_ROWS_PER_TASK", 200)
    monkeypatch.setattr(trees.RandomForestRegressor, "fit", spy_fit)
    return partitions


def test_forest_clusters_large_log_without_dropping_rows(
    spark, monkeypatch, forest_parts
):
    log_df = make_ordered_log(spark, 4000).sortWithinPartitions(xxhash64("row_id"))
    trees.fit_forest(log_df, n_trees=2, max_depth=2)
    (original_rows,) = forest_parts
    monkeypatch.setattr(trees, "_FEW_ROWS_TO_ORDER", 0)
    monkeypatch.setattr(trees, "_MIN_GUIDE_ROWS", 0)
    monkeypatch.setattr(trees, "_GUIDE_ROWS_PER_TASK", 100)
    trees.fit_forest(log_df, n_trees=2, max_depth=2)
    clustered_rows = [row for partition in forest_parts for row in partition]
    assert sorted(clustered_rows) == sorted(original_rows)
    assert max(map(len, forest_parts)) < 300

    def count_threshold_crossings(rows):
        return np.count_nonzero(np.diff([col_1 > 50 for _, col_1, *_ in rows]))

    assert (
        count_threshold_crossings(clustered_rows)
        < count_threshold_crossings(original_rows) / 4
    )


def test_forest_distributes_identical_rows_across_partitions(
    spark, monkeypatch, forest_parts
):
    monkeypatch.setattr(trees, "_FEW_ROWS_TO_ORDER", 0)
    constant_cols = {"col_1": lit(1.0), "col_14": lit("a"), "col_15": lit("b")}
    trees.fit_forest(
        make_ordered_log(spark, 4000).withColumns(constant_cols), n_trees=2, max_depth=2
    )
    assert sum(map(len, forest_parts)) == 4000 and max(map(len, forest_parts)) < 300


def test_forest_has_lifts_for_frequent_values_only(spark):
    values = F.expr("CASE WHEN row_id < 60 THEN '' WHEN row_id < 70 THEN 'rare' END")
    overrides = {
        "label": F.expr("float(row_id < 30)"),
        "col_14": values,
        "col_15": values,
    }
    forest = trees.fit_forest(
        make_ordered_log(spark, 120).withColumns(overrides), n_trees=1, max_depth=1
    )
    lift = math.log((30 + 12.5) / (30 + 37.5)) - math.log(30 / 90)
    indexes = term_indexes(["col_14=", "col_15="], 2**31 - 1).tolist()
    assert dict(forest.lifts.collect()) == pytest.approx(dict.fromkeys(indexes, lift))


@pytest.fixture
def many_splits(spark, monkeypatch) -> DataFrame:
    """Return a log with ten 60-row partitions per core and set the per-task row limit to 100."""
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 100)
    return make_ordered_log(
        spark, 600 * get_total_cores(spark), 10 * get_total_cores(spark)
    )


def test_ridge_fit_does_not_coalesce_beyond_row_limit(many_splits, fullest_fit_tasks):
    fit.fit_feature_weights(many_splits, Settings(16, max_iter=1))
    assert fullest_fit_tasks == [60]


def test_resumed_fit_does_not_coalesce_beyond_row_limit(
    many_splits, fullest_fit_tasks, tmp_path
):
    with hashed_dataset(many_splits, num_features=16) as data:
        for stop_after in (1, 2):
            refit.resumable_fit(data, str(tmp_path), stop_after=stop_after)
    assert fullest_fit_tasks == [60, 60]


def test_warm_start_does_not_coalesce_beyond_row_limit(many_splits, fullest_fit_tasks):
    result = refit.warm_start(many_splits, ClickModel(16), Settings(max_iter=1))
    assert result.n_train == many_splits.count()
    assert fullest_fit_tasks == [60]


def test_resumed_fit_does_not_coalesce_large_partitions_in_skewed_input(
    spark, monkeypatch, fullest_fit_tasks, tmp_path
):
    n_partitions = 40 * get_total_cores(spark)
    settings = Settings(16, max_iter=2)
    row_id = col("row_id")
    # Skew the input: a fifth of the partitions keep all 60 rows, and the rest keep one row each.
    skew_filter = (row_id < 12 * n_partitions) | (row_id % 60 == 0)
    log_df = make_ordered_log(spark, 60 * n_partitions, n_partitions).filter(
        skew_filter
    )

    def stop_and_resume_fit(checkpoint_dir):
        with hashed_dataset(log_df, num_features=16) as data:
            refit.resumable_fit(data, str(checkpoint_dir), settings, stop_after=1)
            return refit.resumable_fit(data, str(checkpoint_dir), settings)

    expected = stop_and_resume_fit(tmp_path / "merged")
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 100)
    assert stop_and_resume_fit(tmp_path / "bounded") == pytest.approx(expected)
    assert fullest_fit_tasks[2:] == [60, 60]


@pytest.mark.parametrize("n_labelled", [50, 150])
def test_warm_start_partition_sizing_includes_unlabelled_rows(
    many_splits, monkeypatch, n_labelled
):
    n_rows = many_splits.count()
    rows_per_task = []
    original_fit = fit.LogisticRegression.fit
    has_label = col("row_id") % (n_rows // n_labelled) == 0
    log_df = many_splits.withColumn("label", when(has_label, col("label")))

    def spy_fit(estimator, df):
        rows_per_task.append(n_rows / df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(fit.LogisticRegression, "fit", spy_fit)
    bounded_result = refit.warm_start(log_df, ClickModel(16), Settings(max_iter=1))
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", n_rows)
    coalesced_result = refit.warm_start(log_df, ClickModel(16), Settings(max_iter=1))
    assert rows_per_task == [60, n_rows]
    assert bounded_result.n_train == n_labelled
    assert bounded_result.final_objective == pytest.approx(
        coalesced_result.final_objective
    )
