"""Experiments report split sizes and holdout metrics that match the exact reference solver."""

import math
import time
from itertools import groupby, pairwise
from statistics import fmean
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from clickloom.cli import get_named_queries
from clickloom.models import MAX_WEIGHTS_CONF, ModelTooLarge
from clickloom.operators.auc import area_under_roc
from clickloom.operators.sampling import split_train_test
from clickloom.plans import experiments, logs_sql, streams_sql
from clickloom.runtime.session import session_setting
from clickloom.schema import (
    CATEGORY_COLUMNS,
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    LOG_COLUMNS,
)
from clickloom.settings import Settings
from clickloom.sources.ledger import read_runs
from clickloom.sources.tables import read_table
from clickloom.training import search, sweeps, trials
from clickloom.training.splits import Split
from tests import brute_force
from tests.brute_force import ElasticNetProblem, run_reference_experiment, split
from tests.helpers import run_sql, read_table_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


def close_to(expected):
    return pytest.approx(expected, abs=0.005)


def collect_by_first_column(df) -> dict:
    return {row[0]: row[1:] for row in df.collect()}


@parametrize_data_dirs
def test_raw_log_experiment_matches_reference(spark, data_dir):
    lines = [
        row["line"]
        for row in read_table_rows(data_dir, "log_lines")
        if row["line"].strip(" \t")
    ]
    parsed = run_sql(logs_sql.READ_CLICK_LOG, data_dir).to_pylist()
    rows = [row | {"line": line} for row, line in zip(parsed, lines, strict=True)]
    (record,) = experiments.train_evaluate_record(spark, data_dir).collect()
    assert record[:4] == close_to(
        (2**18, len(rows), *run_reference_experiment(*split(rows, "line"))[2:])
    )
    assert min(record.trainTime, record.evalTime) > 0
    assert record[6:] == (0.01, 0.0, 50)


def test_warehouse_experiment_matches_reference(spark, awkward):
    rows = run_sql(streams_sql.STREAM_LOAD_LOG, awkward).to_pylist()
    (record,) = experiments.train_from_warehouse(spark, awkward).collect()
    assert record[1:4] == close_to(
        (len(rows), *run_reference_experiment(*split(rows, "line_id"))[2:])
    )


def test_random_split_experiment_beats_chance_and_is_reproducible(spark, medium):
    first, second = (
        experiments.train_on_random_split(spark, medium).first() for _ in range(2)
    )
    assert first.n_samples == len(read_table_rows(medium, "impressions"))
    assert first.AUC > 0.6
    assert first[:4] == pytest.approx(second[:4])


@parametrize_data_dirs
def test_per_day_experiments_are_independent(spark, data_dir):
    rows = brute_force.filter_labelled(read_table_rows(data_dir, "impressions"))
    assert collect_by_first_column(
        experiments.per_day_experiments(spark, data_dir)
    ) == {
        day: close_to(
            run_reference_experiment(
                *split([row for row in rows if row["log_day"] == day])
            )
        )
        for day in {row["log_day"] for row in rows}
    }


@parametrize_data_dirs
def test_backtest_trains_on_earlier_days_only(spark, data_dir):
    rows = brute_force.filter_labelled(read_table_rows(data_dir, "impressions"))
    expected = {}
    for day in sorted({row["log_day"] for row in rows})[-3:]:
        train = [row for row in rows if row["log_day"] < day]
        expected[day] = close_to(
            run_reference_experiment(
                train, [row for row in rows if row["log_day"] == day]
            )
        )
    assert (
        collect_by_first_column(experiments.rolling_day_backtest(spark, data_dir))
        == expected
    )


@parametrize_data_dirs
def test_learning_curve_uses_exact_log_prefixes(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "impressions"),
        key=lambda r: (r["log_day"], r["row_id"]),
    )
    actual = collect_by_first_column(experiments.subset_learning_curve(spark, data_dir))
    assert list(actual) == [10, 30, 100]
    for percent, (*metrics, train_time) in actual.items():
        size = math.ceil(len(rows) * percent / 100)
        assert metrics == close_to(
            [size, *run_reference_experiment(*split(rows[:size]))]
        )
        assert train_time > 0


@pytest.mark.parametrize(
    ("query", "feature_sets"),
    [
        (
            experiments.label_leak_comparison,
            {"without_label": FEATURE_COLUMNS, "with_label": LOG_COLUMNS},
        ),
        (
            experiments.column_group_ablation,
            {
                "numeric": COUNT_COLUMNS,
                "categorical": CATEGORY_COLUMNS,
                "all": FEATURE_COLUMNS,
            },
        ),
    ],
)
def test_fits_one_model_per_feature_set(spark, awkward, query, feature_sets):
    splits = split(read_table_rows(awkward, "impressions"))
    assert collect_by_first_column(query(spark, awkward)) == {
        name: close_to(run_reference_experiment(*splits, columns=cols))
        for name, cols in feature_sets.items()
    }


@parametrize_data_dirs
def test_holdout_keys_are_excluded_from_training(spark, data_dir):
    splits = split(read_table_rows(data_dir, "impressions"), "col_14")
    n_train, n_test, *metrics = run_reference_experiment(*splits)
    n_keys = [len({row["col_14"] or "" for row in split_rows}) for split_rows in splits]
    (actual,) = experiments.unseen_key_holdout(spark, data_dir).collect()
    assert tuple(actual) == close_to((n_train, n_test, *n_keys, *metrics))


def test_cross_validation_selects_highest_mean_auc(spark, awkward):
    rows = brute_force.filter_labelled(read_table_rows(awkward, "impressions"))
    actual = experiments.cross_validate_penalty(spark, awkward).collect()
    assert [row[:2] for row in actual] == [
        (r, fold) for r in (0.01, 0.1, 1) for fold in range(3)
    ]
    for reg_param, fold, *metrics, _ in actual:
        test = [
            row for row in rows if brute_force.seeded_hash(row["row_id"]) % 3 == fold
        ]
        train = [
            row for row in rows if brute_force.seeded_hash(row["row_id"]) % 3 != fold
        ]
        assert metrics == close_to(
            run_reference_experiment(train, test, reg=reg_param)[:3]
        )
    best = max(
        (0.01, 0.1, 1),
        key=lambda r: fmean(row.auc for row in actual if row.reg_param == r),
    )
    assert [row.chosen for row in actual] == [row.reg_param == best for row in actual]


@parametrize_data_dirs
def test_regularization_path_converges_for_every_reg_param(spark, data_dir):
    train, test = split(read_table_rows(data_dir, "impressions"))
    actual = collect_by_first_column(experiments.regularization_path(spark, data_dir))
    assert list(actual) == [0.1, 0.03, 0.01, 0.003]
    for reg_param, (objective, n_nonzero, auc) in actual.items():
        problem = ElasticNetProblem(train, reg_param, l1_share=0.5)
        optimum = problem.solve()
        assert objective == pytest.approx(problem.objective(optimum), rel=1e-5)
        assert n_nonzero == pytest.approx(
            sum(map(bool, optimum.weights.values())), rel=0.02, abs=1
        )
        assert auc == close_to(optimum.quality(test)[0])


def test_sweep_applies_defaults_and_rejects_out_of_range_settings(spark, awkward):
    splits = split(read_table_rows(awkward, "impressions"))
    actual = collect_by_first_column(experiments.sweep_with_restart(spark, awkward))
    assert actual[1] == actual[2]
    assert actual[1][:5] == (2**18, 0.01, 0.0, 50, "done")
    assert actual[5][4] == "done"
    assert {actual[setting_id][4:] for setting_id in range(6, 13)} == {
        ("rejected", None)
    }
    for width, reg, l1_ratio, _, _, auc in (actual[1], actual[3], actual[4]):
        assert auc == close_to(
            run_reference_experiment(*splits, reg=reg, l1_share=l1_ratio, width=width)[
                2
            ]
        )


def test_resumed_sweep_skips_completed_trials(spark, awkward, tmp_path, monkeypatch):
    tables = [
        read_table(spark, awkward, name) for name in ("impressions", "sweep_settings")
    ]
    fitted_widths = []
    failing_widths = {64}
    fit_dataset = trials.fit_dataset

    def flaky_fit(data, settings, *args):
        if settings.num_features in failing_widths:
            raise ConnectionError("stopped")
        fitted_widths.append(settings.num_features)
        return fit_dataset(data, settings, *args)

    monkeypatch.setattr(trials, "fit_dataset", flaky_fit)
    with pytest.raises(ConnectionError):
        sweeps.run_sweep(*tables, str(tmp_path))
    assert read_runs(spark, str(tmp_path)).count() == 4
    failing_widths.clear()
    assert (
        sweeps.run_sweep(*tables, str(tmp_path)).filter("auc IS NOT NULL").count() == 5
    )
    assert sorted(fitted_widths) == [1, 64, 2**18, 2**31 - 1]
    assert read_runs(spark, str(tmp_path)).count() == 5


def test_small_coefficient_still_determines_ranking(spark):
    # A huge outlier makes the feature's coefficient tiny, yet it separates the other rows perfectly.
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "id % 2 AS label", "IF(id < 2, 5e4, id % 2) AS col_1"
    )
    trial = trials.Trial("faint", Split(col("row_id") >= 19_000), input_cols=("col_1",))
    (result,) = trials.run_trials(df, [trial])
    assert result.auc == 1


def test_sweep_records_other_trials_when_model_is_too_large(spark, awkward, tmp_path):
    tables = [
        read_table(spark, awkward, name) for name in ("impressions", "sweep_settings")
    ]
    with session_setting(spark, MAX_WEIGHTS_CONF, "64"), pytest.raises(ModelTooLarge):
        sweeps.run_sweep(*tables, str(tmp_path))
    assert sorted(
        run.numFeatures for run in read_runs(spark, str(tmp_path)).collect()
    ) == [1, 64]


def test_fits_one_model_per_hash_width(spark, awkward):
    splits = split(read_table_rows(awkward, "impressions"))
    assert collect_by_first_column(
        experiments.hash_width_curve(spark, awkward).drop("train_time")
    ) == {
        width: close_to(run_reference_experiment(*splits, width=width))
        for width in (2**10, 2**14, 2**18, 2**22)
    }


def test_subset_is_split_by_line_number_and_fitted_with_and_without_label(
    spark, awkward
):
    lines = read_table_rows(awkward, "log_lines")
    line_numbers = {
        key: n
        for n, key in enumerate(sorted((r["file_id"], r["line_id"]) for r in lines), 1)
    }
    nonblank = [
        line_numbers[row["file_id"], row["line_id"]]
        for row in lines
        if row["line"].strip(" \t")
    ]
    _, test_df = split_train_test(spark.range(1, len(lines) + 1).toDF("line_no"))
    held_out = {line_no for (line_no,) in test_df.collect()}
    splits = ([], [])
    for line_no, row in zip(
        nonblank, run_sql(logs_sql.READ_CLICK_LOG, awkward).to_pylist(), strict=True
    ):
        splits[line_no in held_out].extend(brute_force.filter_labelled([row]))
    actual = collect_by_first_column(experiments.train_on_subset(spark, awkward))
    for name, columns in (
        ("without_label", FEATURE_COLUMNS),
        ("with_label", LOG_COLUMNS),
    ):
        assert actual[name][1:4] == close_to(
            (len(nonblank), *run_reference_experiment(*splits, columns=columns)[2:])
        )


def test_forest_is_comparable_to_linear_model(spark, given):
    large_dir = str(given / "sf0.1")
    forest_df = experiments.train_tree_ensemble(spark, large_dir)
    linear_df = experiments.train_save_and_score(spark, large_dir)
    assert sorted(forest_df.drop("probability").collect()) == sorted(
        linear_df.select("row_id", "label").collect()
    )
    assert (
        area_under_roc(forest_df).first().auc
        >= area_under_roc(linear_df).first().auc - 0.01
    )
    assert abs(forest_df.selectExpr("avg(probability - label)").first()[0]) <= 0.03


def test_search_prunes_candidates_and_evaluates_only_best_on_test_set(spark, medium):
    actual = experiments.budgeted_settings_search(spark, medium).collect()
    stages = [list(rows) for _, rows in groupby(actual, lambda row: row.stage)]
    for stage, next_stage in pairwise(stages):
        advanced = [row for row in stage if row.status == "advanced"]
        assert {row[2:6] for row in advanced} == {row[2:6] for row in next_stage}
        assert min(row.auc for row in advanced) >= max(
            r.auc for r in stage if r not in advanced
        )
        assert stage[0].n_train < next_stage[0].n_train
    (best,) = stages[-1]
    expected = run_reference_experiment(
        *split(read_table_rows(medium, "impressions")),
        reg=best.reg_param,
        l1_share=best.elastic_net_param,
        width=best.num_features,
    )
    assert (best.n_train, best.n_test, best.auc) == close_to(expected[:3])


@pytest.mark.parametrize(
    ("budget", "shares"),
    [
        (0, [1 / 16]),
        (2100, [1 / 16, 1]),
        (2500, [1 / 16, 1 / 8, 1]),
        (10**6, [1 / 16, 1 / 4, 1]),
    ],
)
def test_search_sizes_stages_to_time_budget(
    spark, awkward, monkeypatch, budget, shares
):
    clock = Mock(wraps=time, **{"monotonic.return_value": 0})
    compare = search._compare

    def slow_compare(df, stage_candidates, fraction, deadline):
        results = compare(df, stage_candidates, fraction, deadline)
        clock.monotonic.return_value += 1600 * fraction * len(results)
        return results

    for module in (search, trials):
        monkeypatch.setattr(module, "time", clock)
    monkeypatch.setattr(search, "_compare", slow_compare)
    candidates = [Settings(64, max_iter=max_iter) for max_iter in range(1, 6)]
    impressions = read_table(spark, awkward, "impressions")
    actual = search.budgeted_search(impressions, candidates, budget).collect()
    assert sorted({row.row_share for row in actual}) == shares
    assert [row.status == "untried" for row in actual if row.stage == 1] == [
        budget == 0
    ] * 5
    # Refitting the best candidate on all rows takes another 1600 seconds.
    assert clock.monotonic() + 1600 * (actual[-1].status == "best") <= budget


def test_search_ranks_every_fit_started_before_deadline(spark, awkward, monkeypatch):
    clock = Mock(wraps=time, **{"monotonic.return_value": 0})
    measure = trials.measure

    def slow_measure(*args):
        clock.monotonic.return_value += 10
        return measure(*args)

    for module in (search, trials):
        monkeypatch.setattr(module, "time", clock)
    monkeypatch.setattr(trials, "measure", slow_measure)
    monkeypatch.setattr(trials, "fits_at_once", lambda *_: 2)
    candidates = [Settings(64, max_iter=max_iter) for max_iter in range(1, 5)]
    actual = search.budgeted_search(
        read_table(spark, awkward, "impressions"), candidates, 1
    ).collect()
    assert sorted(row.status for row in actual[:4]) == [
        "advanced",
        "dropped",
        "untried",
        "untried",
    ]
    assert [(row.stage, row.status) for row in actual[4:]] == [(2, "untried")]


@pytest.mark.parametrize(
    "name",
    [
        n
        for n, query in get_named_queries().items()
        if query.__module__ == experiments.__name__
    ],
)
def test_auc_is_null_for_empty_tables(spark, empty, name):
    for row in get_named_queries()[name](spark, empty).collect():
        assert {key.lower(): value for key, value in row.asDict().items()}[
            "auc"
        ] is None
