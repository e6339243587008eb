"""Tests that check reports on small tables against hand-calculated values."""

import math
from datetime import timedelta

import pytest

from clickloom.cli import get_named_queries
from clickloom.schema import LEDGER_HEADER
from tests.awkward_tables import START, make_impression, make_log_line
from tests.brute_force import NUM_FEATURES, murmur
from tests.helpers import write_table

# row_id -> (day, label, col_1, col_14). The latest model's margins are 2, 2, 1, 0, -1 and -1.
ROWS = {
    1: (0, 1, 2, "a"),
    2: (0, 0, 2, "a"),
    3: (0, 1, 0, "a"),
    4: (1, 0, 2, "b"),
    5: (1, 1, 0, "b"),
    6: (1, 0, None, "c"),
}
WEIGHTS = {"col_1": 0.5, "col_14=a": 2.0}
# (label, probability) pairs for a single run.
SCORES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]
# File 2 was uploaded first. Some lines are intentionally malformed.
LINES = [
    (7, 1, make_log_line()),
    (9, 1, make_log_line(label="2")),
    (3, 1, ""),
    (5, 2, "cut"),
    (8, 2, " "),
]
# (AUC, training time in seconds) for each run in a single ledger file.
RUNS = [(0.7, 2), (0.8, 4), (0.8, 6), (0.7, 2), (0.6, 11)]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    records = [f"16,100,{auc},0.9,{seconds},1,0.01,0,50" for auc, seconds in RUNS]
    tables = {
        "impressions": [
            make_impression(row_id, day, label, col_1=count, col_14=site)
            for row_id, (day, label, count, site) in ROWS.items()
        ],
        "saved_models": [
            (n, START + timedelta(n), NUM_FEATURES, -1.0, 0.01, 0.0) for n in (1, 2)
        ],
        "model_weights": [
            (2, murmur(term) % NUM_FEATURES, weight) for term, weight in WEIGHTS.items()
        ],
        "holdout_scores": [
            (1, label, probability, START, START) for label, probability in SCORES
        ],
        "log_files": [(1, "day_0", START + timedelta(1)), (2, "day_1", START)],
        "log_lines": LINES,
        "ledger_lines": [
            ("runs", n, line) for n, line in enumerate([LEDGER_HEADER, *records], 1)
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)

    def run_report(name: str, *columns: str) -> list:
        rows = (
            get_named_queries()[name](spark, str(data_dir))
            .select(*columns)
            .dropna()
            .collect()
        )
        return [pytest.approx(tuple(row)) for row in sorted(rows)]

    return run_report


def test_saved_models_with_tied_scores(report):
    loss = sum(math.log(1 + math.exp(margin)) for margin in (-2, 2, -1, 0, 1, -1)) / 6
    intercept_only_loss = (math.log(1 + math.e) + math.log(1 + 1 / math.e)) / 2
    actual = report("evaluate_saved_models", "model_id", "auc", "accuracy", "log_loss")
    assert actual == [(1, 0.5, 0.5, intercept_only_loss), (2, 5 / 9, 4 / 6, loss)]


def test_column_ablation_with_tied_scores(report):
    actual = report(
        "column_knockout_auc",
        "column_name",
        "auc_full",
        "auc_without",
        "mean_abs_contribution",
    )
    assert ("col_1", 5 / 9, 6 / 9, 0.5) in actual
    assert ("col_14", 5 / 9, 3 / 9, 1.0) in actual
    assert ("col_2", 5 / 9, 5 / 9, 0.0) in actual


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "score_impressions",
            "row_id margin prediction",
            list(zip(ROWS, (2, 2, 1, 0, -1, -1), (1, 1, 1, 0, 0, 0))),
        ),
        ("auc_by_key", "col_14 auc", [("a", 0.25), ("b", 0)]),
        (
            "model_quality_by_day",
            "log_day auc uncovered_share",
            [(0, 0.25, 0), (1, 0.25, 1)],
        ),
        (
            "compare_newest_models",
            "log_day to_click n_mended n_broken",
            [(0, 3, 2, 1), (1, 0, 0, 0)],
        ),
        ("top_scored_by_day", "row_id place", list(zip(ROWS, (1, 2, 3, 1, 2, 3)))),
        (
            "name_model_weights",
            "top_term n_occurrences",
            [("col_1", 5), ("col_14=a", 3)],
        ),
        (
            "explain_scores",
            "row_id place contribution",
            [(1, 1, 2), (1, 2, 1), (2, 1, 2), (2, 2, 1), (3, 1, 2), (4, 1, 1)],
        ),
        (
            "feature_residuals",
            "weight n_rows observed",
            [(0, 1, 0), (0, 2, 1), (0.5, 3, 2), (2, 3, 2)],
        ),
        (
            "count_samples",
            "scope click_rate",
            [("all", 0.5), ("day_0", 2 / 3), ("day_1", 1 / 3)],
        ),
        (
            "numeric_column_profile",
            "n_null n_zero mean sd",
            [(1, 2, 1.2, math.sqrt(1.2))],
        ),
        (
            "category_column_profile",
            "n_distinct n_once top_value top_count",
            [(3, 1, "a", 3)],
        ),
        (
            "click_rate_by_value",
            "value n_rows lift",
            [("a", 3, 4 / 3), ("b", 2, 1), ("c", 1, 0)],
        ),
        ("new_values_by_day", "log_day n_new new_row_share", [(0, 1, 1), (1, 2, 1)]),
        (
            "hashed_feature_stats",
            "n_nonzero mean",
            [(1, 1 / 6), (2, 1 / 3), (3, 0.5), (3, 1)],
        ),
        (
            "validate_log_files",
            "file_id n_label n_good first_bad_line",
            [(1, 1, 1, 3), (2, 0, 0, 1)],
        ),
        ("head_of_whole_log", "line_no line_id", [(1, 5), (2, 8), (3, 3)]),
        ("ledger_settings_summary", "n_runs mean_auc rows_per_second", [(5, 0.72, 20)]),
        ("ledger_time_quality_front", "line_no", [(2,), (3,), (5,)]),
        (
            "accuracy_by_run",
            "true_positives false_positives false_negatives",
            [(2, 1, 1)],
        ),
        (
            "calibration_table",
            "bin_no click_rate",
            [(2, 0), (6, 0), (10, 1), (16, 0.5), (18, 1)],
        ),
        (
            "best_accuracy_threshold",
            "threshold n_predicted accuracy",
            [(0.3, 4, 5 / 6)],
        ),
        (
            "gains_by_decile",
            "decile captured",
            [(1, 1 / 3), (2, 2 / 3), (6, 1), (7, 1), (9, 1)],
        ),
        ("auc_standard_error", "std_error", [(math.sqrt(1 / 36 / 3 + 1 / 12 / 3),)]),
        ("auc_exact", "auc", [(7.5 / 9,)]),
        ("average_precision", "average_precision", [((1 + 2 / 3 + 3 / 4) / 3,)]),
        (
            "log_loss_by_run",
            "log_loss",
            [(-math.log(0.9 * 0.2 * 0.8 * 0.5 * 0.7 * 0.9) / 6,)],
        ),
    ],
)
def test_report(report, name, columns, expected):
    assert report(name, *columns.split()) == expected
