"""Approximate and randomized queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom.plans import holdout, holdout_sql, profiles
from clickloom.schema import CATEGORY_COLUMNS, COUNT_COLUMNS
from tests import brute_force
from tests.helpers import run_sql, read_table_rows

pytestmark = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)


def scores_by_run(folder: str) -> dict[int, np.ndarray]:
    """Return each run's valid rows as a 2 x n array of labels and probabilities."""
    runs = defaultdict(list)
    for row in brute_force.filter_labelled(read_table_rows(folder, "holdout_scores")):
        if row["probability"] is not None and 0 <= row["probability"] <= 1:
            runs[row["run_id"]].append((row["label"], row["probability"]))
    return {run_id: np.array(rows).T for run_id, rows in runs.items()}


def value_counts(rows: list[dict]) -> Counter:
    return Counter(
        (c, row[c]) for row in rows for c in CATEGORY_COLUMNS if row[c] is not None
    )


def test_approx_distinct_terms(spark, data_dir):
    counts = value_counts(read_table_rows(data_dir, "impressions"))
    actual = profiles.approx_distinct_terms(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == ["all", *CATEGORY_COLUMNS]
    for name, n_filled, n_distinct, width in actual:
        column_counts = [
            count for (column, _), count in counts.items() if name in (column, "all")
        ]
        assert n_filled == sum(column_counts)
        assert n_distinct == pytest.approx(len(column_counts), rel=0.03)
        assert width == min(2**bits for bits in range(63) if 2**bits >= n_distinct)


def test_approx_numeric_quantiles(spark, data_dir):
    rows = read_table_rows(data_dir, "impressions")
    actual = (
        profiles.approx_numeric_quantiles(spark, data_dir)
        .orderBy("per_mille")
        .collect()
    )
    for name in COUNT_COLUMNS:
        values = sorted(
            value
            for row in rows
            for *_, value in brute_force.extract_terms(row, [name])
        )
        quantiles = [row for row in actual if row.column_name == name]
        assert [row.per_mille for row in quantiles] == (
            [10, 250, 500, 750, 990, 999] if values else []
        )
        assert [row.value for row in quantiles] == sorted(
            row.value for row in quantiles
        )
        for _, per_mille, n_values, value in quantiles:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.0005 * n_values + 1
            assert n_values == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= n_values * per_mille / 1000
                <= max_rank + tolerance
            )


def test_approx_frequent_values(spark, data_dir):
    rows = read_table_rows(data_dir, "impressions")
    counts = value_counts(rows)
    result = profiles.approx_frequent_values(spark, data_dir)
    actual = {(row.column_name, row.value): row.n_rows for row in result.collect()}
    assert {key for key, count in counts.items() if count >= 0.01 * len(rows)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert counts[key] >= 0.005 * len(rows)
        assert abs(estimate - counts[key]) <= 0.002 * len(rows)


def test_random_split(spark, data_dir):
    rows = read_table_rows(data_dir, "impressions")
    split_by_row_id = dict(profiles.split_random(spark, data_dir).collect())
    assert split_by_row_id == dict(profiles.split_random(spark, data_dir).collect())
    assert sorted(split_by_row_id) == sorted(row["row_id"] for row in rows)
    groups = defaultdict(list)
    for row in rows:
        for group in ("all", f"day {row['log_day']}", f"label {row['label']}"):
            groups[group].append(split_by_row_id[row["row_id"]])
    for splits in groups.values():
        assert (
            abs(splits.count("test") - len(splits) / 10)
            <= 1.5 * math.sqrt(len(splits)) + 2
        )


def test_binned_auc(spark, data_dir):
    exact = run_sql(holdout_sql.AUC_EXACT, data_dir).to_pylist()
    actual = {
        row.run_id: row.asDict()
        for row in holdout.auc_binned(spark, data_dir).collect()
    }
    assert actual == {row["run_id"]: pytest.approx(row, abs=0.002) for row in exact}


def test_downsampled_roc_curve(spark, data_dir):
    exact = run_sql(holdout_sql.ROC_CURVE, data_dir).to_pandas().dropna()
    actual = (
        holdout.roc_curve_downsampled(spark, data_dir).orderBy("point_no").toPandas()
    )
    assert set(actual.run_id) == set(exact.run_id)
    for run_id, sampled in actual.groupby("run_id"):
        curve = exact[exact.run_id == run_id].set_index("threshold")[["tpr", "fpr"]]
        rates = sampled[["tpr", "fpr"]].to_numpy()
        assert (
            sampled.point_no.tolist() == list(range(1, len(sampled) + 1))
            and len(sampled) <= 1002
        )
        assert sampled.threshold.is_monotonic_decreasing and rates[-1].tolist() == [
            1,
            1,
        ]
        assert rates == pytest.approx(
            curve.loc[sampled.threshold].to_numpy(), abs=1e-12
        )
        assert (
            np.abs(curve.to_numpy()[:, None] - rates).max(axis=2).min(axis=1).max()
            <= 0.005
        )


def test_recalibration(spark, data_dir):
    expected = {}
    for run_id, (labels, scores) in scores_by_run(data_dir).items():
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        if len(set(labels)) < 2 or len(set(clipped)) < 2:
            continue
        design = np.stack([np.log(clipped / (1 - clipped)), np.ones(len(labels))])
        coefs, l2_penalty = np.zeros(2), np.diag([1e-4 * len(labels), 0])
        for _ in range(100):
            predicted = brute_force.sigmoid(coefs @ design)
            hessian = design * predicted * (1 - predicted) @ design.T + l2_penalty
            coefs -= np.linalg.solve(
                hessian, design @ (predicted - labels) + l2_penalty @ coefs
            )
        losses = [
            np.mean(np.logaddexp(0, m) - labels * m)
            for m in (design[0], coefs @ design)
        ]
        expected[run_id] = pytest.approx((len(labels), *coefs, *losses), rel=1e-6)
    actual = holdout.recalibrate_run_scores(spark, data_dir).collect()
    assert {row.run_id: row[1:] for row in actual} == expected
