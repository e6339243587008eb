"""Check metrics against hand-computed values and prefix sums against plain Python."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.operators import auc, curves, metrics
from clickloom.operators.ordering import with_prefix_sums
from clickloom.runtime.frames import create_local_df

SCORES = [(1.0, 0.9), (0.0, 0.8), (1.0, 0.8), (1.0, 0.5), (0.0, 0.3), (0.0, 0.1)]


@pytest.fixture
def scored(spark):
    return create_local_df(spark, SCORES, "label float, probability double")


@pytest.mark.parametrize(
    "area", [auc.area_under_roc, auc.binned_area_under_roc, curves.auc_interval]
)
def test_auc_counts_tied_pair_as_half(scored, area):
    assert area(scored).first().auc == pytest.approx(7.5 / 9)


@pytest.mark.parametrize("measure", [metrics.accuracy, auc.auc_and_accuracy])
def test_probability_at_threshold_predicts_no_click(scored, measure):
    assert measure(scored).first().accuracy == pytest.approx(4 / 6)


def test_tied_scores_form_one_roc_point(scored):
    points = curves.roc_curve(scored).orderBy("point_no").collect()
    actual = [(point.false_positives, point.true_positives) for point in points]
    assert actual == [(0, 1), (1, 2), (1, 3), (2, 3), (3, 3)]


def test_auc_is_null_for_single_class(scored):
    assert auc.area_under_roc(scored.filter("label = 1")).first().auc is None


@settings(database=None, deadline=None, max_examples=10)
@given(
    rows=st.dictionaries(
        st.tuples(st.sampled_from([None, "a", "b"]), st.integers(-20, 20)),
        st.integers(0, 9),
        min_size=20,
    ),
    cuts=st.sets(st.integers(-25, 25).map(float), min_size=1).map(sorted),
    descending=st.booleans(),
)
def test_prefix_sums_are_independent_of_range_boundaries(spark, rows, cuts, descending):
    df = create_local_df(
        spark, [(*key, n) for key, n in rows.items()], "g string, x int, n int"
    )
    actual = with_prefix_sums(df, ["g"], ["x"], ["n"], descending, cuts).collect()
    assert {(row.g, row.x): row.n for row in actual} == rows and len(actual) == len(
        rows
    )
    for row in actual:
        group_counts = {x: n for (group, x), n in rows.items() if group == row.g}
        preceding = [
            n
            for x, n in group_counts.items()
            if (x > row.x if descending else x < row.x)
        ]
        assert (row.n_before, row.n_total) == (
            sum(preceding),
            sum(group_counts.values()),
        )
