"""Hyperparameter search within a time budget, using successive halving.

All candidates are evaluated on a small sample, the top quarter on a larger one, and so on. They are
ranked on the validation set; only the best is refit on the full dataset and scored on the test set.
"""

import math
import time
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple, replace

from pyspark.sql import DataFrame

from clickloom.functions.hashing import is_holdout
from clickloom.models import ModelTooLarge
from clickloom.runtime.frames import cached, create_local_df
from clickloom.settings import SETTINGS_SCHEMA, SPLIT_SEED, Settings
from clickloom.training.splits import Split
from clickloom.training.trials import TrialResult, run_trials, build_trials

# Reduction factor: one in this many candidates advances to the next stage.
_NARROWING = 4

# Hash split threshold: rows below it are for training, the other non-test rows for validation.
_SEARCH_TRAIN_SHARE = 0.75
_SUBSET_SEED = SPLIT_SEED + 1


def build_candidate_grid(requested: Sequence[Settings]) -> list[Settings]:
    """Return the requested settings, then their other feature count and penalty combinations."""
    feature_counts = sorted({settings.num_features for settings in requested})
    grid = [
        replace(settings, num_features=n)
        for n in feature_counts
        for settings in requested
    ]
    return list(dict.fromkeys([*requested, *grid]))


def budgeted_search(
    df: DataFrame,
    candidates: Sequence[Settings],
    budget_seconds: float,
    max_initial_rows: int = 2_000_000,
) -> DataFrame:
    """Run successive halving and return one row per candidate for each stage it reached.

    ``seconds`` is the total elapsed time at the end of the stage. ``status`` is 'advanced',
    'dropped', 'best' for the final fit on the full dataset, or 'untried' if the budget ran out
    before the fit started or the model had too many features.

    The first stage is capped at ``max_initial_rows`` because cluster throughput is not yet known.
    After each stage, its measured throughput is used to reserve time for the final fit and to size
    the next stage's sample to its share of the remaining budget. If the budget does not allow a
    larger sample, the top-ranked candidate is selected. A running fit is never interrupted.
    """
    search_start, rows, active_candidates = time.monotonic(), [], list(candidates)
    deadline = search_start + budget_seconds
    stage, fraction, max_fraction = 1, 0.0, max_initial_rows / max(df.count(), 1)

    def record_stage(
        ranked: Sequence[TrialResult], n_selected: int, selected_status: str
    ) -> None:
        results = dict.fromkeys(active_candidates, (None, None, None, "untried"))
        for rank, result in enumerate(ranked):
            status = selected_status if rank < n_selected else "dropped"
            results[result.trial.settings] = (
                result.n_train,
                result.n_test,
                result.auc,
                status,
            )
        seconds = float(time.monotonic() - search_start)
        rows.extend(
            (stage, fraction, *astuple(key), *values, seconds)
            for key, values in results.items()
        )

    while len(active_candidates) > 1:
        fraction, stage_start = (
            min(max_fraction, _NARROWING ** -_count_stages(len(active_candidates))),
            time.monotonic(),
        )
        ranked = sorted(
            _compare(df, active_candidates, fraction, deadline), key=_ranking_key
        )
        n_selected, now = (
            min(math.ceil(len(active_candidates) / _NARROWING), len(ranked)),
            time.monotonic(),
        )
        if n_selected > 1:
            remaining_full_fits = (
                len(ranked) * fraction * (deadline - now) / (now - stage_start)
            )
            max_fraction = (
                (remaining_full_fits - 1) / _count_stages(n_selected) / n_selected
            )
            n_selected = n_selected if max_fraction > fraction else 1
        record_stage(ranked, n_selected, "advanced")
        stage, active_candidates = stage + 1, [
            result.trial.settings for result in ranked[:n_selected]
        ]

    fraction = 1.0
    record_stage(
        list(
            run_trials(
                df,
                build_trials(active_candidates, Split.by_row_id()),
                deadline=deadline,
            )
        ),
        1,
        "best",
    )
    return create_local_df(
        df.sparkSession,
        rows,
        f"stage int, row_share double, {SETTINGS_SCHEMA}, n_train bigint, n_test bigint,"
        " auc double, status string, seconds double",
    )


def _count_stages(n_candidates: int) -> int:
    return math.ceil(math.log2(n_candidates) / math.log2(_NARROWING))


def _compare(
    df: DataFrame, field: Sequence[Settings], share: float, deadline: float
) -> list[TrialResult]:
    """Evaluate candidates on a sample of the rows, skipping any not started by the deadline."""
    in_sample = ~is_holdout("row_id", train_share=share, seed=_SUBSET_SEED)
    validation_split = Split(is_holdout("row_id", train_share=_SEARCH_TRAIN_SHARE))
    results = []
    with cached(df.filter(in_sample & ~is_holdout("row_id"))) as sample_df, suppress(
        ModelTooLarge
    ):
        for result in run_trials(
            sample_df, build_trials(field, validation_split), deadline=deadline
        ):
            results.append(replace(result, fit=None))
    return results


def _ranking_key(outcome: TrialResult) -> tuple:
    """Return a sort key for descending AUC, breaking ties in favor of fewer features."""
    return outcome.auc is None, -(outcome.auc or 0.0), astuple(outcome.trial.settings)
