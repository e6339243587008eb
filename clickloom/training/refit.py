"""Resume training from a checkpoint, or warm-start from a saved model."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clickloom.models import ClickModel
from clickloom.runtime.progress import (
    last_progress,
    pack_arrays,
    save_progress,
    unpack_arrays,
)
from clickloom.settings import Settings
from clickloom.sources.model_store import save_model
from clickloom.training.dataset import Dataset, hashed_dataset
from clickloom.training.fit import find_constant_features, fit_dataset
from clickloom.training.splits import NO_HOLDOUT

CHECKPOINT_INTERVAL = 10


class RefitResult(NamedTuple):
    """A retrained model with its initial and final objective values."""

    model: ClickModel
    n_train: int
    start_objective: float
    final_objective: float


def warm_start(
    df: DataFrame, start: ClickModel, settings: Settings = Settings()
) -> RefitResult | None:
    """Fit the labelled rows, taking the hashing settings and initial weights from ``start``.

    Returns None if either class is missing.
    """
    with hashed_dataset(df, [NO_HOLDOUT], *start.hashing) as data:
        # The solver zeroes constant features' weights, so add their contribution to the intercept.
        indexes, constants = find_constant_features(data)
        intercept = start.intercept + np.nansum(start.weights_at(indexes) * constants)
        fit = fit_dataset(data, settings, start=replace(start, intercept=intercept))
    if fit is None:
        return None
    n_train = data.sizes[NO_HOLDOUT].train.rows
    return RefitResult(fit.model, n_train, fit.objectives[0], fit.objectives[-1])


def resumable_fit(
    data: Dataset,
    folder: str,
    settings: Settings = Settings(),
    stop_after: int | None = None,
) -> dict[int, float]:
    """Fit with checkpointing, from the latest checkpoint in ``folder`` or else from zero weights.

    ``stop_after`` pauses training at that iteration. The final model is saved to ``<folder>/model``.
    Returns each checkpoint's objective by iteration, or an empty dict if either class is missing.
    """
    spark = data.rows.sparkSession
    train_counts = data.sizes[NO_HOLDOUT].train
    checkpoint_dir = f"{folder}/progress"
    if not train_counts.has_both_labels:
        return {}
    fingerprint = [
        data.blank.num_features,
        settings.reg_param,
        settings.elastic_net_param,
        *train_counts,
    ]
    model, history, converged = None, {}, False
    if checkpoint := last_progress(spark, checkpoint_dir):
        saved_state = unpack_arrays(checkpoint.content)
        if not np.array_equal(saved_state["problem"], fingerprint):
            raise ValueError(
                f"The progress in {folder} belongs to other rows or settings."
            )
        model = data.blank.with_arrays(saved_state)
        converged = bool(saved_state["converged"])
        history = {
            int(iteration): float(value) for iteration, value in saved_state["history"]
        }

    target_iter = (
        settings.max_iter if stop_after is None else min(stop_after, settings.max_iter)
    )
    while (last_iter := max(history, default=0)) < target_iter:
        steps = min(
            CHECKPOINT_INTERVAL - last_iter % CHECKPOINT_INTERVAL,
            target_iter - last_iter,
        )
        objectives = [history.get(last_iter)]
        if not converged:
            fit = fit_dataset(data, replace(settings, max_iter=steps), start=model)
            converged = len(fit.objectives) <= steps
            # If the solver ran no iterations, keep the existing model and its objective.
            if model is None or len(fit.objectives) > 1:
                model, objectives = fit
        history.setdefault(last_iter, objectives[0])
        history[last_iter + steps] = objectives[-1]
        # The final checkpoint marks training as complete, so the model must be saved first.
        if last_iter + steps == settings.max_iter:
            save_model(spark, model, f"{folder}/model")
        state = {
            "problem": fingerprint,
            "history": list(history.items()),
            "converged": converged,
        }
        save_progress(
            spark,
            checkpoint_dir,
            last_iter + steps,
            pack_arrays(model.arrays() | state),
        )
    return history
