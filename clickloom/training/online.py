"""Online learning for a click model, processing each batch only once.

Each batch is warm-started from the current weights, and the result is averaged into them, weighted
by the batch's fraction of all rows so far (parameter mixing; McDonald, Hall and Mann, 2010).
Overfitting to one batch's rare features is averaged out by the batches that lack them.
"""

import math
from dataclasses import replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from clickloom.models import ClickModel
from clickloom.settings import Settings
from clickloom.training.dataset import hashed_dataset
from clickloom.training.fit import fit_dataset, calibrate_intercept
from clickloom.training.splits import NO_HOLDOUT, SplitRole

PENALTY_ROWS = 3000


class OnlineLearner(NamedTuple):
    """A model and the number of rows it has been trained on."""

    model: ClickModel
    n_rows: int = 0

    def after(self, batch_df: DataFrame, penalty_rows: float = PENALTY_ROWS) -> Self:
        """Return the learner updated with a batch's labelled rows.

        Small batches are noisy, so the penalty is the larger of the default and ``penalty_rows``
        divided by the batch's labelled row count. Pass 0 to always use the default.
        """
        current_model = self.model
        # Each batch is fitted separately, so its gradients only need the features it contains.
        with hashed_dataset(
            batch_df, [NO_HOLDOUT], *current_model.hashing, compact=True
        ) as data:
            train_counts = data.sizes[NO_HOLDOUT].train
            if not train_counts.rows:
                return self
            current_model = (
                calibrate_intercept(data, NO_HOLDOUT, SplitRole.TRAIN, current_model)
                if self.n_rows
                else current_model
            )
            settings = Settings(
                reg_param=max(Settings.reg_param, penalty_rows / train_counts.rows)
            )
            fit = fit_dataset(
                data, settings, start=current_model if self.n_rows else None
            )

        # A single-class batch only informs the click rate, so it gets an intercept-only model.
        log_odds = math.log(
            (train_counts.clicks + 0.5) / (train_counts.non_clicks + 0.5)
        )
        batch_model = fit.model if fit else replace(data.blank, intercept=log_odds)
        n_rows = self.n_rows + train_counts.rows
        return type(self)(
            current_model.mixed_with(batch_model, train_counts.rows / n_rows), n_rows
        )
