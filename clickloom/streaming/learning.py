"""Online model training on a stream of impressions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from clickloom.models import ClickModel
from clickloom.runtime.frames import cached
from clickloom.runtime.progress import (
    last_progress,
    pack_arrays,
    save_progress,
    unpack_arrays,
)
from clickloom.settings import DEFAULT_NUM_FEATURES
from clickloom.streaming.sinks import start_foreach_batch
from clickloom.training.online import PENALTY_ROWS, OnlineLearner


class _TrainingState(NamedTuple):
    """The learner, with the last batch ID and latest log day it has processed."""

    learner: OnlineLearner
    batch_id: int = -1
    day: int = -(2**31)


def _load_latest_state(
    spark: SparkSession, folder: str, num_features: int
) -> _TrainingState:
    initial_model = ClickModel(num_features)
    checkpoint = last_progress(spark, f"{folder}/model")
    if checkpoint is None:
        return _TrainingState(OnlineLearner(initial_model))
    state = unpack_arrays(checkpoint.content)
    if (saved_num_features := state["num_features"]) != num_features:
        raise ValueError(
            f"The model in {folder} has the hash width {saved_num_features}, not {num_features}."
        )
    learner = OnlineLearner(initial_model.with_arrays(state), int(state["n_rows"]))
    return _TrainingState(learner, checkpoint.step, int(state["day"]))


def start_online_training(
    impressions: DataFrame,
    folder: str,
    interval: str | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
    penalty_rows: float = PENALTY_ROWS,
) -> StreamingQuery:
    """Update the model from each micro-batch's labelled rows and checkpoint it by batch ID.

    A backlog is processed one ``log_day`` at a time, with late rows assigned to the current day.
    Batches that are already checkpointed are skipped, so replays are idempotent. See
    ``OnlineLearner.after`` for ``penalty_rows``.
    """

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        learner, last_batch_id, day = _load_latest_state(
            batch_df.sparkSession, folder, num_features
        )
        if batch_id <= last_batch_id:
            return
        log_day, current_day = col("log_day"), day
        # Sort by day so that each day's filter can skip the cached blocks of other days.
        with cached(batch_df.sortWithinPartitions("log_day")) as cached_df:
            for (day,) in sorted(
                cached_df.select(greatest(log_day, lit(current_day)))
                .distinct()
                .collect()
            ):
                day_filter = log_day <= day if day == current_day else log_day == day
                learner = learner.after(cached_df.filter(day_filter), penalty_rows)
        state = {"num_features": num_features, "n_rows": learner.n_rows, "day": day}
        content = pack_arrays(learner.model.arrays() | state)
        save_progress(batch_df.sparkSession, f"{folder}/model", batch_id, content)

    return start_foreach_batch(impressions, train_batch, folder, interval)


def load_online_model(
    spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES
) -> ClickModel:
    """Load the latest model from ``start_online_training``; weights are zero if none is saved."""
    return _load_latest_state(spark, folder, num_features).learner.model
