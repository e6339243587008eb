"""Run multiple train/test experiments on the same impression log.

Trials with the same hashing config share one scan and one cached copy of the feature vectors,
regardless of their splits and regularization. Different hash widths also share the scan and the
hashing if they divide a common width. Fits too small to saturate the cluster run concurrently,
unless they are being timed.
"""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from clickloom.models import ModelTooLarge
from clickloom.runtime.threads import run_concurrently
from clickloom.schema import FEATURE_COLUMNS
from clickloom.settings import Settings
from clickloom.sources.ledger import RunRecord
from clickloom.training.dataset import (
    Dataset,
    find_common_hash_width,
    hashed_dataset,
    shared_hashing,
)
from clickloom.training.fit import (
    FitResult,
    EvaluationMetrics,
    fit_dataset,
    fits_at_once,
    measure,
)
from clickloom.training.splits import Split

# Capped because each split adds a column to its dataset.
TRIALS_PER_DATASET = 32


@dataclass(frozen=True, eq=False)
class Trial:
    """A single experiment, identified by a caller-supplied ``key``."""

    key: Hashable
    split: Split
    settings: Settings = Settings()
    input_cols: tuple[str, ...] = FEATURE_COLUMNS

    @property
    def hashing(self) -> tuple[int, tuple[str, ...]]:
        """The hashing config: hash width and input columns."""
        return self.settings.num_features, self.input_cols


@dataclass(frozen=True)
class TrialResult:
    """A trial's result. Fitting needs both classes in the training set; metrics, in both sets.

    Times are wall-clock seconds. ``train_time`` includes reading and hashing the trial's rows.
    """

    trial: Trial
    n_samples: int
    n_train: int
    n_test: int
    fit: FitResult | None
    auc: float | None
    accuracy: float | None
    train_time: float
    eval_time: float

    def record(self) -> RunRecord:
        """Convert the result to a ledger record."""
        settings = self.trial.settings
        return RunRecord(
            settings.num_features,
            self.n_samples,
            self.auc,
            self.accuracy,
            self.train_time,
            self.eval_time,
            float(settings.reg_param),
            float(settings.elastic_net_param),
            settings.max_iter,
        )


def build_trials(candidates: Iterable[Settings], split: Split) -> list[Trial]:
    """Build one trial per candidate on the same split, keyed by its settings."""
    return [Trial(settings, split, settings) for settings in candidates]


def run_trials(
    df: DataFrame,
    trials: Sequence[Trial],
    timed: bool = False,
    deadline: float = math.inf,
) -> Iterator[TrialResult]:
    """Run the trials on impressions and yield results as they complete.

    ``timed`` trials run sequentially so that timings exclude waiting for resources. No trial starts
    once ``time.monotonic()`` has reached ``deadline``. A trial with too many features does not
    abort the others; its ``ModelTooLarge`` is raised at the end.
    """
    spark = df.sparkSession
    groups = _group_by_hashing_config(trials)
    concurrency = 1
    errors = []
    if len(groups) > 1 and not timed:
        max_features = max(trial.settings.num_features for trial in trials)
        concurrency = fits_at_once(spark, df.count(), max_features)

    if time.monotonic() >= deadline:
        return
    with _dataset_opener(df, trials) as open_dataset:
        for batch in batched(groups, concurrency):
            if time.monotonic() >= deadline:
                break
            with ExitStack() as stack:

                def prepare_dataset(group: Sequence[Trial]) -> Dataset:
                    return stack.enter_context(open_dataset(group))

                datasets = {}
                try:
                    for group, data in run_concurrently(
                        spark, prepare_dataset, batch, concurrency
                    ):
                        datasets |= dict.fromkeys(group, data)
                except ModelTooLarge as error:
                    errors.append(error)
                if datasets:
                    yield from _run_prepared_trials(datasets, timed, deadline)
    if errors:
        raise errors[0]


@contextmanager
def _dataset_opener(
    df: DataFrame, trials: Sequence[Trial]
) -> Iterator[Callable[[Sequence[Trial]], AbstractContextManager[Dataset]]]:
    """Yield a function that opens the dataset for a group of trials sharing a hashing config."""
    splits = list(dict.fromkeys(trial.split for trial in trials))
    widths = [trial.settings.num_features for trial in trials]
    common_width = None
    if (
        len({trial.input_cols for trial in trials}) == 1
        and len(splits) <= TRIALS_PER_DATASET
    ):
        common_width = find_common_hash_width(df, widths, trials[0].input_cols)
    if common_width is None:
        yield lambda group: hashed_dataset(
            df, [trial.split for trial in group], *group[0].hashing
        )
        return
    with shared_hashing(
        df, splits, common_width, trials[0].input_cols
    ) as open_at_width:
        yield lambda group: open_at_width(group[0].settings.num_features)


def _group_by_hashing_config(trials: Sequence[Trial]) -> list[tuple[Trial, ...]]:
    by_config = defaultdict(list)
    for trial in trials:
        by_config[trial.hashing].append(trial)
    return [
        batch
        for group in by_config.values()
        for batch in batched(group, TRIALS_PER_DATASET)
    ]


def _run_prepared_trials(
    datasets: Mapping[Trial, Dataset], timed: bool, deadline: float
) -> Iterator[TrialResult]:
    spark = next(iter(datasets.values())).rows.sparkSession
    max_train_rows = max(
        data.sizes[trial.split].train.rows for trial, data in datasets.items()
    )
    max_features = max(len(data.indexes) for data in datasets.values())
    concurrency = 1 if timed else fits_at_once(spark, max_train_rows, max_features)

    def run_if_before_deadline(trial: Trial) -> TrialResult | None:
        return (
            _run_trial(trial, datasets[trial]) if time.monotonic() < deadline else None
        )

    for _, result in run_concurrently(
        spark, run_if_before_deadline, datasets, concurrency
    ):
        if result:
            yield result


def _run_trial(trial: Trial, data: Dataset) -> TrialResult:
    n_samples, train, test = data.sizes[trial.split]
    fit_start = time.perf_counter()
    fit = fit_dataset(data, trial.settings, trial.split)
    fit_end = time.perf_counter()
    metrics = measure(data, trial.split, fit.model) if fit else EvaluationMetrics()
    timings = (
        n_samples * data.seconds_per_row + fit_end - fit_start,
        time.perf_counter() - fit_end,
    )
    return TrialResult(trial, n_samples, train.rows, test.rows, fit, *metrics, *timings)
