"""Resumable hyperparameter sweeps over the requested settings."""

from collections import defaultdict
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from clickloom.runtime.frames import create_local_df
from clickloom.runtime.storage import exists
from clickloom.settings import SETTINGS_SCHEMA, Settings
from clickloom.sources.ledger import append_run, read_run_auc
from clickloom.training.splits import Split
from clickloom.training.trials import run_trials, build_trials


class ExperimentRequest(NamedTuple):
    """A requested experiment with defaults applied; ``settings`` is None if out of range."""

    setting_id: int
    values: tuple
    settings: Settings | None


def read_requests(requests_df: DataFrame) -> list[ExperimentRequest]:
    """Validate rows of ``setting_id`` and the four settings, replacing nulls with defaults."""
    defaults = asdict(Settings())
    setting_cols = [coalesce(name, lit(default)) for name, default in defaults.items()]
    requests = []
    for setting_id, *values in sorted(
        requests_df.select("setting_id", *setting_cols).collect()
    ):
        try:
            settings = Settings(*values)
        except ValueError:
            settings = None
        requests.append(ExperimentRequest(setting_id, tuple(values), settings))
    return requests


def run_sweep(
    df: DataFrame, requests_df: DataFrame, ledger_path: str, name: str = "sweep"
) -> DataFrame:
    """Run every valid request and record it exactly once, even across restarts.

    Each ledger file is named after the sweep, request id and settings, so it also serves as a
    completion marker. Requests with identical settings share one fit. A request with too many
    features raises ``ModelTooLarge`` after all other requests have been recorded.
    """
    spark = df.sparkSession
    requests = read_requests(requests_df)

    def get_filename(request: ExperimentRequest) -> str:
        return "_".join(map(str, (name, request.setting_id, *request.values))) + ".csv"

    pending = defaultdict(list)
    for request in requests:
        if request.settings and not exists(
            spark, f"{ledger_path}/{get_filename(request)}"
        ):
            pending[request.settings].append(request)
    for result in run_trials(df, build_trials(pending, Split.by_row_id()), timed=True):
        for request in pending[result.trial.key]:
            append_run(spark, result.record(), ledger_path, get_filename(request))

    def get_result(request: ExperimentRequest) -> tuple[str, float | None]:
        if request.settings is None:
            return "rejected", None
        return "done", read_run_auc(spark, ledger_path, get_filename(request))

    rows = [
        (request.setting_id, *request.values, *get_result(request))
        for request in requests
    ]
    schema = f"setting_id bigint, {SETTINGS_SCHEMA}, status string, auc double"
    return create_local_df(spark, rows, schema)
