"""Click prediction on large advertising logs. Paths may be local or URIs that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.scoring import score
from clickloom.plans import (
    experiments,
    holdout,
    ledger,
    logs,
    models,
    profiles,
    streams,
)
from clickloom.runtime.frames import create_local_df
from clickloom.runtime.session import build_session
from clickloom.schema import FEATURE_COLUMNS, LEDGER_SCHEMA, LOG_COLUMNS
from clickloom.settings import Settings
from clickloom.sources.ledger import read_runs
from clickloom.sources.model_store import load_model, get_latest_model
from clickloom.sources.tables import read_table, stream_table
from clickloom.sources.text import write_head_lines, read_click_log
from clickloom.sources.warehouse import load_table
from clickloom.streaming import ingest, learning, monitors, promotion
from clickloom.streaming.sinks import await_all
from clickloom.training.dataset import hashed_dataset
from clickloom.training.experiment import LOG_SPLITS, run_on_log
from clickloom.training.refit import resumable_fit
from clickloom.training.sweeps import run_sweep

# The streams that need nothing but their rows and a folder, and the table that each one reads.
_SIMPLE_STREAM_JOBS = {
    "click-counts": (monitors.start_click_counts, "impressions"),
    "hash-occupancy": (monitors.start_hash_occupancy, "impressions"),
    "hourly-accuracy": (monitors.start_hourly_accuracy, "holdout_scores"),
    "running-auc": (monitors.start_running_auc, "holdout_scores"),
    "online-training": (learning.start_online_training, "impressions"),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``plans`` modules, by name."""
    return {
        name: query
        for module in (experiments, holdout, ledger, logs, models, profiles, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(**{name: getattr(args, name) for name in asdict(Settings())})


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and test a model on a raw log, and append the run to a ledger."""
    choices = {"split": args.split, "input_cols": args.input_cols}
    record = run_on_log(
        spark, args.log, args.ledger, _settings_from_args(args), args.save_to, **choices
    )
    return create_local_df(spark, [record], LEDGER_SCHEMA)


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model on all of a raw log. Run it again on the same folder to resume after a stop."""
    with hashed_dataset(
        read_click_log(spark, args.log), num_features=args.num_features
    ) as data:
        history = resumable_fit(data, args.folder, _settings_from_args(args))
    return create_local_df(spark, history.items(), "iteration int, objective double")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a raw log with the newest model in a folder."""
    return score(read_click_log(spark, args.log), get_latest_model(spark, args.models))


def _cut(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the first lines of a raw log, in place of an earlier cut."""
    write_head_lines(spark, args.source, args.destination, args.lines)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rows of a catalog table by a raw log, unless that is damaged."""
    load_table(spark, args.log, args.namespace, args.table, args.delimiter)


def _runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the runs in a ledger."""
    return read_runs(spark, args.ledger)


def _sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the requested settings of a data folder that a ledger doesn't hold yet."""
    tables = (
        read_table(spark, args.data, name) for name in ("impressions", "sweep_settings")
    )
    return run_sweep(*tables, args.ledger, args.name)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a data folder. Run it again on the same folder to resume it."""
    if args.job == "load":
        lines = stream_table(spark, args.data, "log_lines")
        await_all(*ingest.start_loading(lines, args.table, args.folder, args.interval))
    elif args.job == "score":
        lines = stream_table(spark, args.data, "log_lines")
        model = get_latest_model(spark, args.data)
        await_all(ingest.start_scoring(lines, model, args.folder, args.interval))
    elif args.job == "serve":
        rows = stream_table(spark, args.data, "impressions")
        model = load_model(spark, args.data)
        window = {"window_days": args.window_days}
        await_all(
            promotion.start_serving(rows, model, args.folder, args.interval, **window)
        )
    else:
        start, table = _SIMPLE_STREAM_JOBS[args.job]
        await_all(
            start(
                stream_table(spark, args.data, table),
                args.folder,
                interval=args.interval,
            )
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the tables of a data folder."""
    return get_named_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, **positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, meaning in positionals.items():
            added.add_argument(name, help=meaning)
        return added

    log = "headerless tab-separated files"
    data = "a folder of <table>.parquet"
    runs_folder = "a folder of CSV run records"
    own_folder = "where the job keeps what it writes"
    train = command(_train, log=log, ledger=runs_folder)
    train.add_argument("--save-to", help="a folder of models to add the fitted one to")
    train.add_argument(
        "--split",
        choices=LOG_SPLITS,
        default="line",
        help="by a line's text (the default), or each line at random",
    )
    train.add_argument(
        "--input-cols",
        nargs="+",
        choices=LOG_COLUMNS,
        default=FEATURE_COLUMNS,
        metavar="COLUMN",
        help="the columns to hash; by default col_1 to col_39",
    )
    fit = command(_fit, log=log, folder=own_folder)
    scoring = command(_score, log=log, models="a folder of saved models")
    cut = command(_cut, source=log, destination="the folder to write")
    cut.add_argument("lines", type=int, help="how many lines to keep")
    load = command(
        _load, log=log, namespace="created if missing", table="created if missing"
    )
    load.add_argument(
        "--delimiter", default="\t", help="one character; a tab by default"
    )
    runs = command(_runs, ledger=runs_folder)
    sweeping = command(_sweep, data=data, ledger=runs_folder)
    sweeping.add_argument(
        "--name", default="sweep", help="tells sweeps in one ledger apart"
    )
    stream = command(_stream)
    stream.add_argument("job", choices=["load", "score", "serve", *_SIMPLE_STREAM_JOBS])
    stream.add_argument("data", help=data)
    stream.add_argument("folder", help=own_folder)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, stop once caught up"
    )
    stream.add_argument(
        "--table", default="clicks", help="the catalog table of the job 'load'"
    )
    stream.add_argument(
        "--window-days",
        type=int,
        default=promotion.WINDOW_DAYS,
        help="the days that a refit of the job 'serve' trains on (%(default)s)",
    )
    query = command(_query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data", help=data)

    for fitting in (train, fit):
        for name, default in asdict(Settings()).items():
            option = "--" + name.replace("_", "-")
            fitting.add_argument(
                option, type=type(default), default=default, help=f"({default})"
            )
    for reporting in (train, fit, scoring, runs, sweeping, query):
        reporting.add_argument(
            "--output", help="a new Parquet folder; by default rows are shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=False)
