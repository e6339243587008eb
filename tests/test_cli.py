"""End-to-end CLI tests, from a raw log to a run ledger, a table and scores."""

import pyarrow.parquet as pq
import pytest

from clickloom.cli import main
from clickloom.streaming.monitors import read_running_auc
from tests.awkward_tables import make_log_line
from tests.helpers import read_text_lines

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    main(list(map(str, args)))


@pytest.fixture
def log(tmp_path):
    lines = [
        make_log_line(str(int(n % 10 > 6)), str(n % 10), f"{n:08x}") for n in range(400)
    ]
    (tmp_path / "day_0").write_text("\n".join(lines))
    return tmp_path / "day_0"


def test_cut_train_runs_and_score_commands(log, tmp_path):
    subset_path, ledger_path, models_path = (
        tmp_path / name for name in ("cut", "ledger", "models")
    )
    run("cut", log, subset_path, 300)
    assert read_text_lines(subset_path) == log.read_text().split("\n")[:300]

    run(
        "train",
        subset_path,
        ledger_path,
        "--num-features",
        16,
        "--elastic-net-param",
        1,
        "--save-to",
        models_path,
    )
    run("train", log, ledger_path, "--reg-param", 0.5, "--max-iter", 5)
    run("runs", ledger_path, "--output", tmp_path / "runs")
    subset_run, full_run = (
        pq.read_table(tmp_path / "runs").sort_by("n_samples").to_pylist()
    )
    assert (
        subset_run["numFeatures"],
        subset_run["n_samples"],
        subset_run["elasticNetParam"],
    ) == (16, 300, 1)
    assert (full_run["n_samples"], full_run["regParam"], full_run["maxIter"]) == (
        400,
        0.5,
        5,
    )
    assert subset_run["AUC"] > 0.95

    run("score", log, models_path, "--output", tmp_path / "scores")
    scores = pq.read_table(tmp_path / "scores").to_pandas()
    assert (scores.prediction == scores.label).sum() > 380


def test_load_and_fit_commands(spark, log, tmp_path, capsys):
    run("load", log, "from_the_command_line", "day_0")
    assert spark.table("from_the_command_line.day_0").where("label").count() == 120
    run("fit", log, tmp_path / "fit", "--max-iter", 10)
    assert "objective" in capsys.readouterr().out


def test_query_and_stream_commands(spark, awkward, tmp_path, capsys):
    run("query", "count_samples", awkward)
    assert "day_-1" in capsys.readouterr().out
    run("stream", "running-auc", awkward, tmp_path)
    assert read_running_auc(spark, str(tmp_path)).count() == 8


def test_rejects_unknown_query(awkward):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", awkward)
