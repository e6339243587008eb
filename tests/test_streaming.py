"""Streaming queries match batch results despite out-of-order rows and repeated restarts."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from clickloom.operators.auc import area_under_roc
from clickloom.operators.parsing import filter_invalid_lines
from clickloom.plans import streams_sql
from clickloom.sources.model_store import get_latest_model
from clickloom.sources.tables import read_table, stream_table
from clickloom.sources.warehouse import create_unique_namespace
from clickloom.streaming import ingest, upserts
from clickloom.streaming.sinks import await_all
from clickloom.training.fit import fit_logistic
from clickloom.training.online import OnlineLearner
from tests.helpers import assert_same_rows, run_sql


def delete_last_commits(folder: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in folder.glob("checkpoint/**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a runner that streams a table in chunks with restarts and returns the job folder."""

    def run(
        source: str, name: str, start_job: Callable, chunk_fn: Callable | None = None
    ) -> str:
        table = pq.read_table(f"{source}/{name}.parquet")
        folder = tmp_path / "job"
        input_dir = tmp_path / "data" / f"{name}.parquet"
        input_dir.mkdir(parents=True)
        default_chunks = [
            table.take(np.arange(offset, len(table), 3)) for offset in range(3)
        ]
        for index, chunk in enumerate(chunk_fn(table) if chunk_fn else default_chunks):
            pq.write_table(chunk, input_dir / f"{index}.parquet")
            delete_last_commits(folder)
            queries = start_job(
                stream_table(spark, str(input_dir.parent), name), str(folder)
            )
            await_all(*queries if isinstance(queries, tuple) else [queries])
        return str(folder)

    return run


def test_upserts_are_idempotent_with_bounded_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PARTS", 3)
    expected = {}
    for batch_id, keys in enumerate(
        [range(5000), *[range(n, n + 10) for n in (0, 5, 4995, 7, 0)]]
    ):
        changes = spark.range(keys.start, keys.stop).selectExpr(
            "id", f"{batch_id} AS n"
        )
        upserts.upsert(changes, batch_id, str(tmp_path), ["id"])
        upserts.upsert(
            changes.selectExpr("id", "-1 AS n"), batch_id, str(tmp_path), ["id"]
        )
        expected |= dict.fromkeys(keys, batch_id)
    table = upserts.read_upserted_table(
        spark, str(tmp_path), "id bigint, n int", ["id"]
    )
    assert sorted(table.collect()) == sorted(expected.items())
    assert pq.read_table(tmp_path / "parts").num_rows < 5000 + 3 * 50


def test_loads_each_line_exactly_once(spark, awkward, feed):
    table = f"{create_unique_namespace(spark)}.clicks"
    folder = feed(
        awkward, "log_lines", lambda df, path: ingest.start_loading(df, table, path)
    )
    assert_same_rows(spark.table(table), run_sql(streams_sql.STREAM_LOAD_LOG, awkward))
    expected = filter_invalid_lines(read_table(spark, awkward, "log_lines")).toArrow()
    assert_same_rows(spark.read.parquet(f"{folder}/quarantine"), expected)


def test_scores_each_line_exactly_once(spark, awkward, feed):
    model = get_latest_model(spark, awkward)
    folder = feed(
        awkward, "log_lines", lambda df, path: ingest.start_scoring(df, model, path)
    )
    expected = run_sql(streams_sql.STREAM_SCORE_LOG, awkward)
    assert_same_rows(ingest.read_line_scores(spark, folder), expected)


def assert_comparable_quality(online_df: DataFrame, batch_df: DataFrame) -> None:
    assert (
        area_under_roc(online_df).first().auc
        >= area_under_roc(batch_df).first().auc - 0.03
    )
    assert abs(online_df.selectExpr("avg(probability - label)").first()[0]) <= 0.03
