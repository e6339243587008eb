"""Streaming ingestion and scoring of raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.models import SavedModel
from clickloom.operators.parsing import (
    filter_invalid_lines,
    cast_to_schema,
    filter_valid_lines,
)
from clickloom.operators.scoring import ready_to_score, score
from clickloom.schema import CLICK_SCHEMA
from clickloom.streaming.sinks import (
    read_output,
    start_foreach_batch,
    build_stream_writer,
    write_batch,
)

_SCORE_SCHEMA = "line_id bigint, model_id bigint, probability double, prediction int"


def start_loading(
    lines: DataFrame, table: str, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append parsed valid lines to catalog ``table`` and invalid ones to ``<folder>/quarantine``.

    Both queries use Spark's file sink, whose commit log provides exactly-once output.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    parsed_df = cast_to_schema(filter_valid_lines(lines), keep=passthrough_cols)
    table_writer = build_stream_writer(parsed_df, f"{folder}/checkpoint/rows", interval)
    quarantine_writer = build_stream_writer(
        filter_invalid_lines(lines), f"{folder}/checkpoint/quarantine", interval
    )
    return (
        table_writer.toTable(table, format="parquet", path=f"{folder}/table"),
        quarantine_writer.start(f"{folder}/quarantine", format="parquet"),
    )


def start_scoring(
    lines: DataFrame, model: SavedModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score valid lines and skip invalid ones. Each line must have a unique ``line_id``."""
    scorer = ready_to_score(lines.sparkSession, model)
    output_cols = (
        "line_id",
        f"bigint({model.model_id}) AS model_id",
        "probability",
        "prediction",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = cast_to_schema(
            filter_valid_lines(batch_df), schema=CLICK_SCHEMA, keep=["line_id"]
        )
        write_batch(
            score(parsed_df, scorer, ["line_id"], "line_id").selectExpr(*output_cols),
            f"{folder}/scores",
            batch_id,
        )

    return start_foreach_batch(lines, score_batch, folder, interval)


def read_line_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores written by ``start_scoring``."""
    return read_output(spark, f"{folder}/scores", _SCORE_SCHEMA)
