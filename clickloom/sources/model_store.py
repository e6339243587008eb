"""Persist models in a directory as two Parquet tables, ``saved_models`` and ``model_weights``.

The store is append-only and can hold any number of models.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from clickloom.models import ClickModel, SavedModel, to_pipeline_model
from clickloom.runtime.frames import create_local_df
from clickloom.schema import FEATURE_COLUMNS
from clickloom.sources.tables import TABLE_SCHEMAS, read_table

# Older models have no input_cols; they hash all 39 feature columns.
_METADATA_SCHEMA = f"{TABLE_SCHEMAS['saved_models']}, input_cols array<string>"


def _read_model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    metadata = spark.read.schema(_METADATA_SCHEMA).parquet(
        f"{folder}/saved_models.parquet"
    )
    return metadata.orderBy(desc("saved_at"), desc("model_id"))


def saved_models(
    spark: SparkSession, folder: str, newest: int | None = None
) -> list[SavedModel]:
    """List all saved models, or only the ``newest`` N, oldest first. Weights are loaded lazily."""
    metadata = _read_model_metadata(spark, folder)
    rows = metadata.collect() if newest is None else metadata.take(newest)
    weights = read_table(spark, folder, "model_weights")
    return [
        SavedModel(
            row.model_id,
            ClickModel(
                row.num_features,
                tuple(row.input_cols or FEATURE_COLUMNS),
                intercept=row.intercept,
                reg_param=row.reg_param,
                elastic_net_param=row.elastic_net_param,
            ),
            weights.filter(col("model_id") == row.model_id).drop("model_id"),
        )
        for row in reversed(rows)
    ]


def save_model(spark: SparkSession, model: ClickModel, folder: str) -> int:
    """Save the model as the latest in the store and return its generated ``model_id``.

    The ``saved_models`` row is written last, so an interrupted save never exposes a partial model.
    """
    model_id = uuid.uuid4().int >> 65
    weights = model.weight_rows(spark).selectExpr(
        f"bigint({model_id}) AS model_id", "*"
    )
    weights.write.parquet(f"{folder}/model_weights.parquet", mode="append")

    reg_params = (model.reg_param, model.elastic_net_param)
    row = (
        model_id,
        datetime.now(UTC),
        model.num_features,
        model.intercept,
        *reg_params,
    )
    metadata = create_local_df(spark, [(*row, model.input_cols)], _METADATA_SCHEMA)
    metadata.write.parquet(f"{folder}/saved_models.parquet", mode="append")
    return model_id


def get_latest_model(spark: SparkSession, folder: str) -> SavedModel:
    """Return the latest model by ``saved_at``, then ``model_id``; raise ``LookupError`` if none."""
    for model in saved_models(spark, folder, newest=1):
        return model
    raise LookupError(f"No model is saved in {folder}")


def load_model(spark: SparkSession, folder: str) -> ClickModel:
    """Load the latest model into memory. It scores exactly as it did before it was saved."""
    return get_latest_model(spark, folder).in_memory()


def export_pipeline(spark: SparkSession, model: ClickModel, path: str) -> None:
    """Export the model to a new directory as a standalone pipeline for ``PipelineModel.load``."""
    to_pipeline_model(spark, model).save(path)
