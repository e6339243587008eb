"""Plans for scoring impressions and for evaluating and explaining saved models."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.models import ClickModel, SavedModel
from clickloom.operators import explaining, monitoring, scoring
from clickloom.runtime.storage import make_unique_path
from clickloom.schema import NATURAL_KEY
from clickloom.sources.model_store import export_pipeline, saved_models
from clickloom.sources.tables import read_table


def _run_model_report(
    spark: SparkSession,
    data_dir: str,
    report: Callable[..., DataFrame],
    newest: int | None = 1,
    spread: bool = False,
) -> DataFrame:
    """Run ``report(impressions, *models)`` on the latest models; return no rows if too few exist."""
    impressions = read_table(spark, data_dir, "impressions", spread)
    models = saved_models(spark, data_dir, newest)
    min_models = newest or 1
    if len(models) >= min_models:
        return report(impressions, *models)
    empty_weights_df = (
        read_table(spark, data_dir, "model_weights").drop("model_id").limit(0)
    )
    placeholder_models = [
        SavedModel(model_id, ClickModel(), empty_weights_df)
        for model_id in range(min_models)
    ]
    return report(impressions.limit(0), *placeholder_models).limit(0)


def score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's margin, click probability and prediction with the latest model."""
    return _run_model_report(spark, data_dir, scoring.score_saved)


def score_with_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest model for other Spark applications, then reload it and score with it."""
    return _run_model_report(
        spark, data_dir, _score_with_exported_pipeline, spread=True
    )


def _score_with_exported_pipeline(
    impressions: DataFrame, model: SavedModel
) -> DataFrame:
    path = make_unique_path(impressions.sparkSession, "pipeline")
    export_pipeline(impressions.sparkSession, model.in_memory(), path)
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = PipelineModel.load(path).transform(impressions)
    return scored_df.select("row_id", probability, col("prediction").cast("int"))


def top_scored_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 100 impressions by the latest model's click probability."""
    return _run_model_report(spark, data_dir, monitoring.top_scored)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the current log, regardless of their feature dimensions."""
    return _run_model_report(spark, data_dir, monitoring.evaluate_models, newest=None)


def model_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest model's daily performance to decide when to retrain."""
    return _run_model_report(spark, data_dir, monitoring.quality_by_day)


def auc_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's AUC for each natural key value."""
    return _run_model_report(
        spark, data_dir, partial(monitoring.auc_by_value, column=NATURAL_KEY)
    )


def compare_newest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize score and prediction changes between the previous and latest models."""
    return _run_model_report(spark, data_dir, monitoring.compare_models, newest=2)


def name_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each weight of the latest model to the input values that hash to its index."""
    return _run_model_report(spark, data_dir, explaining.name_weights)


def column_knockout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 39 feature columns by the latest model's drop in AUC when each is ablated."""
    return _run_model_report(spark, data_dir, explaining.column_knockouts)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three columns by absolute score contribution for each impression."""
    return _run_model_report(spark, data_dir, explaining.main_contributions)


def feature_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected clicks per feature to find where the latest model is stale."""
    return _run_model_report(spark, data_dir, explaining.feature_residuals, spread=True)
