"""Performance monitoring for saved models on the current impressions."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide

from clickloom.functions.logistic import prediction, probability, rank_score
from clickloom.functions.values import is_labelled
from clickloom.kernels import scores
from clickloom.models import SavedModel
from clickloom.operators.auc import auc_by_case, area_under_roc
from clickloom.operators.ordering import top_n_per_group
from clickloom.operators.scoring import (
    Model,
    beside,
    map_scored,
    margins,
    ready_to_score,
)
from clickloom.runtime.frames import create_local_df, union_all
from clickloom.runtime.storage import checkpoint_df
from clickloom.schema import LABEL

# Number of models scored per scan of the log. Also limits the weights held in memory at once.
MODELS_PER_SCAN = 8


def _auc_from_margins(scored_df: DataFrame, group_col: str) -> DataFrame:
    return area_under_roc(
        scored_df.withColumn("score", rank_score(col("margin"))), [group_col], "score"
    )


def evaluate_models(impressions: DataFrame, *models: SavedModel) -> DataFrame:
    """Return one row per model with ``n_rows``, ``auc``, ``accuracy`` and ``log_loss``."""
    labelled_df = impressions.filter(is_labelled())
    n_rows = labelled_df.count()
    batches = batched(models, MODELS_PER_SCAN)
    return union_all(
        checkpoint_df(_evaluate_models(labelled_df, n_rows, batch)) for batch in batches
    )


def _evaluate_models(
    labelled_df: DataFrame, n_rows: int, models: Sequence[SavedModel]
) -> DataFrame:
    prepared_models = [
        ready_to_score(labelled_df.sparkSession, model) for model in models
    ]
    schema = f"{scores.TALLY_SCHEMA}, n_right double, loss double"

    def aggregate_scores(df: DataFrame) -> DataFrame:
        return map_scored(df, prepared_models, scores.model_tallies, schema, [LABEL])

    cases_df = create_local_df(
        labelled_df.sparkSession,
        [(case_no, model.model_id, n_rows) for case_no, model in enumerate(models)],
        "case_no bigint, model_id bigint, n_rows bigint",
    )
    auc_df = auc_by_case(labelled_df, n_rows, aggregate_scores, len(models))
    return cases_df.join(auc_df, "case_no", "left").selectExpr(
        "model_id",
        "n_rows",
        "auc",
        "n_right / n_rows AS accuracy",
        "loss / n_rows AS log_loss",
    )


def quality_by_day(impressions: DataFrame, model: Model) -> DataFrame:
    """Compute daily calibration, AUC and the fraction of categorical values with no weight."""
    labelled_df = impressions.filter(is_labelled())
    keep_cols = ["log_day", LABEL]
    schema = beside(
        labelled_df, keep_cols, "margin double, n_values bigint, n_uncovered bigint"
    )
    scored_df = checkpoint_df(
        map_scored(labelled_df, [model], scores.coverage, schema, keep_cols)
    )
    daily_stats_df = scored_df.groupBy("log_day").agg(
        F.count("*").alias("n_rows"),
        avg(LABEL).alias("click_rate"),
        avg(probability(col("margin"))).alias("mean_probability"),
        try_divide(F.sum("n_uncovered"), F.sum("n_values")).alias("uncovered_share"),
    )
    return daily_stats_df.join(
        _auc_from_margins(scored_df, "log_day"), "log_day"
    ).select(
        "log_day", "n_rows", "click_rate", "mean_probability", "auc", "uncovered_share"
    )


def auc_by_value(impressions: DataFrame, model: Model, column: str) -> DataFrame:
    """Compute the AUC for each non-null value of ``column`` that has both labels."""
    valid_df = impressions.filter(is_labelled() & col(column).isNotNull())
    scored_df = checkpoint_df(margins(valid_df, {"margin": model}, [column, LABEL]))
    return _auc_from_margins(scored_df, column).filter(col("auc").isNotNull())


def compare_models(impressions: DataFrame, old: Model, new: Model) -> DataFrame:
    """Report the daily probability change and flipped predictions by direction and correctness."""
    scored_df = margins(impressions, {"old": old, "new": new}, ["log_day", LABEL])
    old_pred = prediction(col("old"))
    new_pred = prediction(col("new"))
    probability_delta = probability(col("new")) - probability(col("old"))
    return scored_df.groupBy("log_day").agg(
        F.count("*").alias("n_rows"),
        avg(F.abs(probability_delta)).alias("mean_abs_change"),
        count_if(old_pred < new_pred).alias("to_click"),
        count_if(old_pred > new_pred).alias("to_no_click"),
        count_if((old_pred != new_pred) & (new_pred == col(LABEL))).alias("n_mended"),
        count_if((old_pred != new_pred) & (old_pred == col(LABEL))).alias("n_broken"),
    )


def top_scored(impressions: DataFrame, model: Model, count: int = 100) -> DataFrame:
    """Return each day's top ``count`` impressions by score, breaking ties by lowest ``row_id``."""
    scored_df = margins(impressions, {"margin": model}, ["row_id", "log_day"])
    order_cols = [rank_score(col("margin")).desc(), col("row_id")]
    return top_n_per_group(scored_df, ["log_day"], order_cols, count).select(
        "log_day", "place", "row_id", probability(col("margin")).alias("probability")
    )
