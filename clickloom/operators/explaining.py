"""Explain a hashed-feature model in terms of the log's original columns and values."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, struct, when

from clickloom.functions.logistic import probability
from clickloom.functions.values import is_labelled
from clickloom.kernels import scores
from clickloom.models import SavedModel
from clickloom.operators.auc import auc_by_case
from clickloom.operators.features import term_counts, explode_vectors, with_term_index
from clickloom.operators.scoring import (
    Model,
    beside,
    cell_order,
    map_scored,
    vectors_with_margin,
)
from clickloom.runtime.frames import create_local_df
from clickloom.schema import LABEL


def name_weights(impressions: DataFrame, model: SavedModel) -> DataFrame:
    """For each weight, count the terms that hash to its index and find the most frequent one."""
    terms = with_term_index(term_counts(impressions), model.header.num_features)
    sort_key = when(col("term").isNotNull(), struct(-col("n_occurrences"), "term"))
    # Use a union: a join would push its null filter below the aggregation and hash every input cell.
    return (
        terms.unionByName(model.weights, allowMissingColumns=True)
        .groupBy(col("feature_index").cast("int").alias("feature_index"))
        .agg(
            F.max("weight").alias("weight"),
            F.count("term").alias("n_terms"),
            coalesce(F.sum("n_occurrences"), lit(0)).alias("n_occurrences"),
            F.min(sort_key)["term"].alias("top_term"),
        )
        .filter(col("weight").isNotNull())
    )


def main_contributions(
    impressions: DataFrame, model: Model, count: int = 3
) -> DataFrame:
    """Return each impression's top ``count`` columns by margin contribution, without a shuffle."""
    schema = beside(
        impressions, ["row_id"], "place int, column_name string, contribution double"
    )
    kernel = partial(scores.strongest_columns, count)
    return map_scored(impressions, [model], kernel, schema, ["row_id"])


def column_knockouts(impressions: DataFrame, model: SavedModel) -> DataFrame:
    """Ablate each column and report the resulting AUC and mean absolute change in margin."""
    labelled = impressions.filter(is_labelled())
    schema = f"{scores.TALLY_SCHEMA}, moved double"

    def to_label_counts(df: DataFrame) -> DataFrame:
        return map_scored(df, [model], scores.knockout_tallies, schema, [LABEL])

    ablations = list(enumerate([None, *cell_order(labelled, model.header.input_cols)]))
    case_aucs = auc_by_case(labelled, labelled.count(), to_label_counts, len(ablations))
    cases = create_local_df(
        impressions.sparkSession, ablations, "case_no bigint, column_name string"
    )
    # An unpartitioned window is safe here because there is only one row per column.
    auc_full = first("auc").over(Window.orderBy("case_no"))
    return (
        cases.join(case_aucs, "case_no", "left")
        .select(
            "column_name",
            auc_full.alias("auc_full"),
            col("auc").alias("auc_without"),
            expr("moved / (n_clicks + n_non_clicks) AS mean_abs_contribution"),
        )
        .filter(col("column_name").isNotNull())
    )


def feature_residuals(impressions: DataFrame, model: SavedModel) -> DataFrame:
    """Compare observed and expected clicks per feature. Their difference is the loss gradient."""
    scored = vectors_with_margin(impressions.filter(is_labelled()), model)
    predictions = scored.withColumn("probability", probability(col("margin")))
    feature_totals = (
        explode_vectors(predictions, [LABEL, "probability"])
        .groupBy("feature_index")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(col(LABEL) * col("value")).alias("observed"),
            F.sum(col("probability") * col("value")).alias("expected"),
        )
    )
    return feature_totals.join(model.weights, "feature_index", "left").selectExpr(
        "feature_index",
        "n_rows",
        "coalesce(weight, 0D) AS weight",
        "observed",
        "expected",
    )
