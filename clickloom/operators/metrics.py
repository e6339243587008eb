"""Evaluation metrics that need only sums, so each takes a single partial aggregation.

Each metric takes rows with a ``label`` of 0 or 1 and a ``probability`` (see
``filter_valid_scores``) and returns one row per ``by`` group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from clickloom.functions.logistic import entropy
from clickloom.functions.values import count_clicks, is_labelled
from clickloom.schema import LABEL

DEFAULT_THRESHOLD = 0.5

# Clip likelihoods to this minimum so a confidently wrong prediction has finite log-loss.
_MIN_LIKELIHOOD = 1e-15


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability within [0, 1]."""
    return scored.filter(is_labelled() & col("probability").between(0.0, 1.0))


def predicts_click() -> Column:
    """Return whether ``probability`` exceeds the default threshold; exactly 0.5 is a non-click."""
    return col("probability") > DEFAULT_THRESHOLD


def accuracy_agg() -> Column:
    """Return an aggregate expression for the fraction of rows predicted correctly."""
    return avg((predicts_click() == (col(LABEL) == 1)).cast("double"))


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and confusion matrix counts."""
    predicted = predicts_click()
    clicked = col(LABEL) == 1
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(predicted & clicked).alias("true_positives"),
        count_if(predicted & ~clicked).alias("false_positives"),
        count_if(~predicted & ~clicked).alias("true_negatives"),
        count_if(~predicted & clicked).alias("false_negatives"),
        accuracy_agg().alias("accuracy"),
    )


def log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean log-loss and its ratio to a baseline that always predicts the click rate."""
    probability = col("probability")
    likelihood = when(col(LABEL) == 1, probability).otherwise(1 - probability)
    losses = scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(-log(greatest(likelihood, lit(_MIN_LIKELIHOOD)))).alias("log_loss"),
        entropy(avg(LABEL)).alias("baseline_loss"),
    )
    return losses.withColumn("relative_loss", try_divide("log_loss", "baseline_loss"))


def calibration_bins(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compare predicted and observed click rates in equal-width probability bins."""
    bin_no = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return scored.groupBy(*by, bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        count_clicks().alias("n_clicks"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("click_rate"),
    )
