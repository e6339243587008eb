"""Exact per-group ranking metrics based on ``probability``.

All metrics start from label counts per distinct score, plus cumulative counts of the clicks and
non-clicks with higher scores. Tied rows always stay together, and no group is sorted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickloom.operators.auc import count_labels_by_score
from clickloom.operators.metrics import predicts_click
from clickloom.operators.ordering import quantile_boundaries, with_prefix_sums

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _cumulative_label_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count clicks and non-clicks per score, with sums over higher scores and group totals."""
    return with_prefix_sums(
        count_labels_by_score(scored, by, "probability").withColumn("n_scores", lit(1)),
        by,
        ["probability"],
        ["n_clicks", "n_non_clicks", "n_scores"],
        descending=True,
        cuts=quantile_boundaries(scored, "probability"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, numbered from the highest, excluding the origin."""
    true_positives = expr("n_clicks_before + n_clicks")
    false_positives = expr("n_non_clicks_before + n_non_clicks")
    return _cumulative_label_counts(scored, by).select(
        *by,
        expr("n_scores_before + 1 AS point_no"),
        col("probability").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "n_clicks_total").alias("tpr"),
        try_divide(false_positives, "n_non_clicks_total").alias("fpr"),
    )


def downsampled_roc_curve(
    scored: DataFrame, by: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Return at most ``n_points`` + 1 exact ROC points for each group that has both classes.

    tpr + fpr increases from 0 to 2 and is split into ``n_points`` equal-width bins. The last point
    per bin is kept, so every dropped point is within 2 / ``n_points`` of a kept one in both rates.
    """
    rate_sum = col("tpr") + col("fpr")
    downsampled = (
        roc_curve(scored, by)
        .filter(rate_sum.isNotNull())
        .groupBy(*by, floor(rate_sum * (n_points / 2)).alias("step"))
        .agg(
            F.min("threshold").alias("threshold"),
            F.max("tpr").alias("tpr"),
            F.max("fpr").alias("fpr"),
        )
    )
    point_no = row_number().over(Window.partitionBy(*by).orderBy("step"))
    return downsampled.select(
        *by, point_no.alias("point_no"), "threshold", "tpr", "fpr"
    )


def _placement_moments(count_col: str, other_count_col: str) -> tuple[Column, Column]:
    """Return the mean and sample variance of one class's DeLong placement values.

    A row's placement value is the fraction of the other class ranked above it.
    """
    n_rows = F.sum(count_col)
    n_other = F.sum(other_count_col).cast("double")
    n_above = col(f"{other_count_col}_before") + 0.5 * col(other_count_col)
    total = F.sum(col(count_col) * n_above)
    sum_squares = F.sum(col(count_col) * n_above * n_above)
    mean = try_divide(total, n_rows)
    sum_sq_dev = greatest(sum_squares - total * mean, lit(0.0))
    return try_divide(mean, n_other), try_divide(
        sum_sq_dev, (n_rows - 1) * n_other * n_other
    )


def auc_interval(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the AUC with DeLong's standard error and 95% confidence interval.

    Groups with fewer than two rows of either class are omitted.
    """
    misranked_rate, click_variance = _placement_moments("n_clicks", "n_non_clicks")
    _, non_click_variance = _placement_moments("n_non_clicks", "n_clicks")
    variance = try_divide(click_variance, F.sum("n_clicks")) + try_divide(
        non_click_variance, F.sum("n_non_clicks")
    )
    estimates = (
        _cumulative_label_counts(scored, by)
        .groupBy(*by)
        .agg((1 - misranked_rate).alias("auc"), sqrt(variance).alias("std_error"))
    )
    margin_of_error = _Z_95 * col("std_error")
    return estimates.filter(col("std_error").isNotNull()).select(
        "*",
        greatest(col("auc") - margin_of_error, lit(0.0)).alias("auc_low"),
        least(col("auc") + margin_of_error, lit(1.0)).alias("auc_high"),
    )


def average_precision(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the precision at each click's score. The result is null if there are no clicks."""
    true_positives = expr("n_clicks_before + n_clicks")
    precision = true_positives / (
        true_positives + expr("n_non_clicks_before + n_non_clicks")
    )
    mean_precision = try_divide(F.sum(col("n_clicks") * precision), F.sum("n_clicks"))
    return (
        _cumulative_label_counts(scored, by)
        .groupBy(*by)
        .agg(
            expr("sum(n_clicks) / sum(n_clicks + n_non_clicks) AS click_rate"),
            mean_precision.alias("average_precision"),
        )
    )


def best_threshold(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the threshold that maximizes accuracy, breaking ties by the highest threshold.

    Scores strictly above the threshold predict a click.
    """
    # Rank candidates by their gain over a baseline that never predicts a click.
    candidate = struct(
        expr("n_clicks_before - n_non_clicks_before AS gain"),
        col("probability").alias("threshold"),
        expr("n_clicks_before + n_non_clicks_before AS n_predicted"),
    )
    correct_at_default = when(predicts_click(), col("n_clicks")).otherwise(
        col("n_non_clicks")
    )
    totals = (
        _cumulative_label_counts(scored, by)
        .groupBy(*by)
        .agg(
            F.max(candidate).alias("best"),
            F.sum(correct_at_default).alias("right_by_default"),
            F.sum("n_non_clicks").alias("n_non_clicks"),
            expr("sum(n_clicks + n_non_clicks) AS n_rows"),
        )
    )
    return totals.selectExpr(
        *by,
        "best.threshold",
        "best.n_predicted",
        "(n_non_clicks + best.gain) / n_rows AS accuracy",
        "right_by_default / n_rows AS default_accuracy",
    )


def decile_gains(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative gain (fraction of clicks captured) and lift by descending score decile."""
    decile = expr(
        "1 + int(10 * (n_clicks_before + n_non_clicks_before)"
        " div (n_clicks_total + n_non_clicks_total))"
    )
    deciles = (
        _cumulative_label_counts(scored, by)
        .groupBy(*by, decile.alias("decile"))
        .agg(
            expr("sum(n_clicks + n_non_clicks) AS n_rows"),
            F.sum("n_clicks").alias("n_clicks"),
            F.min("probability").alias("min_probability"),
        )
    )
    window = Window.partitionBy(*by)
    total_clicks = F.sum("n_clicks").over(window)
    total_rows = F.sum("n_rows").over(window)
    return deciles.select(
        "*",
        try_divide(
            F.sum("n_clicks").over(window.orderBy("decile")), total_clicks
        ).alias("captured"),
        try_divide(col("n_clicks") / col("n_rows"), total_clicks / total_rows).alias(
            "lift"
        ),
    )
