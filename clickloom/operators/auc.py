"""Area under the ROC curve (AUC): the fraction of click/non-click pairs ranked correctly.

Pairs are never materialized. Labels are counted per score, and the clicks at each score form
concordant pairs (``wins``) with all lower-scored non-clicks. These counts merge into coarser
aggregates with the same schema, so a group of any size can be ranked one score range at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from clickloom.functions.values import count_clicks, count_non_clicks
from clickloom.operators.joins import lookup_join
from clickloom.operators.metrics import DEFAULT_THRESHOLD
from clickloom.operators.ordering import (
    RANGE_COL,
    preceding_rows_window,
    quantile_boundaries,
    get_num_ranges,
    with_range_id,
)
from clickloom.runtime.frames import limit_sketch_partitions
from clickloom.runtime.session import get_total_cores, compute_task_count
from clickloom.runtime.storage import checkpoint_df
from clickloom.schema import LABEL

_SAMPLES_PER_RANGE = 100
# Sorting this many label-count rows takes about 200 MB.
_TALLIES_PER_TASK = 2**21


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Compute ``n_clicks`` and ``n_non_clicks`` per group and score; ties combine map-side."""
    return scored.groupBy(*by, score).agg(
        count_clicks().alias("n_clicks"), count_non_clicks().alias("n_non_clicks")
    )


def _with_tied_wins(tallies: DataFrame) -> DataFrame:
    # Count pairs as doubles, because a large log can have more than 2^63 of them.
    return tallies.withColumn("wins", col("n_clicks") * 0.5 * col("n_non_clicks"))


def _merge_counts(tallies: DataFrame, into: Sequence[str], order: str) -> DataFrame:
    non_clicks_below = coalesce(
        F.sum("n_non_clicks").over(preceding_rows_window(into, order)), lit(0)
    )
    sum_cols = [name for name in tallies.columns if name not in (*into, order)]
    return (
        tallies.withColumn(
            "wins", col("wins") + col("n_clicks") * non_clicks_below.cast("double")
        )
        .groupBy(*into)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = col("n_clicks").cast("double") * col("n_non_clicks")
    return totals.withColumn("auc", try_divide("wins", n_pairs)).drop("wins")


def _auc_from_ranges(
    tallies: DataFrame, by: Sequence[str], score: str, cuts: Sequence[float]
) -> DataFrame:
    bucketed = with_range_id(_with_tied_wins(tallies), score, cuts)
    return _with_auc(
        _merge_counts(_merge_counts(bucketed, [*by, RANGE_COL], score), by, RANGE_COL)
    )


def area_under_roc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute the exact ``auc``, ``n_clicks`` and ``n_non_clicks`` per group. Ties count as 0.5.

    The AUC is null unless both classes are present. ``scored`` is read twice, first for quantiles.
    """
    return _auc_from_ranges(
        count_labels_by_score(scored, by, score),
        by,
        score,
        quantile_boundaries(scored, score),
    )


def auc_and_accuracy(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    threshold: float = DEFAULT_THRESHOLD,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ``area_under_roc`` and ``accuracy`` at ``threshold`` from the same label counts."""
    n_correct = when(col(score) > threshold, col("n_clicks")).otherwise(
        col("n_non_clicks")
    )
    label_counts = count_labels_by_score(scored, by, score).withColumn(
        "n_right", n_correct
    )
    totals = _auc_from_ranges(
        label_counts, by, score, cuts or quantile_boundaries(scored, score)
    )
    accuracy = expr("try_divide(n_right, n_clicks + n_non_clicks)")
    return totals.withColumn("accuracy", accuracy).drop("n_right")


def binned_auc(tallies: DataFrame, by: Sequence[str], bin_col: str) -> DataFrame:
    """Compute ``auc`` from a bounded number of bins per group, treating scores in a bin as tied."""
    return _with_auc(_merge_counts(_with_tied_wins(tallies), by, bin_col))


def _merge_recurring(tallies: DataFrame, into: Sequence[str], order: str) -> DataFrame:
    """Merge label counts that may have duplicate scores in one sort, without grouping by score.

    The cumulative counts of the opposite class include the current score, so tied pairs are counted
    on both sides and cancel out. The difference is concordant pairs minus discordant pairs.
    """
    window = (
        Window.partitionBy(*into)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    clicks = col("n_clicks")
    non_clicks = col("n_non_clicks")
    concordant_or_tied = clicks.cast("double") * F.sum(non_clicks).over(window)
    discordant_or_tied = non_clicks.cast("double") * F.sum(clicks).over(window)
    sums = [
        F.sum(name).alias(name)
        for name in tallies.columns
        if name not in (*into, order)
    ]
    wins = (F.sum("lead") + F.sum(clicks).cast("double") * F.sum(non_clicks)) / 2
    pair_diffs = tallies.withColumn("lead", concordant_or_tied - discordant_or_tied)
    return pair_diffs.groupBy(*into).agg(*sums, wins.alias("wins"))


def auc_by_case(
    rows: DataFrame,
    n_rows: int,
    to_label_counts: Callable[[DataFrame], DataFrame],
    n_cases: int = 1,
) -> DataFrame:
    """Compute the exact ``auc`` per case, where every row is scored in each of ``n_cases`` cases.

    ``to_label_counts`` returns rows of (case_no, score, n_clicks, n_non_clicks), possibly with
    duplicate scores. Extra columns are summed per case. Range boundaries come from a sample, so
    ``rows`` is fully scored only once; the boundaries do not affect the result. The number of
    ranges and tasks scales with the rows and cases, which keeps their size bounded.
    """
    spark = rows.sparkSession
    n_scores = n_rows * n_cases
    n_tasks = compute_task_count(spark, n_scores, _TALLIES_PER_TASK)
    n_ranges = max(get_num_ranges(spark, n_rows), 2 * n_tasks)
    sample = rows.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    boundaries = quantile_boundaries(to_label_counts(sample), "score", n_ranges)
    # Scoring tasks sort their output for the shuffle, so bound their size too.
    n_scoring_tasks = compute_task_count(spark, n_scores, 4 * _TALLIES_PER_TASK)
    if n_scoring_tasks > get_total_cores(spark):
        rows = rows.repartition(n_scoring_tasks, *rows.columns)
    bucketed = with_range_id(to_label_counts(rows), "score", boundaries).repartition(
        n_tasks, "case_no", RANGE_COL
    )
    merged = _merge_recurring(bucketed, ["case_no", RANGE_COL], "score")
    return _with_auc(_merge_counts(merged, ["case_no"], RANGE_COL))


def _quantile_probabilities(n_buckets: int) -> Column:
    """Return the quantile probabilities between ``n_buckets`` equal buckets as an array literal."""
    return expr(
        f"array({', '.join(f'{step / n_buckets}D' for step in range(1, n_buckets))})"
    )


def binned_area_under_roc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    bins: int = 1000,
) -> DataFrame:
    """Approximate ``area_under_roc`` with about ``bins`` bins per group, without shuffling rows.

    Bin edges are quantiles of each group's click scores, and each edge value gets its own bin. A
    bin with mixed scores therefore holds at most about 2 / ``bins`` of the clicks, and the error
    is at most half of that, regardless of score skew or ties.
    """
    n_edges = bins // 2
    quantiles = percentile_approx(score, _quantile_probabilities(n_edges + 1))
    clicks = limit_sketch_partitions(scored.filter(col(LABEL) == 1))
    edges = checkpoint_df(clicks.groupBy(*by).agg(quantiles.alias("edges")))
    if by:
        lookup_size = edges.count() * n_edges
        rows = lookup_join(
            scored, edges, list(by), "left", spark_partition_id(), lookup_size
        )
    else:
        rows = scored.withColumn("edges", edges.scalar())

    # Binary search for the number of edges below the score.
    rows = rows.withColumn("below", lit(0))
    for bit in reversed(range(n_edges.bit_length())):
        step = f"IF(get(edges, below + {2**bit - 1}) < {score}, {2**bit}, 0)"
        rows = rows.withColumn("below", expr(f"below + {step}"))
    rows = rows.withColumn(
        "bin_no", expr(f"2 * below + IF(get(edges, below) = {score}, 1, 0)")
    )
    return binned_auc(count_labels_by_score(rows, by, "bin_no"), by, "bin_no")
