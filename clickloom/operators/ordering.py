"""Skew-resistant prefix sums, row numbers and top-N selection within groups of any size.

A plain window processes an entire group in one task. Here the ordering column is first bucketed
into ranges at its global quantiles, so each (group, range) partition holds only a small fraction
of the rows. Windows run within a range, and a carry row at the start of each range supplies the
aggregate of the preceding ranges.

Range boundaries are constants once computed. The result does not depend on which boundaries are
used, and a retried task assigns its rows to the same ranges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from clickloom.runtime.frames import limit_sketch_partitions
from clickloom.runtime.session import get_shuffle_partitions

RANGE_COL = "_range"
_IS_DATA_ROW_COL = "_is_own"

# Ranges are hash-partitioned across tasks, so using several per task balances the load.
_RANGES_PER_TASK = 4
# Above this many ranges, require a minimum number of rows per range.
_SMALL_RANGE_COUNT = 256
_MIN_ROWS_PER_RANGE = 100_000
_TOP_N_SALTS = 256


def get_num_ranges(spark: SparkSession, n_rows: float) -> int:
    """Return the number of ranges to use for ``n_rows`` rows."""
    max_ranges = max(_SMALL_RANGE_COUNT, n_rows / _MIN_ROWS_PER_RANGE)
    return int(min(_RANGES_PER_TASK * get_shuffle_partitions(spark), max_ranges))


def quantile_boundaries(
    df: DataFrame, order_col: str, n_ranges: int | None = None
) -> list[float]:
    """Return boundaries that split the numeric ``order_col`` into ranges of roughly equal size.

    ``n_ranges`` defaults to ``get_num_ranges`` for the row count of ``df``.
    """
    target_ranges = n_ranges or get_num_ranges(df.sparkSession, math.inf)
    if target_ranges > _SMALL_RANGE_COUNT and not n_ranges:
        target_ranges = get_num_ranges(df.sparkSession, df.count())
    probabilities = [i / target_ranges for i in range(1, target_ranges)]
    values_df = limit_sketch_partitions(df.select(col(order_col).cast("double")))
    cuts = values_df.approxQuantile(order_col, probabilities, 0.25 / target_ranges)
    return sorted({cut + 0.0 for cut in cuts if math.isfinite(cut)}) or [0.0]


def with_range_id(
    df: DataFrame, order_col: str, cuts: Sequence[float] | None = None
) -> DataFrame:
    """Add ``RANGE_COL``, non-decreasing in ``order_col``, which must not contain null or NaN."""
    splits = [-math.inf, *(cuts or quantile_boundaries(df, order_col)), math.inf]
    # Adding zero normalizes -0.0 to 0.0; Bucketizer's search would treat them as distinct.
    normalized_df = df.withColumn("_position", col(order_col).cast("double") + 0.0)
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=RANGE_COL)
    return (
        bucketizer.transform(normalized_df)
        .withColumn(RANGE_COL, expr(f"int({RANGE_COL})"))
        .drop("_position")
    )


def preceding_rows_window(
    group_cols: Sequence[str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window over a group's rows before the current row. Group size must be bounded."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry_rows(bucketed_df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Add one carry row per group and range; ordering by ``_IS_DATA_ROW_COL`` puts it first."""
    data_rows = bucketed_df.withColumn(_IS_DATA_ROW_COL, lit(True))
    carry_rows = carry_df.withColumn(_IS_DATA_ROW_COL, lit(False))
    return data_rows.unionByName(carry_rows, allowMissingColumns=True)


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total`` for each column in ``value_cols``.

    These are the exclusive prefix sum within the group and the group total. The first of
    ``order_cols`` must be numeric and is bucketed into ranges; the rest are tie-breakers. Pass
    ``cuts`` when the range boundaries can be computed from a cheaper source than ``df``.
    """
    direction = desc if descending else asc
    bucketed_df = with_range_id(df, order_cols[0], cuts)
    range_sums_df = bucketed_df.groupBy(*group_cols, RANGE_COL).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    preceding_ranges = preceding_rows_window(group_cols, direction(RANGE_COL))
    group_window = Window.partitionBy(*group_cols)
    carry_df = range_sums_df.select(
        *group_cols,
        RANGE_COL,
        *[
            coalesce(F.sum(name).over(preceding_ranges), lit(0)).alias(name)
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
    range_window = preceding_rows_window(
        [*group_cols, RANGE_COL], _IS_DATA_ROW_COL, *map(direction, order_cols)
    )
    result_df = _with_carry_rows(bucketed_df, carry_df).select(
        *df.columns,
        *[
            F.sum(name).over(range_window).alias(f"{name}_before")
            for name in value_cols
        ],
        *[
            F.max(f"{name}_total").over(range_window).alias(f"{name}_total")
            for name in value_cols
        ],
        _IS_DATA_ROW_COL,
    )
    return result_df.filter(_IS_DATA_ROW_COL).drop(_IS_DATA_ROW_COL)


def with_prefix_max(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``<value_col>_before``, the maximum over the group's preceding rows, or null if none.

    ``order_col`` must be unique within a group.
    """
    bucketed_df = with_range_id(df, order_col)
    range_max_df = bucketed_df.groupBy(*group_cols, RANGE_COL).agg(
        F.max(value_col).alias(value_col)
    )
    carry_df = range_max_df.withColumn(
        value_col, F.max(value_col).over(preceding_rows_window(group_cols, RANGE_COL))
    )
    prefix_max = F.max(value_col).over(
        preceding_rows_window([*group_cols, RANGE_COL], _IS_DATA_ROW_COL, order_col)
    )
    result_df = _with_carry_rows(bucketed_df, carry_df).withColumn(
        f"{value_col}_before", prefix_max
    )
    return result_df.filter(_IS_DATA_ROW_COL).drop(RANGE_COL, _IS_DATA_ROW_COL)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ascending ``order_col``, which must be unique per group."""
    ones_df = df.withColumn("_rows", lit(1))
    counts_df = with_prefix_sums(ones_df, group_cols, [order_col], ["_rows"])
    return counts_df.select(*df.columns, (col("_rows_before") + 1).alias(output_col))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows and their rank (``place``) via salted two-stage ranking.

    All rows in a partition share a salt, so Spark shuffles only each partition's top rows.
    """

    def select_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn("place", rank).filter(col("place") <= n)

    salted_df = df.withColumn("_salt", spark_partition_id() % _TOP_N_SALTS)
    return select_top_n(
        select_top_n(salted_df, [*group_cols, "_salt"]), group_cols
    ).drop("_salt")
