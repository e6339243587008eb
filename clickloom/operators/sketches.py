"""Single-pass estimates that shuffle a small sketch per task and column instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from clickloom.functions.values import finite, next_power_of_two
from clickloom.operators.profiling import (
    unpivot_features,
    fill_missing_column_counts,
    with_column_names,
)
from clickloom.runtime.frames import limit_sketch_partitions
from clickloom.schema import CATEGORY_COLUMNS, COUNT_COLUMNS

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# The relative rank error of a quantile is at most about 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

# Counters per potential frequent value. A frequent-items sketch with m counters overcounts by at
# most 3.5 / m of the rows, so this limits the error to a tenth of the requested share.
_COUNTERS_PER_VALUE = 35


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate cardinality and required hash width per categorical column and in total ('all')."""
    non_null_df = limit_sketch_partitions(
        unpivot_features(df, CATEGORY_COLUMNS).filter(col("value").isNotNull())
    )
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _REGISTER_BITS)
    counts_df = non_null_df.groupBy("column_no").agg(
        count("*").alias("n_filled"), hll_sketch_estimate(sketch).alias("n_distinct")
    )
    return (
        fill_missing_column_counts(counts_df, CATEGORY_COLUMNS)
        .rollup("column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"), F.sum("n_distinct").alias("n_distinct")
        )
        .fillna("all", ["column_name"])
        .withColumn("width_needed", next_power_of_two(col("n_distinct")))
    )


def approx_count_quantiles(df: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of each count column's finite values at the given per-mille ranks."""
    values_df = limit_sketch_partitions(
        unpivot_features(df, COUNT_COLUMNS).filter(finite("value").isNotNull())
    )
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, _RANK_ACCURACY
    )
    report_df = (
        values_df.groupBy("column_no")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", explode(map_from_arrays(lit(list(per_milles)), "quantiles")))
        .selectExpr("column_no", "key AS per_mille", "n_values", "value")
    )
    return with_column_names(report_df)


def frequent_values(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all categorical values that occur in at least ``share`` of the rows.

    Values slightly below the threshold may also be included.
    """
    max_items = math.ceil(1 / share)
    top_k = expr(
        f"approx_top_k(value, {2 * max_items}, {_COUNTERS_PER_VALUE * max_items})"
    )
    report_df = (
        limit_sketch_partitions(unpivot_features(df, CATEGORY_COLUMNS))
        .groupBy("column_no")
        .agg(count("*").alias("n_all"), top_k.alias("top"))
        .selectExpr("column_no", "n_all", "inline(top) AS (value, n_rows)")
        .filter(
            col("value").isNotNull() & (col("n_rows") >= 0.8 * share * col("n_all"))
        )
    )
    return with_column_names(report_df.drop("n_all"))
