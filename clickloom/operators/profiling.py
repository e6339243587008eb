"""Exact profiling statistics for the log's rows and columns.

Columns are unpivoted and aggregated together, so each report scans the log once, and hot keys are
partially aggregated in each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from clickloom.functions.values import (
    column_name,
    count_clicks,
    count_non_clicks,
    finite,
    is_labelled,
    magnitude_band,
)
from clickloom.runtime.frames import create_local_df
from clickloom.schema import CATEGORY_COLUMNS, COUNT_COLUMNS, LABEL, column_numbers

# Expected format of a categorical value.
_CATEGORY_PATTERN = r"\A[0-9a-f]{8}\z"


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_cols``, ``column_no`` and ``value``, keeping nulls."""
    values_df = df.select(
        *keep_cols, posexplode(array(*columns)).alias("place", "value")
    )
    numbers_sql = ", ".join(map(str, column_numbers(columns)))
    return values_df.selectExpr(
        *keep_cols, f"array({numbers_sql})[place] AS column_no", "value"
    )


def with_column_names(report_df: DataFrame) -> DataFrame:
    """Replace ``column_no`` with a leading ``column_name`` column."""
    return report_df.select(column_name(col("column_no")), "*").drop("column_no")


def fill_missing_column_counts(
    report_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for ``columns`` missing from a report keyed by ``column_no``."""
    columns_df = create_local_df(
        report_df.sparkSession, zip(column_numbers(columns)), "column_no int"
    )
    count_cols = [name for name, dtype in report_df.dtypes if dtype == "bigint"]
    return with_column_names(
        columns_df.join(report_df, "column_no", "left").fillna(0, count_cols)
    )


def count_samples(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows, clicks, non-clicks and unlabelled rows, overall or by ``group_cols``."""
    counts_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_samples"),
        count_clicks().alias("n_clicks"),
        count_non_clicks().alias("n_non_clicks"),
    )
    return _with_label_stats(counts_df)


def count_samples_by_day(impressions: DataFrame) -> DataFrame:
    """Return ``count_samples`` with one ``scope`` per day, always including an 'all' total."""
    daily_df = count_samples(impressions, ["log_day"])
    count_cols = ("n_samples", "n_clicks", "n_non_clicks")
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in count_cols]
    scoped_df = daily_df.selectExpr(
        "concat('day_', log_day) AS scope", "* EXCEPT (log_day)"
    )
    return scoped_df.unionByName(
        _with_label_stats(daily_df.selectExpr("'all' AS scope", *sum_exprs))
    )


def _with_label_stats(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        "n_samples - n_clicks - n_non_clicks AS n_unlabelled",
        "try_divide(n_clicks, n_clicks + n_non_clicks) AS click_rate",
    )


def count_profile(df: DataFrame) -> DataFrame:
    """Profile each count column: null and non-finite counts, and statistics of finite values."""
    values_df = unpivot_features(df, COUNT_COLUMNS).withColumn(
        "usable", finite("value").cast("double")
    )
    report_df = values_df.groupBy("column_no").agg(
        (count("*") - count("value")).alias("n_null"),
        (count("value") - count("usable")).alias("n_non_finite"),
        count("usable").alias("n_finite"),
        count_if(col("usable") == 0).alias("n_zero"),
        count_if(col("usable") < 0).alias("n_negative"),
        F.min("usable").alias("min_value"),
        F.max("usable").alias("max_value"),
        avg("usable").alias("mean"),
        stddev_samp("usable").alias("sd"),
    )
    return fill_missing_column_counts(report_df, COUNT_COLUMNS)


def category_profile(df: DataFrame) -> DataFrame:
    """Profile each categorical column: null, malformed, distinct and singleton counts, and mode."""
    value_counts_df = (
        unpivot_features(df, CATEGORY_COLUMNS).groupBy("column_no", "value").count()
    )
    value, frequency = col("value"), col("count")
    mode = F.min(when(value.isNotNull(), struct((-frequency).alias("fewer"), value)))
    report_df = value_counts_df.groupBy("column_no").agg(
        F.sum(when(value.isNull(), frequency)).alias("n_null"),
        F.sum(when(~value.rlike(_CATEGORY_PATTERN), frequency)).alias("n_malformed"),
        count(value).alias("n_distinct"),
        count_if(value.isNotNull() & (frequency == 1)).alias("n_once"),
        mode["value"].alias("top_value"),
        (-mode["fewer"]).alias("top_count"),
    )
    return fill_missing_column_counts(report_df, CATEGORY_COLUMNS)


def _click_rates(values_df: DataFrame, group_col: str) -> DataFrame:
    rates_df = values_df.groupBy("column_no", group_col).agg(
        count("*").alias("n_rows"),
        count_clicks().alias("n_clicks"),
        (count_clicks() / count("*")).alias("click_rate"),
    )
    return with_column_names(rates_df)


def click_rate_by_value(df: DataFrame) -> DataFrame:
    """Compute each categorical value's click rate and its lift relative to all labelled rows."""
    labelled_df = df.filter(is_labelled())
    values_df = unpivot_features(labelled_df, CATEGORY_COLUMNS, [LABEL]).filter(
        col("value").isNotNull()
    )
    overall_rate = labelled_df.agg(avg(LABEL)).scalar()
    return _click_rates(values_df, "value").withColumn(
        "lift", try_divide("click_rate", overall_rate)
    )


def click_rate_by_magnitude(df: DataFrame) -> DataFrame:
    """Compute the click rate for each ``magnitude_band`` of each count column."""
    values_df = unpivot_features(df.filter(is_labelled()), COUNT_COLUMNS, [LABEL])
    return _click_rates(values_df.withColumn("band", magnitude_band("value")), "band")


def new_values_by_day(impressions: DataFrame) -> DataFrame:
    """Count distinct and previously unseen values per categorical column and day."""
    daily_df = (
        unpivot_features(impressions, CATEGORY_COLUMNS, ["log_day"])
        .filter(col("value").isNotNull())
        .groupBy("column_no", "value", "log_day")
        .count()
    )
    # Hot keys cannot skew this window: each partition holds at most one row per day.
    first_day = F.min("log_day").over(Window.partitionBy("column_no", "value"))
    report_df = (
        daily_df.withColumn("is_new", col("log_day") == first_day)
        .groupBy("column_no", "log_day")
        .agg(
            count("*").alias("n_values"),
            count_if("is_new").alias("n_new"),
            expr("sum(IF(is_new, count, 0)) / sum(count) AS new_row_share"),
        )
    )
    return with_column_names(report_df)
