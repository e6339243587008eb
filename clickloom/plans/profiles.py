"""Plans for profiling impressions: row counts, train/test splits, columns and hashed features."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import features, profiling, sampling, sketches
from clickloom.sources.tables import read_table


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def count_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and clicks, overall and per day."""
    return profiling.count_samples_by_day(_read_impressions(spark, data_dir))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random 10% of impressions to the test set, using a fixed seed."""
    ids_df = _read_impressions(spark, data_dir).select("row_id")
    return sampling.with_split(ids_df, sampling.holdout_condition(ids_df))


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split impressions 90/10 by ``row_id`` hash, stable across clusters and as the log grows."""
    ids_df = _read_impressions(spark, data_dir).select("row_id")
    return sampling.with_split(ids_df, sampling.holdout_condition(ids_df, ["row_id"]))


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each impression's hashed feature vector."""
    hashed_df = features.hash_features(
        read_table(spark, data_dir, "impressions", spread=True)
    )
    return features.explode_vectors(hashed_df, ["row_id"])


def hashed_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-zero count, mean and standard deviation of each hashed feature."""
    return features.feature_stats(
        read_table(spark, data_dir, "impressions", spread=True)
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions at four candidate feature dimensions."""
    return features.collision_report(
        _read_impressions(spark, data_dir), [2**10, 2**14, 2**18, 2**22]
    )


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 13 count columns: null and non-finite values, range and standard deviation."""
    return profiling.count_profile(_read_impressions(spark, data_dir))


def category_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 26 categorical columns: cardinality and null, malformed, rare and top values."""
    return profiling.category_profile(_read_impressions(spark, data_dir))


def click_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate for each categorical value to identify predictive values."""
    return profiling.click_rate_by_value(_read_impressions(spark, data_dir))


def click_rate_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by log2 bucket of each count column to reveal nonlinear effects."""
    return profiling.click_rate_by_magnitude(_read_impressions(spark, data_dir))


def new_values_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily rate of categorical values unseen by a model trained on earlier days."""
    return profiling.new_values_by_day(_read_impressions(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate categorical cardinality as a cheap way to size the hashed feature space."""
    return sketches.approx_distinct_counts(_read_impressions(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each count column."""
    return sketches.approx_count_quantiles(
        _read_impressions(spark, data_dir), [10, 250, 500, 750, 990, 999]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that occur in at least 1% of rows, without counting rare values."""
    return sketches.frequent_values(_read_impressions(spark, data_dir), share=0.01)
