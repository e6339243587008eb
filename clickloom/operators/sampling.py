"""Train/test splits and exact-size prefixes of the impressions."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clickloom.functions.hashing import is_holdout, uniform_hash
from clickloom.operators.heads import percent_of
from clickloom.operators.ordering import with_row_number
from clickloom.settings import SPLIT_SEED, TRAIN_FRACTION

# Row identifier columns for impressions, uploaded lines and line-numbered files, respectively.
_ROW_ID_COLUMNS = ("row_id", "line_id", "line_no")


def _get_row_key(df: DataFrame) -> list[Column]:
    """Return a row key that is stable across reads: an ID, or Parquet file name and row index."""
    for name in _ROW_ID_COLUMNS:
        if name in df.columns:
            return [col(name)]
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException as error:
        raise ValueError(
            f"A random split needs Parquet rows or one of {_ROW_ID_COLUMNS}."
        ) from error
    return [metadata["file_name"], metadata["row_index"]]


def holdout_condition(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> Column:
    """Return a predicate for the test rows of ``df`` that is deterministic across clusters.

    With ``key_cols``, rows with the same key go to the same split. Otherwise, each row is randomly
    assigned independently of other rows and of its own values.
    """
    if key_cols:
        return is_holdout(*key_cols, train_share=train_fraction, seed=seed)
    return uniform_hash(lit(seed), *_get_row_key(df)) >= train_fraction


def with_split(df: DataFrame, is_test: Column) -> DataFrame:
    """Add a ``side`` column: 'test' where ``is_test`` is true, otherwise 'train'."""
    return df.withColumn("side", when(is_test, "test").otherwise("train"))


def split_train_test(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint train and test sets, by ``key_cols`` if given, else randomly."""
    is_test = holdout_condition(df, key_cols, train_fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


def log_prefix_conditions(
    impressions: DataFrame, percents: Sequence[int]
) -> dict[int, Column]:
    """Map each percentage to a predicate selecting exactly that prefix of the log, rounded up.

    The log is ordered by ``log_day``, then ``row_id``. Row IDs are ranked only for days that
    contain a cutoff.
    """
    daily_counts = sorted(impressions.groupBy("log_day").count().collect())
    total = sum(n_rows for _, n_rows in daily_counts)
    exclusive_cutoffs = {}
    for percent in percents:
        remaining = percent_of(total, percent)
        for day, n_rows in daily_counts:
            if remaining < n_rows:
                exclusive_cutoffs[percent] = (day, remaining + 1)
                break
            remaining -= n_rows

    row_ids = _find_row_ids_at_positions(impressions, set(exclusive_cutoffs.values()))
    conditions = dict.fromkeys(percents, lit(True))
    for percent, (day, position) in exclusive_cutoffs.items():
        same_day_prefix = (col("log_day") == day) & (
            col("row_id") < row_ids[day, position]
        )
        conditions[percent] = (col("log_day") < day) | same_day_prefix
    return conditions


def _find_row_ids_at_positions(
    impressions: DataFrame, day_positions: set[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    if not day_positions:
        return {}
    days, positions = zip(*day_positions)
    ids_df = impressions.filter(col("log_day").isin(*days)).select("log_day", "row_id")
    matched_df = with_row_number(ids_df, ["log_day"], "row_id", "place").filter(
        col("place").isin(*positions)
    )
    return {(row.log_day, row.place): row.row_id for row in matched_df.collect()}
