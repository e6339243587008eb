"""Column expressions for validating labels and numeric values in dirty logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    log2,
    rint,
    when,
)

from clickloom.schema import LABEL


def is_labelled() -> Column:
    """Return whether the label is 0 or 1; null, NaN and other values count as unlabelled."""
    return col(LABEL).isin(0, 1)


def count_clicks() -> Column:
    """Return an aggregate that counts the rows labelled 1."""
    return count_if(col(LABEL) == 1)


def count_non_clicks() -> Column:
    """Return an aggregate that counts the rows labelled 0."""
    return count_if(col(LABEL) == 0)


def finite_sql(col_name: str) -> str:
    """Return the ``finite`` expression as a SQL string."""
    return f"CASE WHEN abs(`{col_name}`) < double('inf') THEN `{col_name}` END"


def finite(col_name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return expr(finite_sql(col_name))


def magnitude_band(col_name: str) -> Column:
    """Return the log2 bucket k such that 2^k <= value < 2^(k+1).

    Values in [0, 1) map to -1, negative values to -2, and null or non-finite values to -3.
    """
    value = finite(col_name)
    # log2 is subject to rounding error near a power of two, so compare with the power itself.
    rounded_log = rint(log2(value))
    exponent = when(F.pow(2.0, rounded_log) > value, rounded_log - 1).otherwise(
        rounded_log
    )
    band = (
        when(value.isNull(), -3)
        .when(value < 0, -2)
        .when(value < 1, -1)
        .otherwise(exponent)
    )
    return band.cast("int")


def next_power_of_two(count: Column) -> Column:
    """Return the smallest power of two that is at least ``count``, with a minimum of 1."""
    bits = when(count > 1, length(F.bin(count - 1))).otherwise(0)
    return F.pow(2.0, bits).cast("bigint")


def column_name(column_index: Column) -> Column:
    """Return the name of the feature column with the given index."""
    return concat(lit("col_"), column_index.cast("string")).alias("column_name")
