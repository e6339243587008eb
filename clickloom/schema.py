"""Schemas for the click log, the warehouse table and the run ledger."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LABEL = "label"
COUNT_COLUMNS = tuple(f"col_{number}" for number in range(1, 14))
CATEGORY_COLUMNS = tuple(f"col_{number}" for number in range(14, 40))
FEATURE_COLUMNS = COUNT_COLUMNS + CATEGORY_COLUMNS
LOG_COLUMNS = (LABEL, *FEATURE_COLUMNS)

# The column that holds a row's hashed feature vector.
FEATURES = "features"

# The categorical column that identifies where an impression was shown, such as the site.
NATURAL_KEY = "col_14"


def column_numbers(names: Sequence[str]) -> list[int]:
    """Return the numeric suffix N of each feature column ``col_N``."""
    if unknown_cols := set(names) - set(FEATURE_COLUMNS):
        raise ValueError(f"Not feature columns: {sorted(unknown_cols)}")
    return [FEATURE_COLUMNS.index(name) + 1 for name in names]


def _log_schema(label_type: DataType, count_type: DataType) -> StructType:
    types = {LABEL: label_type} | dict.fromkeys(COUNT_COLUMNS, count_type)
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in LOG_COLUMNS]
    )


CLICK_SCHEMA = _log_schema(FloatType(), FloatType())

# The warehouse uses doubles so that counts above 2^24 don't lose precision.
WAREHOUSE_SCHEMA = _log_schema(BooleanType(), DoubleType())

# Ledger record fields, in CSV column order.
LEDGER_SCHEMA = (
    StructType()
    .add("numFeatures", LongType())
    .add("n_samples", LongType())
    .add("AUC", DoubleType())
    .add("accuracy", DoubleType())
    .add("trainTime", DoubleType())
    .add("evalTime", DoubleType())
    .add("regParam", DoubleType())
    .add("elasticNetParam", DoubleType())
    .add("maxIter", LongType())
)
LEDGER_HEADER = ",".join(LEDGER_SCHEMA.names)
