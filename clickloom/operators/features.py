"""Feature hashing and reports on the resulting feature space.

A finite count adds its value at the index of the term ``col_N``; a non-null category adds 1 at
the index of ``col_N=value``.
"""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, unwrap_udt, var_pop, when
from pyspark.sql.types import NumericType

from clickloom.functions.values import finite
from clickloom.operators.profiling import unpivot_features
from clickloom.schema import CATEGORY_COLUMNS, COUNT_COLUMNS, FEATURE_COLUMNS, FEATURES
from clickloom.settings import DEFAULT_NUM_FEATURES


def is_numeric(df: DataFrame, col_name: str) -> bool:
    """Return whether a column is hashed as numeric rather than categorical."""
    return isinstance(df.schema[col_name].dataType, NumericType)


def hash_features(
    df: DataFrame,
    input_cols: Sequence[str] = FEATURE_COLUMNS,
    num_features: int = DEFAULT_NUM_FEATURES,
    output_col: str = FEATURES,
) -> DataFrame:
    """Add a sparse vector of the hashed ``input_cols``, without a shuffle.

    The label is only hashed if listed in ``input_cols``. NaN and infinite inputs would corrupt
    training, so they are left out of the vector and returned as null.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    cleaned = df.withColumns(
        {name: finite(name) for name in float_cols if name in input_cols}
    )
    hasher = FeatureHasher(numFeatures=num_features, outputCol=output_col)
    return hasher.setInputCols(list(input_cols)).transform(cleaned)


def explode_vectors(hashed: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-zero vector entry: ``keep_cols``, ``feature_index``, ``value``."""
    vectors = hashed.select(*keep_cols, unwrap_udt(FEATURES).alias("_vector"))
    entries = (
        "inline(arrays_zip(_vector.indices, _vector.values)) AS (feature_index, value)"
    )
    return vectors.selectExpr(*keep_cols, entries).filter("value <> 0")


def term_counts(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``term``, with its ``n_occurrences``."""
    numeric = (
        unpivot_features(df, COUNT_COLUMNS)
        .filter(finite("value").isNotNull())
        .groupBy("column_no")
    )
    categorical = (
        unpivot_features(df, CATEGORY_COLUMNS).dropna().groupBy("column_no", "value")
    )
    counts = categorical.count().unionByName(numeric.count(), allowMissingColumns=True)
    return counts.selectExpr(
        "concat_ws('=', concat('col_', column_no), value) AS term",
        "count AS n_occurrences",
    )


def with_term_index(
    terms: DataFrame, num_features: int, output_col: str = "feature_index"
) -> DataFrame:
    """Add the index that ``hash_features`` assigns to each ``term`` for the given hash width."""
    hasher = HashingTF(numFeatures=num_features, inputCol="_terms", outputCol="_vector")
    hashed = hasher.transform(terms.withColumn("_terms", array("term")))
    return hashed.select(
        *terms.columns, unwrap_udt("_vector")["indices"][0].alias(output_col)
    )


def feature_stats(df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Compute summary statistics over all rows for each feature with any non-zero value.

    Only non-zero values are aggregated; the implicit zeros are then pooled in as a second group.
    """
    nonzero_stats = (
        explode_vectors(hash_features(df, num_features=num_features))
        .groupBy("feature_index")
        .agg(
            count("*").alias("n_nonzero"),
            F.sum("value").alias("total"),
            (count("*") * var_pop("value")).alias("scatter"),
            F.max(F.abs("value")).alias("max_abs"),
        )
    )
    zero_correction = "total * total / n_nonzero * ((n_rows - n_nonzero) / n_rows)"
    return nonzero_stats.withColumn("n_rows", df.agg(count("*")).scalar()).selectExpr(
        "feature_index",
        "n_nonzero",
        "total / n_rows AS mean",
        f"sqrt(try_divide(scatter + {zero_correction}, n_rows - 1)) AS sd",
        "max_abs",
    )


def collision_report(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Report term collisions and the fraction of occurrences they affect for each hash width."""
    terms = term_counts(df)
    for width in widths:
        terms = with_term_index(terms, width, str(width))
    index_counts = (
        terms.unpivot("n_occurrences", list(map(str, widths)), "width", "feature_index")
        .groupBy(col("width").cast("bigint").alias("num_features"), "feature_index")
        .agg(count("*").alias("terms"), F.sum("n_occurrences").alias("uses"))
    )
    has_collision = col("terms") > 1
    return index_counts.groupBy("num_features").agg(
        F.sum("terms").alias("n_terms"),
        count("*").alias("used_indexes"),
        count_if(has_collision).alias("shared_indexes"),
        F.max("terms").alias("max_terms"),
        (F.sum(when(has_collision, col("uses")).otherwise(0)) / F.sum("uses")).alias(
            "collided_share"
        ),
    )
