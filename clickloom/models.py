"""Logistic click model representations: in-memory, table-backed and Spark ML pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.values import finite_sql
from clickloom.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, FEATURES
from clickloom.settings import DEFAULT_NUM_FEATURES

# The default limit caps a weight vector at 128 MB.
MAX_WEIGHTS_CONF = "spark.clickloom.maxWeights"
_DEFAULT_MAX_WEIGHTS = 2**24


class ModelTooLarge(ValueError):
    """Raised when a model exceeds the in-memory weight limit."""


def get_max_weights(spark: SparkSession) -> int:
    """Return the maximum number of weights a single process may hold in memory."""
    return int(spark.conf.get(MAX_WEIGHTS_CONF, str(_DEFAULT_MAX_WEIGHTS)))


@dataclass(frozen=True, eq=False)
class ClickModel:
    """An in-memory model: feature hashing settings, weights and regularization parameters.

    ``weights`` are on the original feature scale and align with the ascending feature ``indexes``;
    all other features have weight 0. The default model predicts 0.5 for every row.
    """

    num_features: int = DEFAULT_NUM_FEATURES
    input_cols: tuple[str, ...] = FEATURE_COLUMNS
    indexes: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    intercept: float = 0.0
    reg_param: float = 0.0
    elastic_net_param: float = 0.0

    @property
    def hashing(self) -> tuple[int, tuple[str, ...]]:
        """The hash width and the input columns."""
        return self.num_features, self.input_cols

    def with_weights(
        self, indexes: np.ndarray, weights: np.ndarray, intercept: float
    ) -> Self:
        """Return a copy with new ``weights`` at the ascending ``indexes``, dropping zeros."""
        nonzero = weights != 0
        intercept = float(intercept)
        return replace(
            self,
            indexes=indexes[nonzero],
            weights=weights[nonzero],
            intercept=intercept,
        )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the indexes, weights and intercept as named arrays for job checkpoints."""
        intercept = np.array(self.intercept)
        return {
            "indexes": self.indexes,
            "weights": self.weights,
            "intercept": intercept,
        }

    def with_arrays(self, state: Mapping[str, np.ndarray]) -> Self:
        """Return a copy with the weights and intercept restored from the output of ``arrays``."""
        return self.with_weights(state["indexes"], state["weights"], state["intercept"])

    def weights_at(self, indexes: np.ndarray) -> np.ndarray:
        """Look up the weights at ``indexes``, which must be unique. Missing weights are 0."""
        _, query_pos, stored_pos = np.intersect1d(
            indexes, self.indexes, True, return_indices=True
        )
        weights = np.zeros(len(indexes))
        weights[query_pos] = self.weights[stored_pos]
        return weights

    def vector(self) -> SparseVector:
        """Return the weights as a Spark ML sparse vector of size ``num_features``."""
        return SparseVector(self.num_features, self.indexes, self.weights)

    def weight_rows(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame of (feature_index, weight)."""
        columns = {
            "feature_index": self.indexes.astype(np.int64),
            "weight": self.weights,
        }
        return spark.createDataFrame(pa.table(columns))

    def mixed_with(self, other: Self, other_ratio: float) -> Self:
        """Linearly interpolate two models' log odds, weighting ``other`` by ``other_ratio``."""
        indexes = np.union1d(self.indexes, other.indexes)
        self_ratio = 1 - other_ratio
        weights = self_ratio * self.weights_at(
            indexes
        ) + other_ratio * other.weights_at(indexes)
        return self.with_weights(
            indexes,
            weights,
            self_ratio * self.intercept + other_ratio * other.intercept,
        )


@dataclass(frozen=True)
class SavedModel:
    """A model of any size, with an in-memory header and a (feature_index, weight) DataFrame."""

    model_id: int
    header: ClickModel
    weights: DataFrame

    def in_memory(self, limit: int | None = None) -> ClickModel:
        """Collect the weights to the driver and return a ``ClickModel``.

        Raises ``ModelTooLarge`` if their count exceeds ``limit`` (default ``get_max_weights``).
        """
        limit = get_max_weights(self.weights.sparkSession) if limit is None else limit
        in_range = col("feature_index").between(0, self.header.num_features - 1)
        table = (
            self.weights.filter(in_range)
            .limit(limit + 1)
            .toArrow()
            .sort_by("feature_index")
        )
        if len(table) > limit:
            raise ModelTooLarge(f"Model {self.model_id} has more than {limit} weights.")
        indexes, weights = (
            table[name].to_numpy() for name in ("feature_index", "weight")
        )
        return replace(self.header, indexes=indexes, weights=weights)


def build_logistic_model(
    spark: SparkSession, weights: np.ndarray, intercept: float
) -> LogisticRegressionModel:
    """Build a Spark ML model from given weights. Only the JVM class has such a constructor."""
    constructor = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    vector = _py2java(spark.sparkContext, DenseVector(weights))
    return LogisticRegressionModel(constructor("click_model", vector, float(intercept)))


def to_pipeline_model(spark: SparkSession, model: ClickModel) -> PipelineModel:
    """Convert the model to built-in ML stages that any Spark application can save, load and run."""
    # The weights must be dense: Spark ML scans the entire sparse vector for every row it scores.
    if model.num_features > get_max_weights(spark):
        raise ModelTooLarge(f"The pipeline would be wider than {MAX_WEIGHTS_CONF}.")
    stages = []
    if numeric_cols := [
        name for name in model.input_cols if name not in CATEGORY_COLUMNS
    ]:
        finite_exprs = ", ".join(
            f"{finite_sql(name)} AS {name}" for name in numeric_cols
        )
        statement = (
            f"SELECT * EXCEPT ({', '.join(numeric_cols)}), {finite_exprs} FROM __THIS__"
        )
        stages.append(SQLTransformer(statement=statement))
    hasher = FeatureHasher(numFeatures=model.num_features, outputCol=FEATURES)
    stages.append(hasher.setInputCols(list(model.input_cols)))
    stages.append(
        build_logistic_model(spark, model.vector().toArray(), model.intercept)
    )
    return PipelineModel(stages)
