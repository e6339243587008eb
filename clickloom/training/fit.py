"""Fit and evaluate regularised logistic regression models with Spark ML."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from clickloom.kernels.murmur import term_indexes
from clickloom.models import ClickModel, build_logistic_model
from clickloom.operators.auc import auc_and_accuracy
from clickloom.operators.features import explode_vectors
from clickloom.runtime.frames import cached, create_local_df
from clickloom.runtime.session import get_total_cores
from clickloom.runtime.threads import run_concurrently
from clickloom.schema import COUNT_COLUMNS, FEATURE_COLUMNS, LABEL
from clickloom.settings import UNTIL_CONVERGED, Settings
from clickloom.training.dataset import Dataset, hashed_dataset
from clickloom.training.splits import NO_HOLDOUT, SplitRole, Split

INTERCEPT_INDEX = -1

# Convergence tolerances on the gradient norm relative to the objective. The first is Spark ML's
# default; the second, for inspecting individual weights, is as tight as rounding error allows.
STANDARD_TOLERANCE = 1e-6
TIGHT_TOLERANCE = 1e-8

# Maximum fan-in of the gradient aggregation tree.
_GRADIENTS_PER_MERGE = 32

# The solver scans the full gradient after each block of rows, so block size scales with its length.
_WEIGHTS_PER_BLOCK_MB = 2**15
_MAX_BLOCK_MB = 16

# Limits shared by concurrent fits: total vector size, since the solver keeps about thirty vectors
# per fit, and rows per core, since each fit keeps its own scaled copy of its rows.
_WIDTH_AT_ONCE = 2**21
_ROWS_AT_ONCE_PER_CORE = 1_000_000
_MAX_FITS_AT_ONCE = 16

# Test sets up to this size are ranked without an extra pass to compute quantiles.
_FEW_ROWS_TO_RANK = 50_000

# Pseudo-count added to each label to smooth click rates estimated from few rows.
_PRIOR_ROWS = 10


class FitResult(NamedTuple):
    """A fitted model with its initial and per-iteration objective (mean log-loss plus penalty)."""

    model: ClickModel
    objectives: list[float]


class EvaluationMetrics(NamedTuple):
    """A model's metrics on the test set."""

    auc: float | None = None
    accuracy: float | None = None


def fits_at_once(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return how many fits of this size can run concurrently, or 1 if one saturates the cluster."""
    capacity = _ROWS_AT_ONCE_PER_CORE * get_total_cores(spark) // max(n_rows, 1)
    return max(1, min(capacity, _WIDTH_AT_ONCE // width, _MAX_FITS_AT_ONCE))


def fit_dataset(
    data: Dataset,
    settings: Settings,
    split: Split = NO_HOLDOUT,
    tol: float = STANDARD_TOLERANCE,
    start: ClickModel | None = None,
) -> FitResult | None:
    """Fit a model on a split's training rows, or return None if either class is missing.

    Warm-starts from ``start`` if given; otherwise uses zero weights and their optimal intercept.
    """
    if not data.sizes[split].train.has_both_labels:
        return None
    n_tasks = data.tasks_for(split)
    estimator = LogisticRegression(
        family="binomial",
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        maxIter=settings.max_iter,
        tol=tol,
        aggregationDepth=max(2, math.ceil(math.log(n_tasks, _GRADIENTS_PER_MERGE))),
        maxBlockSizeInMB=min(
            math.ceil(len(data.indexes) / _WEIGHTS_PER_BLOCK_MB), _MAX_BLOCK_MB
        ),
    )
    if start is not None:
        # The initial model can only be set on the estimator's JVM object.
        estimator._java_obj.setInitialModel(
            _build_logistic_stage(data, start)._java_obj
        )
    spark_model = estimator.fit(data.side(split, SplitRole.TRAIN).coalesce(n_tasks))
    model = replace(
        data.blank.with_weights(
            data.indexes, spark_model.coefficients.toArray(), spark_model.intercept
        ),
        reg_param=float(settings.reg_param),
        elastic_net_param=float(settings.elastic_net_param),
    )
    return FitResult(model, spark_model.summary.objectiveHistory)


def measure(data: Dataset, split: Split, model: ClickModel) -> EvaluationMetrics:
    """Compute exact AUC and accuracy on a split's test rows; both are None if a class is missing."""
    test_counts = data.sizes[split].test
    if not test_counts.has_both_labels:
        return EvaluationMetrics()
    scored_df = _build_logistic_stage(data, model).transform(
        data.side(split, SplitRole.TEST)
    )
    margins_df = scored_df.select(
        LABEL, vector_to_array("rawPrediction")[1].alias("margin")
    )
    cuts = [0.0] if test_counts.rows <= _FEW_ROWS_TO_RANK else None
    # Without cut points the margins are read twice. Cache them, as they are far smaller than vectors.
    with nullcontext() if cuts else cached(margins_df):
        (metrics,) = auc_and_accuracy(
            margins_df, [], "margin", threshold=0.0, cuts=cuts
        ).collect()
    return EvaluationMetrics(metrics.auc, metrics.accuracy)


def calibrate_intercept(
    data: Dataset, split: Split, role: SplitRole, model: ClickModel
) -> ClickModel:
    """Return the model with its intercept shifted towards the click rate of out-of-sample rows.

    Training attributes some clicks to rare values that new rows lack, so the model underpredicts.
    """
    scored_df = _build_logistic_stage(data, model).transform(data.side(split, role))

    def log_odds(clicks: Column) -> Column:
        return log((F.sum(clicks) + _PRIOR_ROWS) / (F.sum(1 - clicks) + _PRIOR_ROWS))

    (shift,) = scored_df.agg(
        log_odds(col(LABEL)) - log_odds(vector_to_array("probability")[1])
    ).first()
    return replace(model, intercept=model.intercept + shift)


def _build_logistic_stage(data: Dataset, model: ClickModel) -> LogisticRegressionModel:
    if model.hashing != data.blank.hashing:
        raise ValueError("The model hashes its rows in another way than the dataset.")
    return build_logistic_model(
        data.rows.sparkSession, model.weights_at(data.indexes), model.intercept
    )


def fit_logistic(
    df: DataFrame,
    settings: Settings = Settings(),
    input_cols: Sequence[str] = FEATURE_COLUMNS,
    tol: float = STANDARD_TOLERANCE,
) -> FitResult | None:
    """Hash and fit all rows labelled 0 or 1, or return None if either class is missing."""
    with hashed_dataset(
        df, num_features=settings.num_features, input_cols=input_cols
    ) as data:
        return fit_dataset(data, settings, tol=tol)


def fit_feature_weights(df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return all non-constant features' weights, including zeros, and the intercept at index -1."""
    schema = "feature_index int, weight double"
    with hashed_dataset(df, num_features=settings.num_features) as data:
        fit = fit_dataset(data, settings)
        if fit is None:
            return create_local_df(df.sparkSession, [], schema)
        indexes, constants = find_constant_features(data)
    varying_indexes = indexes[np.isnan(constants)]
    columns = {
        "feature_index": np.append(INTERCEPT_INDEX, varying_indexes).astype(np.int32),
        "weight": np.append(fit.model.intercept, fit.model.weights_at(varying_indexes)),
    }
    return df.sparkSession.createDataFrame(pa.table(columns), schema)


def find_constant_features(data: Dataset) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted active indexes and each one's constant value, or NaN if it varies."""
    is_always_set = count("*") == data.sizes[NO_HOLDOUT].train.rows
    constant = when(is_always_set & (F.min("value") == F.max("value")), F.min("value"))
    entries_df = explode_vectors(data.side(NO_HOLDOUT, SplitRole.TRAIN))
    stats = (
        entries_df.groupBy("feature_index")
        .agg(constant)
        .toArrow()
        .sort_by("feature_index")
    )
    positions, constants = (column.to_numpy() for column in stats.columns)
    return data.indexes[positions], constants


def fit_count_feature_weights(
    df: DataFrame, l1_ratios: Sequence[float], reg_param: float = Settings.reg_param
) -> DataFrame:
    """Return converged weights of the 13 count features by name, per ``elastic_net_param``."""
    spark = df.sparkSession
    settings = Settings(reg_param=reg_param, max_iter=UNTIL_CONVERGED)
    # Count features have no hash collisions at the default width, so each has its own weight.
    indexes = term_indexes(COUNT_COLUMNS, settings.num_features)
    with hashed_dataset(df, input_cols=COUNT_COLUMNS) as data:

        def fit_with_l1_ratio(l1_ratio: float) -> FitResult | None:
            return fit_dataset(
                data, replace(settings, elastic_net_param=l1_ratio), tol=TIGHT_TOLERANCE
            )

        parallelism = fits_at_once(
            spark, data.sizes[NO_HOLDOUT].train.rows, len(indexes)
        )
        fits = dict(run_concurrently(spark, fit_with_l1_ratio, l1_ratios, parallelism))

    rows = []
    for l1_ratio in filter(fits.get, l1_ratios):
        model = fits[l1_ratio].model
        weights = [model.intercept, *model.weights_at(indexes).tolist()]
        rows += [
            (l1_ratio, *pair) for pair in zip(("intercept", *COUNT_COLUMNS), weights)
        ]
    return create_local_df(
        spark, rows, "elastic_net_param double, term string, weight double"
    )
