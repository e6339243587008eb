"""A random forest over count features and target-encoded categorical features.

Trees can't split on millions of categories, so each value is encoded as its *lift*: its click log
odds minus the global log odds. Lifts are stored and looked up by hashed term, like the weights of
a linear model. Rare and unseen values have a lift of 0.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, getbit, lit, log

from clickloom.functions.hashing import uniform_hash
from clickloom.functions.values import (
    column_name,
    count_clicks,
    count_non_clicks,
    is_labelled,
)
from clickloom.kernels import scores
from clickloom.models import ClickModel, SavedModel
from clickloom.operators.features import with_term_index
from clickloom.operators.ordering import RANGE_COL, with_range_id
from clickloom.operators.profiling import unpivot_features
from clickloom.operators.scoring import beside, map_scored
from clickloom.runtime.frames import cached
from clickloom.runtime.session import compute_task_count
from clickloom.runtime.storage import checkpoint_df
from clickloom.schema import CATEGORY_COLUMNS, FEATURES, LABEL
from clickloom.settings import SPLIT_SEED

# Use Spark ML's maximum hash width so that values rarely collide and share a lift.
_HASHING = ClickModel(num_features=2**31 - 1)

# Inputs up to this many rows are left unsorted, since sorting would cost more than it saves.
_FEW_ROWS_TO_ORDER = 500_000
# Roughly 110 MB of binned rows in Spark ML's cache.
_ROWS_PER_TASK = 250_000

# Guide forest (used to sort rows) and sample sizes. One bit per tree and level must fit in a double.
_GUIDE_TREES = 13
_GUIDE_DEPTH = 3
_MIN_GUIDE_ROWS = 40_000
_GUIDE_ROWS_PER_TASK = 200


class Forest(NamedTuple):
    """A lift table of (feature_index, weight) rows and the fitted trees."""

    lifts: DataFrame
    trees: RandomForestRegressionModel


def _compute_lifts(
    labelled_df: DataFrame, clicks: int, non_clicks: int, min_rows: int
) -> DataFrame:
    """Compute the lift per hashed term, aggregating first so each value is hashed only once."""
    terms_df = (
        unpivot_features(labelled_df, CATEGORY_COLUMNS, [LABEL])
        .dropna()
        .groupBy("column_no", "value")
        .agg(count_clicks().alias("clicks"), count_non_clicks().alias("non_clicks"))
        .withColumn("term", concat_ws("=", column_name(col("column_no")), "value"))
    )
    ctr = clicks / (clicks + non_clicks)
    odds = (F.sum("clicks") + min_rows * ctr) / (
        F.sum("non_clicks") + min_rows * (1 - ctr)
    )
    lift = (log(odds) - math.log(clicks / non_clicks)).alias("weight")
    lifts_df = (
        with_term_index(terms_df, _HASHING.num_features)
        .groupBy(col("feature_index").cast("bigint"))
        .agg(lift, (F.sum("clicks") + F.sum("non_clicks")).alias("n"))
    )
    return lifts_df.filter(col("n") >= min_rows).drop("n")


def _with_inputs(df: DataFrame, lifts_df: DataFrame, keep: list[str]) -> DataFrame:
    schema = beside(df, keep, f"{FEATURES} array<double>")
    inputs_df = map_scored(
        df, [SavedModel(0, _HASHING, lifts_df)], scores.tree_inputs, schema, keep
    )
    return inputs_df.withColumn(FEATURES, array_to_vector(FEATURES))


def _with_locality_key(
    inputs_df: DataFrame, guide_model: RandomForestRegressionModel
) -> DataFrame:
    """Add a sort key (``place``) that clusters similar decision paths, and a tiebreaker (``draw``)."""
    leaves_df = guide_model.transform(inputs_df).withColumns(
        {"leaves": vector_to_array("leaves"), "draw": uniform_hash(*inputs_df.columns)}
    )
    # A leaf index's bits encode its decision path. All trees' root splits are most significant.
    leaves = [col("leaves")[tree].cast("int") for tree in range(_GUIDE_TREES)]
    branches = [
        getbit(leaf, lit(bit)) for bit in range(_GUIDE_DEPTH) for leaf in leaves
    ]
    path_key = sum(branch * 2.0**power for power, branch in enumerate(branches))
    return leaves_df.select(
        LABEL, FEATURES, "draw", (path_key + col("draw")).alias("place")
    )


def _prepare_training_inputs(
    labelled_df: DataFrame, lifts_df: DataFrame, n_rows: int
) -> DataFrame:
    """Return labels and features; large inputs are evenly partitioned and sorted by similarity.

    Training time is dominated by traversing every tree for each row and updating node statistics,
    which is much faster when consecutive rows follow the same path. A shallow guide forest fitted
    on a sample identifies such rows; it only sets the sort order and is not part of the model.
    """
    if n_rows <= _FEW_ROWS_TO_ORDER:
        return _with_inputs(labelled_df, lifts_df, [LABEL])
    n_tasks = compute_task_count(labelled_df.sparkSession, n_rows, _ROWS_PER_TASK)
    # Salt the hash with row_id so that otherwise identical rows can be spread across tasks.
    keep = [name for name in labelled_df.columns if name in ("row_id", LABEL)]
    fraction = min(1.0, max(_MIN_GUIDE_ROWS, _GUIDE_ROWS_PER_TASK * n_tasks) / n_rows)
    sample_df = checkpoint_df(labelled_df.sample(fraction, SPLIT_SEED))
    estimator = RandomForestRegressor(
        numTrees=_GUIDE_TREES, maxDepth=_GUIDE_DEPTH, leafCol="leaves", seed=SPLIT_SEED
    )
    with cached(_with_inputs(sample_df, lifts_df, keep)) as sample_inputs_df:
        guide_model = estimator.fit(sample_inputs_df)
        sort_keys = (
            _with_locality_key(sample_inputs_df, guide_model)
            .select("place")
            .toArrow()["place"]
            .to_numpy()
        )
    boundaries = np.unique(
        np.quantile(sort_keys, np.arange(1, n_tasks) / n_tasks)
    ).tolist() or [0.0]
    bucketed_df = with_range_id(
        _with_locality_key(_with_inputs(labelled_df, lifts_df, keep), guide_model),
        "place",
        boundaries,
    )
    sorted_df = bucketed_df.repartitionById(n_tasks, RANGE_COL).sortWithinPartitions(
        "place", "draw"
    )
    return sorted_df.select(LABEL, FEATURES)


def fit_forest(
    df: DataFrame, n_trees: int = 48, max_depth: int = 8, min_rows: int = 50
) -> Forest | None:
    """Fit a forest on all rows labelled 0 or 1, or return None if either class is missing.

    Each leaf, and each value assigned a lift, needs at least ``min_rows`` rows. Lifts are smoothed
    with ``min_rows`` pseudo-observations at the global click rate to limit target leakage.
    """
    labelled_df = df.filter(is_labelled())
    clicks, non_clicks = labelled_df.agg(count_clicks(), count_non_clicks()).first()
    if not clicks or not non_clicks:
        return None
    lifts_df = checkpoint_df(_compute_lifts(labelled_df, clicks, non_clicks, min_rows))

    # Use regression trees: a classifier would merge sibling leaves that both predict a non-click.
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_rows,
        seed=SPLIT_SEED,
    )
    with cached(
        _prepare_training_inputs(labelled_df, lifts_df, clicks + non_clicks)
    ) as inputs_df:
        # Materialise in parallel; fit() first fetches one row, caching one partition while cores idle.
        inputs_df.count()
        return Forest(lifts_df, estimator.fit(inputs_df))


def save_forest(forest: Forest, folder: str) -> None:
    """Save the lifts and trees needed for scoring to a new folder."""
    forest.lifts.write.parquet(f"{folder}/lifts")
    forest.trees.save(f"{folder}/trees")


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load a forest written by ``save_forest``."""
    trees = RandomForestRegressionModel.load(f"{folder}/trees")
    return Forest(spark.read.parquet(f"{folder}/lifts"), trees)


def score_forest(df: DataFrame, forest: Forest, keep: list[str]) -> DataFrame:
    """Return the ``keep`` columns and each row's predicted click ``probability``."""
    scored_df = forest.trees.transform(_with_inputs(df, forest.lifts, keep))
    return scored_df.select(*keep, col("prediction").alias("probability"))
