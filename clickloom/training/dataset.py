"""Build feature vectors from the click log once and cache them for training and evaluation.

Cached blocks lost to an executor failure are recomputed from the source.
"""

import math
import operator
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    spark_partition_id,
    unwrap_udt,
)

from clickloom.functions.values import finite
from clickloom.kernels import vectors
from clickloom.kernels.murmur import term_indexes
from clickloom.models import (
    MAX_WEIGHTS_CONF,
    ClickModel,
    ModelTooLarge,
    get_max_weights,
)
from clickloom.operators.features import hash_features, is_numeric
from clickloom.runtime.frames import cached
from clickloom.runtime.session import (
    get_total_cores,
    get_shuffle_partitions,
    compute_task_count,
)
from clickloom.schema import FEATURE_COLUMNS, FEATURES, LABEL
from clickloom.settings import DEFAULT_NUM_FEATURES
from clickloom.training.splits import (
    NO_HOLDOUT,
    SplitRole,
    LabelCounts,
    SplitSizes,
    Split,
)

# Each task returns a full gradient on every iteration. Give each task enough rows to amortise that
# cost, and run large scans as a few long tasks per core.
_MIN_ROWS_PER_TASK = 20_000
_WEIGHTS_PER_ROW = 2
_TASKS_PER_CORE = 4
# Roughly 200 MB of cached vectors.
_MAX_ROWS_PER_TASK = 500_000

# Above this many rows per index, solver time is dominated by row count rather than vector size.
_ROWS_PER_INDEX = 2
# Cap unused indexes, since the solver fetches eight bytes per index on every iteration.
_MAX_UNUSED_INDEXES = 2**18


@dataclass(frozen=True, eq=False)
class Dataset:
    """Cached rows with a label, a feature vector and one role column per split.

    Vector position i holds feature ``indexes[i]``, hashed with the settings of the untrained model
    ``blank``. ``seconds_per_row`` is the wall-clock build time per row. ``part_rows`` is an upper
    bound on each split's in-scope rows in any one cached partition.
    """

    rows: DataFrame
    sizes: Mapping[Split, SplitSizes]
    part_rows: Mapping[Split, int]
    blank: ClickModel
    indexes: np.ndarray
    seconds_per_row: float

    def side(self, split: Split, role: SplitRole) -> DataFrame:
        """Return the labels and feature vectors of a split's training or test rows."""
        role_df = self.rows.filter(
            col(_role_column(list(self.sizes).index(split))) == role
        )
        return role_df.select(LABEL, FEATURES)

    def tasks_for(self, split: Split) -> int:
        """Return the number of tasks to use when fitting on a split's training rows."""
        spark = self.rows.sparkSession
        n_rows = self.sizes[split].train.rows
        target_tasks = n_rows / max(
            _MIN_ROWS_PER_TASK, len(self.indexes) / _WEIGHTS_PER_ROW
        )
        # An autoscaling cluster starts with few cores, so also consider its shuffle partitions.
        max_tasks = max(
            _TASKS_PER_CORE * get_total_cores(spark), get_shuffle_partitions(spark)
        )
        return math.ceil(max(min(target_tasks, max_tasks), self._fewest_tasks(split)))

    def _fewest_tasks(self, split: Split) -> int:
        """Return the minimum task count that meets the row limit even with the largest partition.

        Tasks read whole cached partitions, so unlabelled and test rows also count.
        """
        if self.sizes[split].n_samples <= _MAX_ROWS_PER_TASK:
            return 1
        n_partitions = self.rows.select(LABEL).rdd.getNumPartitions()
        return math.ceil(
            n_partitions / max(1, _MAX_ROWS_PER_TASK // self.part_rows[split])
        )


@contextmanager
def hashed_dataset(
    df: DataFrame,
    splits: Sequence[Split] = (NO_HOLDOUT,),
    num_features: int = DEFAULT_NUM_FEATURES,
    input_cols: Sequence[str] = FEATURE_COLUMNS,
    compact: bool = False,
) -> Iterator[Dataset]:
    """Hash the rows in any split's scope and cache them until the context exits.

    The solver uses dense vectors, so unused indexes are dropped when they are the majority. This
    does not affect results and allows any hash width whose used indexes fit in memory. Set
    ``compact`` to always drop unused indexes.
    """
    started = time.perf_counter()
    splits = list(dict.fromkeys(splits))
    blank = ClickModel(num_features, tuple(input_cols))
    hashed_df, indexes = _hash_rows(df, splits, blank)
    with _cached_dataset(hashed_df, splits, blank, started, indexes, compact) as data:
        yield data


def find_common_hash_width(
    df: DataFrame, widths: Collection[int], input_cols: Sequence[str]
) -> int | None:
    """Return a ``shared_hashing`` width covering all ``widths``, if one exists and saves work."""
    width = math.lcm(*widths)
    has_categories = not all(is_numeric(df, name) for name in input_cols)
    return width if len(set(widths)) > 1 and has_categories and width < 2**31 else None


@contextmanager
def shared_hashing(
    df: DataFrame,
    splits: Sequence[Split],
    width: int,
    input_cols: Sequence[str] = FEATURE_COLUMNS,
) -> Iterator[Callable[[int], AbstractContextManager[Dataset]]]:
    """Hash once and yield a factory that opens the ``hashed_dataset`` for any divisor of ``width``.

    An index is a hash modulo the width, so the index for a divisor is that index modulo the divisor.
    """
    started, splits = time.perf_counter(), list(dict.fromkeys(splits))
    hashed_df, _ = _hash_rows(df, splits, ClickModel(width, tuple(input_cols)))
    with cached(hashed_df):
        hashed_df.count()
        hashing_time = time.perf_counter() - started

        def open_dataset(num_features: int) -> AbstractContextManager[Dataset]:
            reindexed_df = _map_vectors(
                hashed_df, partial(vectors.folded, FEATURES, num_features)
            )
            blank = ClickModel(num_features, tuple(input_cols))
            return _cached_dataset(
                reindexed_df, splits, blank, time.perf_counter() - hashing_time
            )

        yield open_dataset


def _hash_rows(
    df: DataFrame, splits: Sequence[Split], blank: ClickModel
) -> tuple[DataFrame, np.ndarray | None]:
    """Return the labels, vectors and roles of in-scope rows, plus the used indexes if known."""
    roles = {
        _role_column(split_no): split.role() for split_no, split in enumerate(splits)
    }
    scoped_df = df.filter(reduce(operator.or_, [lit(split.scope) for split in splits]))
    has_scopes = any(split.scope is not True for split in splits)
    scoped_df = _rebalance_if_needed(
        scoped_df.withColumns(roles), blank.input_cols, has_scopes
    )
    if has_scopes:
        # Cached batches are pruned by min/max role, so sorting lets a fit read only its scope.
        scoped_df = scoped_df.sortWithinPartitions(*roles)
    hashed_df, indexes = _with_vectors(scoped_df, blank)
    return hashed_df.select(LABEL, FEATURES, *roles), indexes


@contextmanager
def _cached_dataset(
    hashed: DataFrame,
    splits: Sequence[Split],
    blank: ClickModel,
    started: float,
    indexes: np.ndarray | None = None,
    compact: bool = False,
) -> Iterator[Dataset]:
    with ExitStack() as full_cache, ExitStack() as compact_cache:
        rows = full_cache.enter_context(cached(hashed))
        n_rows, sizes, part_rows = _count_roles(rows, splits)
        if indexes is None:
            indexes = _select_feature_indexes(rows, n_rows, blank.num_features, compact)
            if len(indexes) < blank.num_features:
                compact_df = _map_vectors(
                    rows, partial(vectors.narrowed, FEATURES, indexes)
                )
                rows = compact_cache.enter_context(cached(compact_df))
                # Materialise the new cache before unpersisting the old one.
                rows.count()
                full_cache.close()
        seconds_per_row = (time.perf_counter() - started) / max(n_rows, 1)
        yield Dataset(rows, sizes, part_rows, blank, indexes, seconds_per_row)


def _role_column(split_no: int) -> str:
    return f"role_{split_no}"


def _rebalance_if_needed(
    df: DataFrame, input_cols: Sequence[str], has_scopes: bool
) -> DataFrame:
    """Repartition evenly, unless the partitions are small or already balanced for every fit.

    Logs are stored in time order, so a scope such as one day would be skewed onto a few tasks.
    Vectors are ten times the size of their Parquet rows, so a file split is too large for one task.
    """
    partition_counts = df.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = (
        partition_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_tasks = compute_task_count(df.sparkSession, n_rows, _MAX_ROWS_PER_TASK)
    skew_threshold = 0 if has_scopes else min(2 * n_rows / n_tasks, _MAX_ROWS_PER_TASK)
    if max_partition_rows <= max(skew_threshold, _MIN_ROWS_PER_TASK):
        return df
    partition_keys = [name for name in df.columns if name in ("row_id", *input_cols)]
    return df.repartition(n_tasks, *partition_keys)


def _with_vectors(
    df: DataFrame, blank: ClickModel
) -> tuple[DataFrame, np.ndarray | None]:
    """Add feature vectors. For all-numeric inputs, also return the used indexes without a scan."""
    if not all(is_numeric(df, name) for name in blank.input_cols):
        return hash_features(df, blank.input_cols, blank.num_features), None
    hash_indexes = term_indexes(blank.input_cols, blank.num_features)
    values = [
        coalesce(finite(name).cast("double"), lit(0.0)) for name in blank.input_cols
    ]
    indexes = np.unique(hash_indexes)
    sums = [
        sum(values[i] for i in np.flatnonzero(hash_indexes == index))
        for index in indexes
    ]
    return df.withColumn(FEATURES, array_to_vector(array(*sums))), indexes


def _count_roles(
    rows: DataFrame, splits: Sequence[Split]
) -> tuple[int, dict[Split, SplitSizes], dict[Split, int]]:
    """Return the total row count, plus the ``sizes`` and ``part_rows`` for a ``Dataset``."""
    roles = posexplode(array(*map(_role_column, range(len(splits))))).alias(
        "split_no", "role"
    )
    totals_df = (
        rows.select(roles, LABEL, spark_partition_id().alias("part"))
        .groupBy("split_no", "role", "part")
        .agg(F.count("*").alias("n_rows"), count_if(col(LABEL) == 1).alias("clicks"))
        .groupBy("split_no", "role")
        .agg(F.sum("n_rows"), F.sum("clicks"), F.max("n_rows"))
    )
    counts, max_rows = {}, Counter()
    for split_no, role, count, clicks, max_count in totals_df.collect():
        counts[split_no, role], max_rows[split_no, role] = (
            LabelCounts(count - clicks, clicks),
            max_count,
        )

    def get_counts(split_no: int, role: SplitRole) -> LabelCounts:
        return counts.get((split_no, role), LabelCounts(0, 0))

    def get_sizes(split_no: int) -> SplitSizes:
        n_samples = n_rows - get_counts(split_no, SplitRole.LEFT_OUT).rows
        return SplitSizes(
            n_samples,
            get_counts(split_no, SplitRole.TRAIN),
            get_counts(split_no, SplitRole.TEST),
        )

    def get_partition_bound(split_no: int) -> int:
        return sum(
            max_rows[split_no, role] for role in SplitRole if role != SplitRole.LEFT_OUT
        )

    n_rows = sum(get_counts(0, role).rows for role in SplitRole)
    part_rows = {
        split: get_partition_bound(split_no) for split_no, split in enumerate(splits)
    }
    return (
        n_rows,
        {split: get_sizes(split_no) for split_no, split in enumerate(splits)},
        part_rows,
    )


def _select_feature_indexes(
    rows: DataFrame, n_rows: int, num_features: int, compact: bool
) -> np.ndarray:
    """Return the used feature indexes, or all indexes if dropping unused ones would save little."""
    max_weights = get_max_weights(rows.sparkSession)
    can_keep_all = num_features <= max_weights and not compact
    is_small_width = num_features <= _MAX_UNUSED_INDEXES
    if can_keep_all and is_small_width and n_rows > _ROWS_PER_INDEX * num_features:
        return np.arange(num_features)
    indexes_df = rows.select(
        explode(unwrap_udt(FEATURES)["indices"]).alias("index")
    ).distinct()
    used_indexes = indexes_df.limit(max_weights + 1).toArrow()["index"].to_numpy()
    if len(used_indexes) > max_weights:
        raise ModelTooLarge(
            f"More features occur at width {num_features} than {MAX_WEIGHTS_CONF}."
        )
    if can_keep_all and num_features - len(used_indexes) < min(
        len(used_indexes), _MAX_UNUSED_INDEXES
    ):
        return np.arange(num_features)
    # Spark ML does not accept zero-length vectors.
    return (
        np.sort(used_indexes).astype(np.int64)
        if len(used_indexes)
        else np.zeros(1, np.int64)
    )


def _map_vectors(rows: DataFrame, reindex_fn: Callable) -> DataFrame:
    # Clear the column metadata, where the hasher recorded the original vector size.
    schema = rows.withMetadata(FEATURES, {}).schema
    return rows.mapInArrow(reindex_fn, schema)
