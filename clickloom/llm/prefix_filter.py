"""Split a large group of texts without separating similar pairs (after Chaudhuri et al., 2006).

With all shingles in one global order, rarest first, two texts with similarity of at least t share a
shingle in the first 1 - t of each, their *prefixes*. Texts that only share a long passage are thus
separated, while near-duplicates stay together. Only shingle hashes are shuffled, never pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from clickloom.llm.components import connected_components
from clickloom.llm.frames import skew_join
from clickloom.llm.kernels.minhash import shingle_memberships
from clickloom.runtime.storage import checkpoint_df, stage_as_parquet

POSTING_SCHEMA = "shingle long, node long, n_shingles long, n_listed long"
# A shingle is common if its document frequency in a block exceeds this limit. Common shingles sort
# last and are treated as a single shingle of a sentinel node whose id is below all real ones.
_MAX_RARE_DOC_FREQ = 8
_COMMON_SENTINEL = -1


def build_postings(
    nodes: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build the ``POSTING_SCHEMA`` rows for a block of texts, with only one per common shingle.

    In place of its common shingles, each text gets a posting for shingle 0, which is always common.
    """
    distinct, text_idx, shingle_idx = shingle_memberships(shingles, offsets)
    is_common = np.bincount(shingle_idx) > _MAX_RARE_DOC_FREQ
    is_rare = ~is_common[shingle_idx]
    common = np.append(distinct[is_common], np.uint64(0))
    hashes = np.concatenate(
        (distinct[shingle_idx[is_rare]], np.zeros(len(nodes), np.uint64), common)
    )
    node_idx = np.concatenate(
        (text_idx[is_rare], range(len(nodes)), [len(nodes)] * len(common))
    )
    columns = {
        "shingle": hashes.view(np.int64),
        "node": np.append(nodes, _COMMON_SENTINEL)[node_idx],
        "n_shingles": np.append(np.bincount(text_idx), 0)[node_idx],
        "n_listed": np.bincount(node_idx)[node_idx],
    }
    return pa.table(columns)


def split_by_prefix(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return rows (node, part, is_loner) for the nodes in ``postings`` that may match another.

    Each node's postings must come from a single block. Matching nodes get the same ``part``.
    ``is_loner`` flags nodes with so many unique shingles that no two flagged nodes can match.
    """
    postings, (numer, denom) = (
        stage_as_parquet(postings, "shingles"),
        threshold.as_integer_ratio(),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    shared_shingles = stage_as_parquet(shingle_stats.filter("n > 1"), "holders")
    node_postings = postings.filter(col("node") != _COMMON_SENTINEL)
    by_node = Window.partitionBy("node")

    n_shingles = col("n_shingles")
    n_unique = col("n_listed") - count("*").over(by_node)
    rarest_first = by_node.orderBy(col("other") == _COMMON_SENTINEL, "n", "shingle")
    position = n_unique + row_number().over(rarest_first) - 1
    edges = checkpoint_df(
        skew_join(node_postings, shared_shingles, "shingle", "inner", "n", "node")
        .withColumn(
            "is_loner", n_unique * (denom + numer) > n_shingles * (denom - numer)
        )
        .withColumn("in_prefix", position * denom <= n_shingles * (denom - numer))
        .filter("in_prefix")
        .select("node", "other", "is_loner")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("component", "part")
    return components.join(edges.select("node", "is_loner").distinct(), "node")
