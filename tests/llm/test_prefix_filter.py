"""Tests for the prefix filter against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.kernels.runs import sizes_to_offsets
from clickloom.llm.prefix_filter import build_postings, split_by_prefix


def random_sets(seed: int) -> list[set[int]]:
    """Generate small clusters of sets that mix global, per-cluster and unique shingles."""
    rng, shingle_sets = random.Random(seed), []
    for cluster in range(1, 150):
        shared = [
            *range(rng.randrange(9)),
            *range(100 * cluster, 100 * cluster + cluster % 11),
        ]
        for member in range(rng.randint(1, 4)):
            unique = [
                100 * cluster + 20 + 10 * member + n for n in range(rng.randrange(5))
            ]
            shingle_sets.append({*shared[rng.randrange(2) :], *unique} or {0})
    rng.shuffle(shingle_sets)
    return shingle_sets


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_pairs_share_a_partition_and_are_not_pruned(spark, threshold):
    shingle_sets = random_sets(1)
    postings = [
        build_postings(
            np.array(nodes),
            np.array(
                [shingle for node in nodes for shingle in shingle_sets[node]], np.uint64
            ),
            sizes_to_offsets([len(shingle_sets[node]) for node in nodes]),
        )
        for nodes in batched(range(len(shingle_sets)), 25)
    ]
    result_df = split_by_prefix(
        spark.createDataFrame(pa.concat_tables(postings)), threshold
    )
    rows_by_node = {row.node: row for row in result_df.collect()}
    similar_pairs = [
        (rows_by_node[a], rows_by_node[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert similar_pairs and all(
        a.part == b.part and not (a.is_loner and b.is_loner) for a, b in similar_pairs
    )
    assert (
        len(rows_by_node) < len(shingle_sets)
        and len({row.part for row in rows_by_node.values()}) > 1
    )
