"""All hashing implementations agree, and the label never leaks into the features."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clickloom.kernels.murmur import murmur3, term_indexes
from clickloom.operators.features import hash_features, explode_vectors
from clickloom.operators.sampling import split_train_test
from clickloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows


def test_term_indexes_match_known_values():
    assert term_indexes(["col_1", "col_14=0a1b2c3d"], 2**18).tolist() == [82577, 162999]


@settings(database=None, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=20), st.integers(1, 8))
def test_vectorized_hash_matches_reference(texts, copies):
    texts = texts * copies
    assert murmur3(pa.array(texts, pa.string())).to_pylist() == list(
        map(brute_force.murmur, texts)
    )


def test_flipping_label_does_not_change_features(spark, awkward):
    impressions = read_table(spark, awkward, "impressions")
    flipped = impressions.withColumn("label", 1 - col("label"))
    entries = [
        explode_vectors(hash_features(df), ["row_id"]) for df in (impressions, flipped)
    ]
    assert_same_rows(entries[0], entries[1].toArrow())


@pytest.mark.parametrize("key_cols", [(), ("row_id",), ("col_14", "log_day")])
def test_splits_are_disjoint_and_cover_all_rows(spark, awkward, key_cols):
    impressions = read_table(spark, awkward, "impressions").select(
        "row_id", "col_14", "log_day"
    )
    train, test = (
        split_df.collect() for split_df in split_train_test(impressions, key_cols)
    )
    assert sorted(train + test) == sorted(impressions.collect())
    assert 0 < len(test) < len(train)
    if key_cols:
        assert set(
            split_train_test(impressions.repartition(5), key_cols)[1].collect()
        ) == set(test)
