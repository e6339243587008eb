"""Deterministic hashes for assigning rows to train/test splits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from clickloom.settings import SPLIT_SEED, TRAIN_FRACTION

_HASH_RANGE = 2**32


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def hash_keys(*keys: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed integer in [0, 2^32).

    Uses the first 32 bits of the MD5 digest of ``seed:key``. Null keys hash as empty strings.
    """
    columns = [col(key) if isinstance(key, str) else key for key in keys]
    key_strings = [coalesce(column.cast("string"), lit("")) for column in columns]
    digest = md5(concat_ws(":", lit(str(seed)), *key_strings))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def is_holdout(
    *keys: Column | str, train_share: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return whether the keys fall in the holdout set of a hash-based split."""
    return hash_keys(*keys, seed=seed) >= int(train_share * _HASH_RANGE)
