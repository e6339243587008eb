"""Skew-resistant joins between a large DataFrame and a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

# Lookup rows have only a few numeric columns, so this caps a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 2**21
SALTS = 32


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a lookup table with ``n_rows`` narrow rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, salt_by: Column | str
) -> DataFrame:
    """Join on salted keys, spreading each key over ``SALTS`` tasks by the hash of ``salt_by``.

    Both sides are read directly from a shuffle, so adaptive query execution can split a partition
    that is still skewed, or broadcast a lookup that turns out to be small. ``how`` must not keep
    unmatched lookup rows.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    salt_by: Column | str,
    max_lookup_rows: int,
) -> DataFrame:
    """Use a broadcast join if the bound ``max_lookup_rows`` allows it, otherwise a salted join."""
    if fits_broadcast(max_lookup_rows):
        return rows.join(broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how, salt_by)
