"""Homomorphic fingerprints of a text's multiset of paragraphs, in built-in functions only.

Every paragraph (a non-empty line) is hashed to a vector of ``LANES`` small signed numbers, and a
fingerprint is the sum of these vectors modulo 2^32 (after Bellare and Micciancio, 1997). So:

* the order of paragraphs doesn't matter, but how often each occurs does;
* paragraphs are inserted or deleted by adding or subtracting, without the rest of the text;
* the sums are random projections, so the cosine of two fingerprints estimates that of the two
  multisets, with a standard error of ``LANES ** -0.5`` at most.

Fingerprints guard against accidents, not against someone who searches for collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

NUM_LANES = 128
# Sums of such entries wrap only once a paragraph occurs 65,536 times. That blurs likeness, but
# equality and updates still hold.
_ENTRY_BITS = 16


def _add_paragraphs(sums: Column, text: Column, sign: int) -> Column:
    lines = split(coalesce(text.cast("string"), lit("")), "\n")
    digests = transform(array_remove(lines, ""), lambda line: unhex(sha2(line, 256)))

    def add(totals: Column, digest: Column) -> Column:
        def lane_sum(total: Column, lane: Column) -> Column:
            entry = shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS)
            return total + entry if sign > 0 else total - entry

        return transform(totals, lane_sum)

    return aggregate(digests, sums.cast("array<long>"), add)


def _wrap_to_int32(sums: Column) -> Column:
    return transform(
        sums, lambda total: shiftright(shiftleft(total, 32), 32).cast("int")
    )


def compute_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, as ``LANES`` integers. Without paragraphs all are zero."""
    return _wrap_to_int32(_add_paragraphs(array_repeat(lit(0), NUM_LANES), text, 1))


def update_fingerprint(known: Column, inserted: Column, deleted: Column) -> Column:
    """A fingerprint after inserting the paragraphs of one text and deleting those of another."""
    return _wrap_to_int32(
        _add_paragraphs(_add_paragraphs(known, inserted, 1), deleted, -1)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The cosine of two fingerprints, held between 0 and 1. It is 1 for equal ones, zero or not."""

    def dot(first: Column, second: Column) -> Column:
        products = zip_with(first, second, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def fingerprint_to_hex(known: Column) -> Column:
    """A fingerprint as text: eight lower-case hexadecimal digits per lane."""
    digits = transform(known, lambda lane: substring(F.hex(lane + lit(2**33)), 2, 8))
    return lower(array_join(digits, ""))


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add, or replace, the column ``fingerprint``. Nothing is shuffled.

    Equal texts get equal fingerprints. Null, empty and all-newline texts share the zero one.
    """
    return docs.withColumn("fingerprint", compute_fingerprint(col("text")))
