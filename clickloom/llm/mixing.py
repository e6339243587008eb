"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.hashing import uniform_hash
from clickloom.llm.frames import skew_join, pack_row, text_or_empty, unpack_row
from clickloom.runtime.frames import create_local_df
from clickloom.runtime.session import get_shuffle_partitions
from clickloom.runtime.storage import checkpoint_df

# Higher rates are drawn in parts, whose counts add up to a Poisson count again. That keeps
# exp(-rate) from vanishing, and the copies of one document from falling to one task.
_MAX_PART_RATE = 64


def poisson_quantile(share: Column, rate: Column) -> Column:
    """The least count whose Poisson distribution function exceeds ``share``; rates up to 700."""

    def state(count: Column, mass: Column, reached: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), reached.alias("reached")
        )

    def advance(last: Column, count: Column) -> Column:
        mass = last["mass"] * rate / count
        further = state(count, mass, last["reached"] + mass)
        return when(last["reached"] > share, last).otherwise(further)

    # Less than 2^-53 of the distribution lies beyond these counts.
    counts = sequence(lit(1), ceil(rate + 9 * sqrt(rate) + 12).cast("int"))
    return aggregate(counts, state(lit(0), exp(-rate), exp(-rate)), advance)["count"]


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Rows (source, n_docs, n_chars, share, rate): how often to repeat each source's documents.

    The mix is to hold ``epochs`` times the corpus's characters, and each source its ``share`` of
    them. Shares follow ``weights``, where a source that isn't named weighs 0 and a name without
    text is ignored. Without weights they follow size to the power ``1 / temperature``, which lifts
    small sources. A null source counts as the source ''. A source without text has the rate 0.
    """
    numbers = [epochs, temperature, *(weights or {}).values()]
    if not temperature or not all(0 <= number < math.inf for number in numbers):
        raise ValueError(
            "Weights and epochs must be finite and not negative, temperature positive."
        )
    sizes = docs.groupBy(text_or_empty("source").alias("source")).agg(
        F.count("*").alias("n_docs"), F.sum(length(text_or_empty())).alias("n_chars")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_chars", 1 / temperature))
    else:
        named = [(source, float(weight)) for source, weight in weights.items()]
        wanted = create_local_df(
            docs.sparkSession, named, "source string, weight double"
        )
        weighted = sizes.join(wanted, "source", "left")
    weight = when(col("n_chars") > 0, col("weight"))
    weighted = checkpoint_df(weighted)
    all_weight, all_chars = (
        weighted.agg(F.sum(weight), F.sum("n_chars")).fillna(0).first()
    )
    share = zeroifnull(try_divide(weight, lit(all_weight)))
    rate = zeroifnull(try_divide(share * (epochs * all_chars), "n_chars"))
    return weighted.select(
        "source", "n_docs", "n_chars", share.alias("share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times at its source's rate, in random order.

    Adds ``rate``, ``copy_no`` (which tells a document's copies apart) and ``shuffle_key``; they
    replace input columns of those names. The result is sorted by that key across all partitions.
    Counts and keys are hashes of seed, id and text, so every run and every retried task gives the
    same mix. A row that occurs n times is drawn once at n times the rate, which equals n separate
    draws. Null ids and null or empty texts are drawn like any other. A source without a rate gives
    no rows. Texts are shuffled once, and once more to count equal rows if any id repeats.
    """
    width = get_shuffle_partitions(docs.sparkSession)
    identity = xxhash64(lit(seed), "doc_id", text_or_empty()).alias("identity")
    rows = pack_row(
        docs, text_or_empty("source").alias("source"), identity, lit(1).alias("n_rows")
    )
    ids_repeat = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    if ids_repeat:
        rows = rows.groupBy("identity", "source", "row").agg(
            F.sum("n_rows").alias("n_rows")
        )
    lookup = rates.select("source", "n_docs", "rate")
    rated = skew_join(rows, lookup, "source", "inner", "n_docs", "identity")

    mean = col("rate") * col("n_rows")
    n_parts = greatest(ceil(mean / _MAX_PART_RATE), lit(1))
    # A document's parts are dealt to the tasks in lanes, and only there become a row each.
    lanes = sequence(lit(0), least(n_parts, lit(width)) - 1)
    dealt = rated.withColumn("lane", explode(lanes))
    if ids_repeat or not lookup.filter(col("rate") > _MAX_PART_RATE).isEmpty():
        spread = dealt.filter(n_parts > 1).repartition(width, "identity", "lane")
        dealt = dealt.filter(n_parts == 1).unionByName(spread)
    parts = dealt.withColumn("part", explode(sequence("lane", n_parts - 1, lit(width))))
    count = poisson_quantile(uniform_hash("identity", "part"), mean / n_parts)
    copies = (
        parts.select(
            "*", posexplode(array_repeat(n_parts, count)).alias("turn", "n_parts")
        )
        .withColumn("copy_no", col("turn") * col("n_parts") + col("part"))
        .withColumn("shuffle_key", uniform_hash(lit("order"), "identity", "copy_no"))
    )
    # The keys are uniform, so equal ranges of them need no sampling pass.
    ranged = copies.repartitionById(width, (col("shuffle_key") * width).cast("int"))
    return unpack_row(
        ranged.sortWithinPartitions("shuffle_key"), "rate", "copy_no", "shuffle_key"
    )
