"""Score documents by the cross-entropy difference of two bigram models (Moore and Lewis, 2010).

The target model is trained on the target documents and the background model on all documents. They
share a vocabulary, and both use interpolated absolute discounting::

    P(w | v) = discounted(v, w) / count(v) + backoff(v) * P(w)

``discounted`` is a bigram's count minus ``DISCOUNT``, or 0 if it was seen only once. ``backoff`` is
the fraction of the context's count removed by discounting, and P(w) is the unigram probability with
add-one smoothing.

A token's loss is therefore the cost in bits of ``backoff(v) * P(w)``, which needs only two numbers
per word, minus the bits saved by a retained bigram (its *savings*). The vocabulary and savings grow
with the corpus, so they are stored in tables. The most frequent entries of each are also broadcast,
which keeps hot keys out of the joins for the rest.

A token pair is keyed by three columns: ``bigram``, which encodes every non-broadcast word as the
unknown token, and ``first`` and ``second``, each the hash of such a *rare* word or 0. Tasks treat a
rare word as in-vocabulary if it passes a Bloom filter, and an anti join finds the false positives.

For a large corpus, pairs are counted and looked up one key partition (``part``) at a time. Each
partition's shuffle is freed before the next starts, so only that fraction is ever on disk.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from clickloom.llm.frames import (
    partial_counts,
    broadcast_model,
    iter_batch_slices,
    utf8_bytes,
)
from clickloom.llm.kernels.runs import offsets_to_segment_ids, pad_segments
from clickloom.llm.kernels.words import ALPHANUMERIC_TABLE, split_words
from clickloom.operators.joins import fits_broadcast
from clickloom.runtime.frames import union_all
from clickloom.runtime.session import session_setting, get_shuffle_partitions
from clickloom.runtime.storage import stage_as_parquet

DISCOUNT = 0.75
# Token 0 marks the start and end of every text, and token 1 is the out-of-vocabulary token.
_EDGE, _UNKNOWN, _FIRST_WORD = range(3)
_MODELS = ("target", "background")
_SIDES = ("first", "second")
_PAIR = ("bigram", *_SIDES)
_HAS_RARE_WORD = "first <> 0 OR second <> 0"
# Sentinel ``bigram`` value for rows that represent only their ``first`` word.
_WORD_ALONE = -1
# Each key partition rescans the texts, so their number is capped and a small corpus uses only one.
_MAX_PARTS, _TOKENS_PER_PART = 3, 2**23
_PAIRS_PER_FLUSH = 2**21
# Bloom filter layout: a hash's upper bits select a 64-bit slot, its lower bits three bits in it.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18


def _padded_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with a 0 before and after each text, and the text offsets."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    return pad_segments(words.hashes.view(np.int64), words.offsets, 1)


class BigramBatch(NamedTuple):
    """The adjacent token pairs in a batch of texts, with each text's offsets.

    ``bigram`` is encoded as ``previous_token * size + token``.
    """

    bigram: np.ndarray
    first: np.ndarray
    second: np.ndarray
    offsets: np.ndarray

    @property
    def has_rare_word(self) -> np.ndarray:
        """Mask of the pairs with a rare word, which ``bigram`` alone doesn't identify."""
        return (self.first | self.second) != 0


@dataclass(frozen=True)
class FrequentWords:
    """The broadcast word hashes and their token ids. The last token applies to all other words.

    ``bloom`` is a Bloom filter of the rare in-vocabulary words. It only prunes words that wouldn't
    match in the joins, so a saturated filter costs time but doesn't change the result.
    """

    words: pd.Index
    tokens: np.ndarray
    size: int
    bloom: np.ndarray

    def _may_be_known(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.bloom.take((hashes >> _SLOT_SHIFT) % len(self.bloom))
        return np.all(
            [(slots >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], axis=0
        )

    def pairs(self, texts: list[bytes]) -> BigramBatch:
        """Extract token pairs, treating rare words that pass the Bloom filter as in-vocabulary."""
        hashes, offsets = _padded_word_hashes(texts)
        indices = self.words.get_indexer(hashes)
        is_rare = indices < 0
        is_rare[is_rare] = self._may_be_known(hashes[is_rare])
        tokens = self.tokens.take(indices)
        rare = np.where(is_rare, hashes, 0)
        return BigramBatch(
            tokens[:-1] * self.size + tokens[1:], rare[:-1], rare[1:], offsets
        )


@dataclass(frozen=True)
class Backoff:
    """Context backoff costs and unigram costs in bits, indexed by token and model."""

    context_bits: np.ndarray
    unigram_bits: np.ndarray

    def bits(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the loss per bigram and model, assuming the model hasn't retained the bigram."""
        context, token = np.divmod(bigrams, len(self.unigram_bits))
        return self.context_bits.take(context, axis=0) + self.unigram_bits.take(
            token, axis=0
        )


@dataclass(frozen=True)
class MatchedModels:
    """The target and background models: broadcasts for frequent words and tables for the rest.

    ``rare_words`` has one row per rare in-vocabulary word, from ``_with_rare_word_costs``.
    ``savings`` has rows (bigram, first, second, n, target, background), the last two in bits.
    Lookups in both are split into ``n_parts`` key partitions.
    """

    frequent: Broadcast
    backoff: Broadcast
    rare_words: DataFrame
    savings: DataFrame
    n_parts: int


def _bigram_partition[T: (int, np.ndarray, Column)](bigram: T, n_parts: int) -> T:
    """Return a pair's key partition. Spark and NumPy agree on modulo only for non-negatives."""
    return (bigram - _WORD_ALONE) % n_parts


def _find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the lowest threshold on ``n`` that at most ``max_rows`` rows meet."""
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(max_rows + 1).toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_rows
    return int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0)) + 1


def _sum_model_columns(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(model).alias(model) for model in _MODELS])


def _stage_sorted(pairs: DataFrame, purpose: str) -> DataFrame:
    """Stage a large pair table as Parquet, sorted within partitions for much better compression."""
    with session_setting(
        pairs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        return stage_as_parquet(pairs.sortWithinPartitions("bigram"), purpose)


def _count_words(marked: DataFrame) -> DataFrame:
    """Return counts (word, target, background) by word hash, with end-of-text as word 0."""

    def hash_words(texts: list[bytes]) -> np.ndarray:
        return _padded_word_hashes(texts)[0][1:]

    target = partial_counts(marked.where("is_target"), hash_words).select(
        "key", "n", lit(0)
    )
    background = partial_counts(marked, hash_words).select("key", lit(0), "n")
    return stage_as_parquet(
        _sum_model_columns(target.union(background).toDF("word", *_MODELS), "word"),
        "words",
    )


def _bloom_filter(words: DataFrame, max_slots: int) -> np.ndarray:
    """Build a Bloom filter of ``words`` with one slot per four words, up to ``max_slots``."""
    bloom = np.zeros(max(1, min(words.count() // 4, max_slots)), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(word, {n}) & 63))" for n in _BIT_SHIFTS
    )
    slot = pmod(shiftright("word", _SLOT_SHIFT), lit(len(bloom))).alias("slot")
    slot_masks = words.groupBy(slot).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom


def _split_vocabulary(
    words: DataFrame, min_count: int, max_shipped: int
) -> tuple[FrequentWords, np.ndarray, DataFrame]:
    """Return the frequent words, their counts by token and model, and the remaining vocabulary.

    Frequent out-of-vocabulary words are broadcast too, since they would be hot keys in a join.
    """
    threshold = _find_count_threshold(
        words.select(col("background").alias("n")), max_shipped
    )
    is_boundary = col("word") == 0
    is_frequent = is_boundary | (col("background") >= threshold)
    is_known = is_boundary | (col("target") >= min_count)
    top_words = words.where(is_frequent).toArrow()
    hashes, *model_counts = (
        column.to_numpy() for column in top_words.filter(pc.field("word") != 0).columns
    )
    in_vocab = model_counts[0] >= min_count
    tokens = np.where(in_vocab, np.cumsum(in_vocab) - 1 + _FIRST_WORD, _UNKNOWN)
    sums = [
        F.sum(when(cond, col(m))) for cond in (is_boundary, ~is_known) for m in _MODELS
    ]
    special_counts = np.reshape(
        [total or 0 for total in words.agg(*sums).first()], (_FIRST_WORD, -1)
    )
    counts = np.vstack([special_counts, np.column_stack(model_counts)[in_vocab]])
    rare_words = stage_as_parquet(words.where(is_known & ~is_frequent), "rare-words")
    frequent = FrequentWords(
        words=pd.Index(np.r_[0, hashes]),
        tokens=np.r_[_EDGE, tokens, _UNKNOWN],
        size=len(counts),
        bloom=_bloom_filter(rare_words, 4 * max_shipped),
    )
    return frequent, counts, rare_words


def _join_word_stats(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Left join ``words`` as the structs ``first_word`` and ``second_word``, null if unmatched."""
    for side, other_side in (_SIDES, _SIDES[::-1]):
        is_rare = col(side) != 0
        # 0 would be a hot key, so partition those pairs by their other word.
        join_key = when(is_rare, col(side)).otherwise(col(other_side))
        word_stats = words.select("word", struct("*").alias(f"{side}_word"))
        pairs = pairs.join(
            word_stats, (join_key == col("word")) & is_rare, "left"
        ).drop("word")
    return pairs


def _find_bloom_false_positives(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Return pairs with a rare word not in ``words``, adding ``true_first`` and ``true_second``."""
    words = words.select("word")
    # One join resolves pairs with a single rare word. The few with two need a lookup per word.
    has_one_rare = expr("first = 0 OR second = 0")
    join_key = when(has_one_rare, expr("first | second")).otherwise(col("first"))
    candidates = pairs.join(
        words, (join_key == col("word")) & has_one_rare, "left_anti"
    )
    true_hashes = [
        zeroifnull(f"{side}_word.word").alias(f"true_{side}") for side in _SIDES
    ]
    resolved = _join_word_stats(candidates, words).select(*pairs.columns, *true_hashes)
    return resolved.where("first <> true_first OR second <> true_second")


def _partial_pair_counts(
    marked: DataFrame, frequent: Broadcast, part: int, n_parts: int
) -> DataFrame:
    """Return partial counts (bigram, first, second, target, background) for one key partition."""

    def to_batches(
        packed: np.ndarray, n: np.ndarray, *sides: np.ndarray
    ) -> list[pa.RecordBatch]:
        columns = [packed >> 1, *sides, n * (packed & 1), n]
        return pa.table(columns, [*_PAIR, *_MODELS]).to_batches(2**16)

    def aggregate_buffer(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        packed, n = np.unique(np.concatenate(buffer), return_counts=True)
        return to_batches(packed, n, *[np.zeros_like(n)] * len(_SIDES))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for texts, is_target in iter_batch_slices(*batch.columns):
                pairs = frequent.value.pairs(texts)
                packed = pairs.bigram * 2 + np.repeat(is_target, np.diff(pairs.offsets))
                in_part = _bigram_partition(pairs.bigram, n_parts) == part
                is_rare = pairs.has_rare_word
                idx = np.flatnonzero(in_part & is_rare)
                yield from to_batches(
                    packed[idx], np.ones_like(idx), pairs.first[idx], pairs.second[idx]
                )
                buffer.append(packed[in_part & ~is_rare])
                if sum(map(len, buffer)) >= _PAIRS_PER_FLUSH:
                    yield from aggregate_buffer(buffer)
                    buffer = []
        if buffer:
            yield from aggregate_buffer(buffer)

    schema = "bigram long, first long, second long, target long, background long"
    return marked.select(utf8_bytes().alias("text"), "is_target").mapInArrow(
        count_pairs, schema
    )


def _count_discounted_bigrams(
    marked: DataFrame, frequent: Broadcast, rare_words: DataFrame, n_parts: int
) -> DataFrame:
    """Return discounted counts (bigram, first, second, n, target, background) of repeated pairs."""
    size = frequent.value.size
    # Only pairs with the unknown token are affected by Bloom filter false positives.
    has_unknown = expr(f"{_UNKNOWN} IN (bigram DIV {size}, bigram % {size})")
    is_repeated = col("background") > 1
    partials = [
        _partial_pair_counts(marked, frequent, part, n_parts) for part in range(n_parts)
    ]
    counts = [
        _sum_model_columns(df, *_PAIR).where(is_repeated | has_unknown)
        for df in partials
    ]
    pair_counts = union_all(_stage_sorted(df, "pairs") for df in counts)
    stack_args = "first, second, -target, -background, true_first, true_second, target, background"
    false_positives = _find_bloom_false_positives(
        pair_counts.where(_HAS_RARE_WORD), rare_words
    )
    with_deltas = pair_counts.where(has_unknown).union(
        false_positives.selectExpr("bigram", f"stack(2, {stack_args})")
    )
    corrected = stage_as_parquet(
        _sum_model_columns(with_deltas, *_PAIR).where(is_repeated), "rare-pairs"
    )
    repeated = pair_counts.where(~has_unknown).union(corrected)
    discounted = [
        when(col(m) > 1, col(m) - DISCOUNT).otherwise(0).alias(m) for m in _MODELS
    ]
    return repeated.select(*_PAIR, col("background").alias("n"), *discounted)


def _collect_token_array(rows: DataFrame, size: int) -> np.ndarray:
    """Collect rows (token, target, background), unique by token, into a token-by-model array."""
    token, *values = (column.to_numpy() for column in rows.toArrow().columns)
    dense = np.zeros((size, len(values)))
    dense[token] = np.column_stack(values)
    return dense


def _with_rare_word_costs(
    words: DataFrame,
    discounted: DataFrame,
    unknown_counts: np.ndarray,
    unknown_backoffs: np.ndarray,
) -> DataFrame:
    """Add ``<model>_context`` and ``<model>_unigram``: bit costs relative to the unknown token."""
    context_totals = (
        discounted.where("first <> 0")
        .groupBy(col("first").alias("word"))
        .agg(*[F.sum(model).alias(f"{model}_kept") for model in _MODELS])
    )
    cost_cols = []
    for model, count, backoff in zip(
        _MODELS, unknown_counts.tolist(), unknown_backoffs.tolist()
    ):
        word_backoff = 1 - zeroifnull(f"{model}_kept") / greatest(model, lit(1))
        cost_cols.append(log2(backoff / word_backoff).alias(f"{model}_context"))
        cost_cols.append(log2((count + 1) / (col(model) + 1)).alias(f"{model}_unigram"))
    return stage_as_parquet(
        words.join(context_totals, "word", "left").select(*words.columns, *cost_cols),
        "word-bits",
    )


def _rare_word_bits(model: str) -> Column:
    """Return the bits a pair's rare words add to ``Backoff.bits``, given joined word stats."""
    context = f"first_word.{model}_context"
    unigram = f"second_word.{model}_unigram"
    return zeroifnull(context) + zeroifnull(unigram)


def _compute_bigram_savings(
    discounted: DataFrame, rare_words: DataFrame, backoff: Broadcast, counts: np.ndarray
) -> DataFrame:
    """Replace each model's count in ``discounted`` with the bits saved over backoff alone."""
    totals = broadcast_model(discounted.sparkSession, np.maximum(counts, 1))
    size = len(counts)

    def to_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams, first, second, n, *model_counts = (
                column.to_numpy() for column in batch.columns
            )
            context_counts = np.where(
                first[:, None] == 0, totals.value[bigrams // size], 1
            )
            probs = np.column_stack(model_counts) / context_counts
            savings = np.log2(1 + probs * np.exp2(backoff.value.bits(bigrams))).astype(
                np.float32
            )
            yield pa.record_batch(
                [bigrams, first, second, n, *savings.T], batch.schema.names
            )

    # Counts and costs of rare words aren't broadcast, so those factors are applied here.
    scaled_cols = {
        m: col(m) / greatest(f"first_word.{m}", lit(1)) * F.pow(2.0, _rare_word_bits(m))
        for m in _MODELS
    }
    rare_pairs = _join_word_stats(
        discounted.where(_HAS_RARE_WORD), rare_words
    ).withColumns(scaled_cols)
    all_pairs = discounted.where(~expr(_HAS_RARE_WORD)).union(
        rare_pairs.select(discounted.columns)
    )
    schema = (
        "bigram long, first long, second long, n long, target float, background float"
    )
    return _stage_sorted(all_pairs.mapInArrow(to_savings, schema), "savings")


def fit_matched_models(
    docs: DataFrame, is_target: Column, min_count: int = 2, max_shipped: int = 2**18
) -> MatchedModels:
    """Fit the target model on rows where ``is_target`` is true, and the background model on all.

    The vocabulary is every word that occurs at least ``min_count`` times in the target, with no
    size limit. All other words are counted as the unknown token. A null ``is_target`` is treated as
    false, and duplicate rows count each time. Without target rows, all words are unknown and the
    target model is uniform. ``max_shipped`` limits the number of broadcast words; it doesn't affect
    the scores.
    """
    spark = docs.sparkSession
    marked = docs.select("text", coalesce(is_target, lit(False)).alias("is_target"))
    frequent_words, counts, rare_words = _split_vocabulary(
        _count_words(marked), min_count, max_shipped
    )
    frequent = broadcast_model(spark, frequent_words)
    size = frequent_words.size
    rare_total = rare_words.agg(
        *[zeroifnull(F.sum(col(m) + 1)) for m in _MODELS]
    ).first()
    totals = counts.sum(axis=0) + size + list(rare_total)
    n_parts = min(math.ceil(totals.max() / _TOKENS_PER_PART), _MAX_PARTS)
    discounted = _count_discounted_bigrams(marked, frequent, rare_words, n_parts)

    context_totals = _sum_model_columns(
        discounted.where("first = 0"), expr(f"bigram DIV {size}").alias("token")
    )
    backoff_weights = 1 - _collect_token_array(context_totals, size) / np.maximum(
        counts, 1
    )
    backoff = broadcast_model(
        spark, Backoff(-np.log2(backoff_weights), -np.log2((counts + 1) / totals))
    )
    rare_word_costs = _with_rare_word_costs(
        rare_words, discounted, counts[_UNKNOWN], backoff_weights[_UNKNOWN]
    )
    savings = _compute_bigram_savings(discounted, rare_word_costs, backoff, counts)
    return MatchedModels(frequent, backoff, rare_word_costs, savings, n_parts)


def _broadcast_savings(savings: DataFrame) -> Broadcast:
    """Broadcast a bigram index and the savings per model. The caller must limit the row count."""
    table = savings.select("bigram", *_MODELS).toArrow()
    # Append a row of zeros so that a missing bigram (index -1) saves nothing.
    saved_bits = np.column_stack(
        [np.pad(table[model].to_numpy(), (0, 1)) for model in _MODELS]
    )
    return broadcast_model(
        savings.sparkSession, (pd.Index(table["bigram"].to_numpy()), saved_bits)
    )


def _compute_base_losses(
    docs: DataFrame, models: MatchedModels, top_savings: Broadcast
) -> DataFrame:
    """Compute losses (doc_id, n_tokens, target, background) from the broadcast data alone."""
    frequent = models.frequent
    backoff = models.backoff

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_index, savings = top_savings.value
        for batch in batches:
            for texts, doc_ids in iter_batch_slices(*batch.columns):
                ids = pa.array(doc_ids, batch["doc_id"].type)
                pairs = frequent.value.pairs(texts)
                indices = np.where(
                    pairs.has_rare_word, -1, bigram_index.get_indexer(pairs.bigram)
                )
                bits = backoff.value.bits(pairs.bigram) - savings.take(indices, axis=0)
                losses = np.add.reduceat(bits.T, pairs.offsets[:-1], axis=1)
                columns = [ids, np.diff(pairs.offsets), *losses]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", *_MODELS])

    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, n_tokens long, target double, background double"
    return docs.select(utf8_bytes().alias("text"), "doc_id").mapInArrow(
        compute_losses, schema
    )


def _map_bigrams(
    docs: DataFrame, frequent: Broadcast, select_pairs: Callable
) -> DataFrame:
    """Return rows (doc_id, bigram, first, second), mapping ``select_pairs`` over each batch.

    It turns a ``BigramBatch`` into those arrays, with each text's index in place of its id.
    """

    def extract_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids in iter_batch_slices(*batch.columns):
                text_idx, *pair_cols = select_pairs(frequent.value.pairs(texts))
                ids = pa.array(doc_ids, batch["doc_id"].type).take(text_idx)
                yield pa.record_batch([ids, *pair_cols], ["doc_id", *_PAIR])

    texts = docs.select(utf8_bytes().alias("text"), "doc_id")
    schema = f"doc_id {texts.dtypes[1][1]}, bigram long, first long, second long"
    return texts.mapInArrow(extract_pairs, schema)


def _saved_by_document(savings: DataFrame) -> DataFrame:
    """Stage rows (doc_id, n_tokens, target, background) that subtract ``savings`` from losses."""
    bits = [(-F.sum(model)).alias(model) for model in _MODELS]
    return stage_as_parquet(
        savings.groupBy("doc_id").agg(lit(0).alias("n_tokens"), *bits), "saved-bits"
    )


def _compute_tail_savings(
    docs: DataFrame, models: MatchedModels, top_savings: Broadcast, part: int
) -> DataFrame:
    """Compute per-document savings from the non-broadcast pairs and words in one key partition."""
    n_parts = models.n_parts

    def select_tail_pairs(pairs: BigramBatch) -> list[np.ndarray]:
        text_idx = offsets_to_segment_ids(pairs.offsets)
        idx = np.flatnonzero(_bigram_partition(pairs.bigram, n_parts) == part)
        idx = idx[
            pairs.has_rare_word[idx]
            | (top_savings.value[0].get_indexer(pairs.bigram[idx]) < 0)
        ]
        pair_cols = [column[idx] for column in (text_idx, *pairs[:-1])]
        if _bigram_partition(_WORD_ALONE, n_parts) != part:
            return pair_cols
        idx = np.flatnonzero(pairs.first)
        word_cols = (
            text_idx[idx],
            np.full_like(idx, _WORD_ALONE),
            pairs.first[idx],
            np.zeros_like(idx),
        )
        return list(map(np.concatenate, zip(pair_cols, word_cols)))

    bits = [-(col(f"{model}_context") + col(f"{model}_unigram")) for model in _MODELS]
    word_savings = models.rare_words.select(lit(_WORD_ALONE), "word", lit(0), *bits)
    lookup = (
        models.savings.drop("n")
        .union(word_savings)
        .where(_bigram_partition(col("bigram"), n_parts) == part)
    )
    if fits_broadcast(lookup.count() // get_shuffle_partitions(docs.sparkSession)):
        # Each partition of the lookup fits in memory, so a hash join avoids sorting the pairs.
        lookup = lookup.hint("shuffle_hash")
    tail_pairs = _map_bigrams(docs, models.frequent, select_tail_pairs)
    return _saved_by_document(tail_pairs.join(lookup, list(_PAIR), "left"))


def _compute_bloom_corrections(docs: DataFrame, models: MatchedModels) -> DataFrame:
    """Compute per-document savings from pairs that contain a Bloom filter false positive."""

    def select_rare_pairs(pairs: BigramBatch) -> list[np.ndarray]:
        idx = np.flatnonzero(pairs.has_rare_word)
        return [
            column[idx]
            for column in (offsets_to_segment_ids(pairs.offsets), *pairs[:-1])
        ]

    size = models.frequent.value.size
    first_unknown = expr(f"first = 0 AND bigram DIV {size} = {_UNKNOWN}")
    second_unknown = expr(f"second = 0 AND bigram % {size} = {_UNKNOWN}")
    savings = models.savings.where(first_unknown | second_unknown)
    # Small enough to broadcast: at most two rows per frequent word.
    hot_savings = savings.where(~expr(_HAS_RARE_WORD)).select(
        *_PAIR, struct(*_MODELS).alias("hot")
    )
    rare_savings = savings.where(_HAS_RARE_WORD).select(
        *_PAIR, struct(*_MODELS).alias("rare")
    )
    has_rare_words = lit(not models.rare_words.isEmpty())
    rare_pairs = _map_bigrams(docs, models.frequent, select_rare_pairs).where(
        has_rare_words
    )
    # Salt the pairs left without a rare word, which would be hot keys in the first join.
    salt = when(expr(_HAS_RARE_WORD), F.hash(*_SIDES)).otherwise(F.hash("doc_id"))
    return _saved_by_document(
        _find_bloom_false_positives(rare_pairs, models.rare_words)
        .withColumns({side: col(f"true_{side}") for side in _SIDES})
        .withColumn("salt", salt)
        .join(
            rare_savings.withColumn("salt", F.hash(*_SIDES)), [*_PAIR, "salt"], "left"
        )
        .join(broadcast(hot_savings), list(_PAIR), "left")
        .select(
            "doc_id", *[coalesce(f"rare.{m}", f"hot.{m}").alias(m) for m in _MODELS]
        )
    )


def score_cross_entropy(
    docs: DataFrame, models: MatchedModels, max_shipped: int = 2**20
) -> DataFrame:
    """Return one row (doc_id, n_tokens, target_bits, background_bits, score) per id.

    The bits are mean losses per token, and ``score`` is ``target_bits - background_bits``: lower
    means more similar to the target. Tokens are a text's words plus an end token, so a null or
    empty text has one. Rows with the same id, including null, are scored together, and other
    columns are ignored. ``max_shipped`` limits the number of broadcast bigrams; it doesn't affect
    the result.
    """
    savings = models.savings.where(~expr(_HAS_RARE_WORD))
    top_savings = _broadcast_savings(
        savings.where(col("n") >= _find_count_threshold(savings, max_shipped))
    )
    tail_savings = [
        _compute_tail_savings(docs, models, top_savings, part)
        for part in range(models.n_parts)
    ]
    n_tokens = F.sum("n_tokens")
    target, background = (F.sum(model) / n_tokens for model in _MODELS)
    return (
        union_all(
            [
                _compute_base_losses(docs, models, top_savings),
                *tail_savings,
                _compute_bloom_corrections(docs, models),
            ]
        )
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            target.alias("target_bits"),
            background.alias("background_bits"),
            (target - background).alias("score"),
        )
    )
