"""Find and remove benchmark passages, using an FM-index for each shard of the corpus.

A shard is the batch of documents that a task holds in memory at one time. The corpus is never
shuffled, so passages shared by many documents don't cause skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from clickloom.llm.frames import annotate, broadcast_model, text_or_empty, utf8_bytes
from clickloom.llm.kernels.fm_index import FmIndex
from clickloom.llm.kernels.runs import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from clickloom.llm.kernels.spans import decode_utf8, replace_spans
from clickloom.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    hash_shingles,
    split_words,
)
from clickloom.runtime.storage import checkpoint_df

_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, n_hit long, items array<string>, spans {_SPANS_TYPE}, cleaned string"


class _NgramIndex(NamedTuple):
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    item_offsets: np.ndarray
    item_numbers: np.ndarray
    item_ids: list[str]


def _build_ngram_index(items: list[tuple[str, bytes]], ngram_size: int) -> _NgramIndex:
    words = split_words([text for _, text in items], ALPHANUMERIC_TABLE)
    keys, offsets = hash_shingles(words, ngram_size)
    item_idx = offsets_to_segment_ids(offsets)
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))
    sizes = np.minimum(np.diff(words.offsets), ngram_size)[item_idx]
    order = np.argsort(keys, kind="stable")
    order = order[sizes[order] > 0]
    _, first_idx, counts = np.unique(keys[order], return_index=True, return_counts=True)
    return _NgramIndex(
        hashes=words.hashes,
        starts=starts[order[first_idx]],
        sizes=sizes[order[first_idx]],
        item_offsets=sizes_to_offsets(counts),
        item_numbers=item_idx[order],
        item_ids=[item_id for item_id, _ in items],
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield the benchmark items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. An empty benchmark yields one empty block.
    """
    block, size = [], 0
    for item_id, text in benchmark_df.select(
        text_or_empty("item_id"), utf8_bytes()
    ).toLocalIterator():
        item_size = len(item_id) + len(text) + 1
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_size
    yield block


def _iter_matched_items(
    ngrams: _NgramIndex, ngram_idx: np.ndarray, text_idx: np.ndarray
) -> Iterator[tuple]:
    """Yield the distinct (text index, item id) pairs for the given n-gram matches."""
    n_ngrams = len(ngrams.starts) + 1
    n_items = len(ngrams.item_ids) + 1
    text_idx, ngram_idx = np.divmod(
        np.unique(text_idx * n_ngrams + ngram_idx), n_ngrams
    )
    starts = ngrams.item_offsets[ngram_idx]
    sizes = ngrams.item_offsets[ngram_idx + 1] - starts
    pairs = (
        np.repeat(text_idx, sizes) * n_items
        + ngrams.item_numbers[concat_ranges(starts, sizes)]
    )
    for pair in np.unique(pairs).tolist():
        yield pair // n_items, ngrams.item_ids[pair % n_items]


def _merge_spans(
    text: bytes, text_idx: int, words: TokenizedTexts, is_hit: np.ndarray
) -> list[tuple]:
    """Merge consecutive matched words in one text into spans with word and code point offsets."""
    word_start, word_end = words.offsets[text_idx : text_idx + 2]
    runs = np.flatnonzero(
        np.diff(is_hit[word_start:word_end], prepend=False, append=False)
    ).reshape(-1, 2)
    spans, byte_offset, char_offset = [], 0, 0
    for run_start, run_end in runs.tolist():
        start_byte = words.starts[word_start + run_start] - words.text_starts[text_idx]
        end_byte = words.ends[word_start + run_end - 1] - words.text_starts[text_idx]
        start_char = char_offset + len(decode_utf8(text[byte_offset:start_byte]))
        byte_offset = end_byte
        char_offset = start_char + len(decode_utf8(text[start_byte:end_byte]))
        spans.append((run_start, run_end - run_start, start_char, char_offset))
    return spans


def _search_shard(
    texts: list[bytes],
    items: list[list],
    spans: list[list],
    ngrams: _NgramIndex,
    marker: str,
) -> tuple:
    """Return the ``_MATCH_SCHEMA`` columns, merging new matches with those from earlier blocks."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    index = FmIndex(words.hashes, words.offsets)
    ngram_idx, first_word = index.find(ngrams.hashes, ngrams.starts, ngrams.sizes)

    is_hit = np.zeros(len(words.hashes), bool)
    is_hit[concat_ranges(first_word, ngrams.sizes[ngram_idx])] = True
    for word_start, previous_spans in zip(words.offsets, spans, strict=False):
        for span in previous_spans:
            is_hit[word_start + span["first_word"] :][: span["n_words"]] = True
    match_text_idx = np.searchsorted(words.offsets, first_word, "right") - 1
    for text_idx, item_id in _iter_matched_items(ngrams, ngram_idx, match_text_idx):
        items[text_idx].append(item_id)

    n_hit = np.diff(np.searchsorted(np.flatnonzero(is_hit), words.offsets))
    cleaned = [None] * len(texts)
    for i in np.flatnonzero(n_hit):
        items[i], spans[i] = sorted(set(items[i])), _merge_spans(
            texts[i], i, words, is_hit
        )
        cleaned[i] = replace_spans(
            decode_utf8(texts[i]), [span[2:] for span in spans[i]], marker
        )
    return np.diff(words.offsets), n_hit, items, spans, cleaned


def _search_documents(
    docs_df: DataFrame, ngrams: _NgramIndex, marker: str, *previous_matches: Column
) -> DataFrame:
    broadcast_ngrams = broadcast_model(docs_df.sparkSession, ngrams)
    return annotate(
        docs_df,
        lambda *shard: _search_shard(*shard, broadcast_ngrams.value, marker),
        _MATCH_SCHEMA,
        *previous_matches,
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    marker: str = "[REMOVED]",
    block_bytes: int = 2**24,
) -> DataFrame:
    """Find and redact every n-gram of ``window`` words from a benchmark item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    with fewer words, but at least one, is a single n-gram. These columns are added or replaced:

    * ``n_words`` and ``n_hit``: the total word count and the number of words inside a match;
    * ``items``: the distinct ids of the matched items, sorted as strings (a null id is '');
    * ``spans``: maximal runs of matched words, as (first_word, n_words, start, end in code points);
    * ``cleaned``: the text with each span replaced by ``marker``. Using a word as the marker
      prevents the text on either side of a removed span from forming a new match.

    Null and empty texts have no words and are left unchanged. Each row is searched independently
    and in full. The benchmark is broadcast in blocks of ``block_bytes``, and each additional block
    costs another pass over the corpus.
    """
    if window < 1:
        raise ValueError("A window has one word at least.")
    ngram_blocks = (
        _build_ngram_index(items, window)
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    empty_matches = array().cast("array<string>"), array().cast(_SPANS_TYPE)
    result_df = _search_documents(docs_df, next(ngram_blocks), marker, *empty_matches)
    for ngrams in ngram_blocks:
        result_df = _search_documents(
            checkpoint_df(result_df), ngrams, marker, col("items"), col("spans")
        )
    return result_df.withColumn("cleaned", coalesce("cleaned", "text"))
