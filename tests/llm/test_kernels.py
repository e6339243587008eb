"""Tests for the executor-side kernels against naive reference implementations."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.kernels import convolution, minhash, ppm, subwords
from clickloom.llm.kernels.fm_index import FmIndex, build_suffix_array
from clickloom.llm.kernels.runs import sizes_to_offsets
from clickloom.llm.kernels.spans import replace_spans
from clickloom.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_LOWER_TABLE,
    hash_shingles,
    split_words,
)
from tests.llm.corpus import junk, prose, rude, mutate_words

no_deadline = settings(deadline=None, database=None)
symbol_sequences = st.lists(
    st.lists(st.integers(1, 3), max_size=70), min_size=1, max_size=5
)


@no_deadline
@given(st.lists(st.text("aAbé9_ -\n\0", max_size=40), max_size=6))
def test_split_words_matches_regex_without_hash_collisions(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    words = split_words([text.encode() for text in texts], ALPHANUMERIC_TABLE)
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    all_tokens = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    word = "abcdefgh" * 5
    variants = {word[:n] + "z" + word[n + 1 :] for n in range(40)} | {
        word[:n] for n in range(1, 41)
    }
    assert (
        len(set(split_words([" ".join(variants).encode()], ALPHANUMERIC_TABLE).hashes))
        == 80
    )


@no_deadline
@given(symbol_sequences)
def test_suffix_array_sorts_suffixes_up_to_their_separator(texts):
    symbols = [symbol for text in texts for symbol in (*text, 0)]
    sort_keys = [(symbol, 0 if symbol else pos) for pos, symbol in enumerate(symbols)]
    expected = sorted(range(len(symbols)), key=lambda pos: sort_keys[pos:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@no_deadline
@given(
    symbol_sequences,
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), max_size=6),
)
def test_fm_index_finds_exactly_the_occurrences_inside_texts(texts, phrases):
    text_offsets = sizes_to_offsets([len(t) for t in texts])
    phrase_offsets = sizes_to_offsets([len(p) for p in phrases])
    index = FmIndex(np.array(sum(texts, []), np.uint64), text_offsets)
    matches = index.find(
        np.array(sum(phrases, []), np.uint64),
        phrase_offsets[:-1],
        np.diff(phrase_offsets),
    )
    assert sorted(zip(*matches)) == [
        (phrase_idx, offset + pos)
        for phrase_idx, phrase in enumerate(phrases)
        for offset, text in zip(text_offsets, texts)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    def iter_contexts(sample: bytes):
        padded = b"\xff" * order + sample
        for pos in range(order, len(padded)):
            yield padded[pos], [padded[pos - n : pos] for n in range(order, -1, -1)]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, suffixes in (
        pair for sample in training_texts for pair in iter_contexts(sample)
    ):
        for context in suffixes:
            context_counts[context][byte] += 1
    for byte, suffixes in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, suffixes)):
            denominator = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / denominator)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@no_deadline
@given(
    st.lists(st.text("abé ", min_size=1, max_size=30), min_size=1, max_size=3),
    st.lists(st.text("abcé ", max_size=30), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_ppm_code_lengths_match_bytewise_reference(training_texts, texts, order):
    training_texts, texts = [t.encode() for t in training_texts], [
        t.encode() for t in texts
    ]
    tree = ppm.ContextTree(
        *np.unique(ppm.extract_ngrams(training_texts, order), return_counts=True), order
    )
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert ppm.compute_code_lengths([tree], texts, order)[0] == pytest.approx(expected)


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        variant
        for n in range(400)
        for variant in (prose(n, 49), mutate_words(prose(n, 49), 20))
    ]
    shingles = hash_shingles(
        split_words([text.encode() for text in texts], WHITESPACE_LOWER_TABLE), 5
    )
    signatures = minhash.compute_signatures(*shingles, 160)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 160), rel=0.15)

    min_matches = minhash.min_matches_by_round(160, 0.8, 1e-6)
    similar_pairs = np.arange(800).reshape(-1, 2)
    assert len(minhash.prune_candidates(signatures, similar_pairs, min_matches)) == 400
    assert (
        len(
            minhash.prune_candidates(
                signatures, similar_pairs[:-1] + 1, {32: min_matches[32]}
            )
        )
        == 0
    )


def test_pruning_bound_is_where_the_integrated_posterior_crosses_the_tolerance():
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_tail_probability(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n_compared, min_matches in minhash.min_matches_by_round(160, 0.8, 1e-4).items():
        assert (
            compute_tail_probability(min_matches - 1, n_compared)
            < 1e-4
            <= compute_tail_probability(min_matches, n_compared)
        )


def test_convolution_gradients_match_finite_differences():
    texts = [make_text(n, 12).encode() for n in range(6) for make_text in (prose, rude)]
    labels = np.array([0, 1] * 6)
    model = convolution.fit_convolution(
        texts, labels, convolution.ConvolutionSettings(min_steps=3)
    )
    model.embeddings, model.filters = model.embeddings.astype(
        float
    ), model.filters.astype(float)
    argmax_windows = np.random.default_rng(0).integers(
        len(model.embeddings), size=(12, 24, 3)
    )

    def compute_loss() -> float:
        pooled = np.einsum(
            "tfwd,fwd->tf", model.embeddings[argmax_windows], model.filters
        )
        return -np.log(np.abs(1 - labels - model.decide(pooled)[1])).mean()

    window_grads, layer_grads = model.gradients(argmax_windows, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, argmax_windows, window_grads)
    for layer, gradient in zip(
        [model.embeddings, *model.layers()], [embedding_grads, *layer_grads]
    ):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, layer.shape)
        base_loss = compute_loss()
        layer += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_subword_scoring_uses_same_features_as_training():
    texts = [make_text(n).encode() for n in range(4) for make_text in (prose, junk)]
    config = subwords.SubwordSettings(min_steps=8, epochs=1)
    model = subwords.fit_subwords(texts, np.array([0, 1] * 4), config)
    texts += [b"", "漢字 é".encode(), prose(9, 30_000).encode()]
    for text, probability in zip(texts, model.probabilities(texts)):
        buckets, counts = subwords.bag_of_features(text, config)
        negative_logit, positive_logit = (
            counts / counts.sum() @ model.logits[buckets] + model.bias
        )
        assert probability == pytest.approx(
            1 / (1 + math.exp(negative_logit - positive_logit)), abs=1e-6
        )


def test_replace_spans_merges_overlapping_and_adjacent_spans():
    assert (
        replace_spans("0123456789", [(8, 10), (0, 2), (1, 3), (3, 4), (5, 6)], "_")
        == "_4_67_"
    )
    assert replace_spans("abc", [], "_") == "abc"


def test_subword_fit_does_not_hold_all_features_in_memory():
    # Synthetic texts of random printable characters, so n-grams rarely repeat.
    texts = [
        row.tobytes()
        for row in np.random.default_rng(0).integers(32, 127, (800, 4000), "u1")
    ]
    config = subwords.SubwordSettings(dimensions=2, epochs=1, min_steps=1)
    total_feature_bytes = sum(
        a.nbytes for text in texts for a in subwords.bag_of_features(text, config)
    )
    tracemalloc.start()
    try:
        subwords.fit_subwords(texts, np.arange(len(texts)) % 2, config)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < total_feature_bytes / 2


def test_subword_model_is_independent_of_feature_cache_size(monkeypatch):
    texts = [prose(n, 10 + n).encode() for n in range(20)]
    labels = np.arange(20) % 2
    config = subwords.SubwordSettings(bucket_bits=10, min_steps=100)
    expected = subwords.fit_subwords(texts, labels, config)
    monkeypatch.setattr(subwords, "_KEPT_BAG_BYTES", 5000)
    model = subwords.fit_subwords(texts, labels, config)
    assert np.array_equal(model.logits, expected.logits)
    assert np.array_equal(model.bias, expected.bias)
