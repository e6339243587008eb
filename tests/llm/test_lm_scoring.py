"""Tests for cross-entropy difference scoring against two dict-based reference bigram models."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from clickloom.llm import lm_scoring
from clickloom.llm.lm_scoring import DISCOUNT, fit_matched_models, score_cross_entropy
from clickloom.runtime.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows_of,
    with_conflicting_columns,
)


def reference_scores(ids, texts, target_mask, min_count: int = 2) -> dict:
    words = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    target_counts = Counter(
        word
        for text, is_target in zip(words, target_mask)
        if is_target
        for word in text
    )
    vocab_size = sum(n >= min_count for n in target_counts.values()) + 2
    tokens = [
        [
            "edge",
            *[w if target_counts[w] >= min_count else "unknown" for w in text],
            "edge",
        ]
        for text in words
    ]

    def fit_bigram_model(sample):
        bigrams = Counter(bigram for text in sample for bigram in pairwise(text))
        unigrams = Counter(token for text in sample for token in text[1:])
        context_mass = Counter()
        bigrams, total = {
            bigram: n - DISCOUNT for bigram, n in bigrams.items() if n > 1
        }, unigrams.total()
        for (context, _), mass in bigrams.items():
            context_mass[context] += mass

        def compute_surprisal(context, token):
            count = max(unigrams[context], 1)
            unigram_prob = (unigrams[token] + 1) / (total + vocab_size)
            return -math.log2(
                (
                    bigrams.get((context, token), 0)
                    + (count - context_mass[context]) * unigram_prob
                )
                / count
            )

        return compute_surprisal

    models = fit_bigram_model(
        [text for text, is_target in zip(tokens, target_mask) if is_target]
    ), fit_bigram_model(tokens)
    bigrams_by_id, scores = defaultdict(list), {}
    for doc_id, text in zip(ids, tokens):
        bigrams_by_id[doc_id] += pairwise(text)
    for doc_id, bigrams in bigrams_by_id.items():
        target, background = (
            sum(model(*bigram) for bigram in bigrams) / len(bigrams) for model in models
        )
        scores[doc_id] = (len(bigrams), target, background, target - background)
    return scores


def assert_scores(result_df, expected: dict) -> None:
    actual = {row["doc_id"]: tuple(row.values())[1:] for row in rows_of(result_df)}
    assert actual.keys() == expected.keys()
    for doc_id, values in expected.items():
        assert actual[doc_id] == pytest.approx(values, abs=1e-5)


@pytest.mark.parametrize("max_shipped", [0, 25, 2**20])
def test_scores_match_reference_for_any_bigram_broadcast_limit(spark, max_shipped):
    texts = [f"{prose(n % 9, 30)} {prose(n, 30)}" for n in range(60)] + [
        *EDGE_CASE_TEXTS,
        prose(1, 320_000),
        "A b",
        "A b",
    ]
    ids = [*range(66), None, None, 70, 71, 71]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "bigram", "is_target", "score"
    )
    result_df = score_cross_entropy(
        docs, fit_matched_models(docs, col("doc_id") % 3 == 0), max_shipped
    )
    assert_scores(
        result_df,
        reference_scores(ids, texts, [i is not None and i % 3 == 0 for i in ids]),
    )


def test_in_domain_texts_score_lowest(spark):
    texts = [f"{prose(n % 2, 40)} {prose(n + 9, 10)}" for n in range(40)]
    docs = make_documents(spark, texts)
    scores = rows_of(
        score_cross_entropy(
            docs, fit_matched_models(docs, expr("doc_id IN (0, 2, 4, 6)"))
        )
    )
    assert max(row["score"] for row in scores[::2]) < min(
        row["score"] for row in scores[1::2]
    )


def test_words_below_min_count_are_out_of_vocabulary(spark):
    texts = ["a a a a b b b c c c d d"]
    docs = make_documents(spark, texts)
    result_df = score_cross_entropy(
        docs, fit_matched_models(docs, lit(True), min_count=4)
    )
    assert_scores(result_df, reference_scores([0], texts, [True], min_count=4))


def test_large_target_vocabulary_includes_words_seen_twice(spark):
    texts = [*["a b " * 105_000] * 10, "seen twice", "seen twice", "only once"]
    docs = make_documents(spark, texts)
    result_df = score_cross_entropy(docs, fit_matched_models(docs, lit(True)))
    assert_scores(
        result_df, reference_scores(range(len(texts)), texts, [True] * len(texts))
    )


@pytest.mark.parametrize("max_shipped", [0, 40])
def test_scores_match_reference_for_any_vocabulary_broadcast_limit(spark, max_shipped):
    texts = [
        f"{prose(n % 9, 30)} {'elsewhere ' * (n % 3)}{prose(n, 30)}" for n in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    ids = [None, None, 5, *range(3, len(texts))]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "word", "first", "second"
    )
    expected = reference_scores(ids, texts, [i is not None and i % 3 == 0 for i in ids])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        models = fit_matched_models(
            docs, col("doc_id") % 3 == 0, max_shipped=max_shipped
        )
        assert (
            len(models.frequent.value.words)
            <= max_shipped + 1
            < models.rare_words.count()
        )
        assert_scores(score_cross_entropy(docs, models, max_shipped), expected)


@pytest.mark.parametrize("texts", [[], ["no target here", "no target there"]])
def test_scores_match_reference_without_target_rows(spark, texts):
    docs = make_documents(spark, texts)
    result_df = score_cross_entropy(docs, fit_matched_models(docs, lit(False)))
    assert_scores(
        result_df, reference_scores(range(len(texts)), texts, [False] * len(texts))
    )


def test_large_corpus_is_shuffled_in_batches(spark, monkeypatch):
    texts = [f"{prose(n % 9, 30)} {prose(n, 30)}" for n in range(60)]
    docs = make_documents(spark, texts)
    count_dfs = []
    savings_dfs = []
    count_pairs = lm_scoring._partial_pair_counts
    sum_savings = lm_scoring._saved_by_document

    def spy_count_pairs(*args):
        count_dfs.append(count_pairs(*args))
        return count_dfs[-1]

    def spy_sum_savings(savings):
        savings_dfs.append(savings)
        return sum_savings(savings)

    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_PART", 100)
    monkeypatch.setattr(lm_scoring, "_partial_pair_counts", spy_count_pairs)
    monkeypatch.setattr(lm_scoring, "_saved_by_document", spy_sum_savings)
    result_df = score_cross_entropy(docs, fit_matched_models(docs, lit(True)), 25)
    assert_scores(result_df, reference_scores(range(60), texts, [True] * 60))
    for batches in (count_dfs, savings_dfs[:-1]):
        sizes = [batch_df.count() for batch_df in batches]
        assert max(sizes) < sum(sizes) / 2


def test_scores_match_reference_with_batching_and_saturated_bloom_filter(
    spark, monkeypatch
):
    texts = [
        f"{prose(n % 9, 30)} lone{n} odd{n} odd{n} {prose(n, 30)} last{n}"
        for n in range(60)
    ]
    docs = make_documents(spark, texts)
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_PART", 100)
    monkeypatch.setattr(lm_scoring, "_bloom_filter", lambda *_: np.full(1, -1))
    models = fit_matched_models(docs, col("doc_id") % 3 == 0, max_shipped=40)
    expected = reference_scores(range(60), texts, [n % 3 == 0 for n in range(60)])
    assert_scores(score_cross_entropy(docs, models, 40), expected)
