"""Tests for the quality, toxicity and language classifiers."""

import random

import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm.language import fit_language_model, identify_languages
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.samples import collect_training_examples
from clickloom.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from clickloom.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    make_documents,
    junk,
    prose,
    rows_of,
    rude,
    with_conflicting_columns,
)

# Label column -> (fit function, score function, text generators for labels 0 and 1).
CLASSIFIERS = {
    "quality": (fit_quality, score_quality, junk, prose),
    "toxic": (fit_toxicity, score_toxicity, prose, rude),
}
SYLLABLES = {
    "aa": "ka ti mo ra su".split(),
    "bb": "sch ö ein ver ung".split(),
    "cc": "да не то ли".split(),
}


@pytest.fixture(scope="module")
def models(spark):
    fitted = {}
    for name, (fit, _, *generators) in CLASSIFIERS.items():
        docs = make_documents(
            spark, [generators[n % 2](n) for n in range(120)] + [None, "unlabelled"]
        )
        label_rows = [(n, n % 2) for n in range(120)] + [
            (1, 1),
            (None, 1),
            (120, 0),
            (121, None),
            (999, 7),
        ]
        labels_df = create_local_df(spark, label_rows, f"doc_id long, {name} int")
        fitted[name] = fit(
            with_conflicting_columns(docs, name),
            with_conflicting_columns(labels_df, "text"),
        )
    return fitted


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifies_unseen_texts(spark, models, name):
    _, score, *generators = CLASSIFIERS[name]
    unseen_docs = make_documents(
        spark, [generators[n % 2](n) for n in range(1000, 1100)]
    )
    assert [row["predicted"] for row in rows_of(score(unseen_docs, models[name]))] == [
        0,
        1,
    ] * 50


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, models, name):
    score = CLASSIFIERS[name][1]
    texts = [*EDGE_CASE_TEXTS, rude(1), junk(2), prose(3, 400_000)]
    docs = make_documents(
        spark, texts + texts[::-1], [None] * 11 + [5] * 11, ["xx"] * 11 + [None] * 11
    )
    rows = rows_of(
        score(with_conflicting_columns(docs, "score", "predicted"), models[name])
    )
    score_by_text = {row["text"] or "": row["score"] for row in rows}
    assert len(rows) == 22
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["score"] == pytest.approx(score_by_text[row["text"] or ""], abs=1e-6)


@pytest.mark.parametrize(("name", "predicted"), [("quality", 1), ("toxic", 0)])
def test_empty_training_set_rejects_no_documents(spark, name, predicted):
    fit, score, *_ = CLASSIFIERS[name]
    model = fit(
        make_documents(spark, []),
        create_local_df(spark, [], f"doc_id long, {name} int"),
    )
    assert {
        row["predicted"]
        for row in rows_of(score(make_documents(spark, EDGE_CASE_TEXTS), model))
    } == {predicted}
    assert rows_of(score(make_documents(spark, []), model)) == []


@pytest.mark.parametrize(("name", "marked"), [("quality", 0), ("toxic", 1)])
def test_accepts_clean_texts_when_trained_only_on_bad_examples(spark, name, marked):
    fit, score, *generators = CLASSIFIERS[name]
    docs = make_documents(spark, [generators[marked](n) for n in range(30)])
    model = fit(docs, docs.select("doc_id", lit(marked).alias(name)))
    clean_docs = make_documents(spark, [prose(n) for n in range(100, 120)])
    assert {row["predicted"] for row in rows_of(score(clean_docs, model))} == {
        1 - marked
    }


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = make_documents(spark, [prose(n) for n in range(40)])
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    texts, labels = collect_training_examples(
        docs, labels_df, "quality", max_rows=100, max_bytes=2**20
    )
    assert dict(zip(texts, labels, strict=True)) == {
        prose(n).encode(): n % 2 for n in range(40)
    }


def test_scores_long_texts_without_truncation(spark, models):
    toxicity_docs = make_documents(
        spark, [prose(7, 50_000), f"{prose(7, 50_000)} {TOXIC_WORDS[0].upper()}!"]
    )
    assert [
        row["predicted"]
        for row in rows_of(score_toxicity(toxicity_docs, models["toxic"]))
    ] == [0, 1]
    quality_docs = make_documents(spark, [f"{prose(7, 5000)} {junk(6, 50_000)}"])
    assert rows_of(score_quality(quality_docs, models["quality"]))[0]["predicted"] == 0


def test_calibrates_toxicity_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.705, 0.9),
        "wide": (0.1, 0.9),
        None: (0.1, 0.3),
    }
    cases = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1) * 10
    ]
    cases += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    scored_df = create_local_df(
        spark,
        [(n, *case) for n, case in enumerate(cases)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds = calibrate_thresholds(scored_df, scored_df)
    assert dict(thresholds.drop("n_labelled").collect()) == {
        "low": 0.3,
        "high": 0.71,
        "wide": 0.5,
    }
    for row in rows_of(
        flag_toxic(
            with_conflicting_columns(scored_df, "threshold", "flagged"), thresholds
        )
    ):
        assert row["flagged"] == (
            row["toxic"] == 1 and row["lang"] not in (None, "rare")
        )


def make_language_text(lang: str, seed: int, n_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    langs = [*SYLLABLES] * 20
    texts = [make_language_text(lang, seed) for seed, lang in enumerate(langs)]
    model = fit_language_model(
        with_conflicting_columns(
            make_documents(spark, [*texts, "zzz", None], langs=[*langs, None, "dd"])
        )
    )
    assert list(model.trees) == ["aa", "bb", "cc"]

    unseen_texts = [
        make_language_text(lang, 100 + seed, 3) for seed, lang in enumerate(langs)
    ]
    unseen_texts += [
        make_language_text("aa", 1, 2000) + make_language_text("bb", 1, 300_000),
        None,
        "",
        "12 ?! 😀",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, unseen_texts, langs=["aa"] * 64), "lang_pred", "score"
    )
    rows = rows_of(identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows] == [*langs, "bb", "und", "und", "und"]
    assert [row["score"] for row in rows] == pytest.approx([1] * 61 + [0] * 3)


def test_learns_language_with_only_long_texts(spark):
    long_text = make_language_text("bb", 0, 100_000)
    short_texts = [make_language_text("aa", seed) for seed in range(20)]
    docs = make_documents(spark, [long_text, *short_texts], langs=["bb"] + ["aa"] * 20)
    model = fit_language_model(docs, max_bytes=len(long_text) // 4)
    unseen_docs = make_documents(
        spark, [make_language_text("aa", 50), make_language_text("bb", 50)]
    )
    assert [
        row["lang_pred"] for row in rows_of(identify_languages(unseen_docs, model))
    ] == ["aa", "bb"]


def test_language_identification_handles_ties_and_empty_corpus(spark):
    duplicate_docs = make_documents(
        spark, ["same words"] * 2, [None, None], ["zz", "yy"]
    )
    tied_df = identify_languages(
        duplicate_docs, fit_language_model(duplicate_docs)
    ).select("lang_pred", "score")
    assert [tuple(row) for row in tied_df.collect()] == [("yy", 0.5)] * 2
    empty_model = fit_language_model(make_documents(spark, []))
    assert (
        identify_languages(duplicate_docs, empty_model)
        .filter(col("lang_pred") == "und")
        .count()
        == 2
    )
    assert rows_of(identify_languages(make_documents(spark, []), empty_model)) == []
