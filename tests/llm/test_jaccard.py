"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest

from clickloom.llm import jaccard
from clickloom.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_join
from clickloom.runtime.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows_of,
    with_conflicting_columns,
    mutate_words,
)


def reference_classes(texts: list[str | None]) -> list[dict]:
    """Compute the expected join output by brute force, using each text's index as its doc_id."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    class_ids, n_links = list(range(len(texts))), Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            total_size = len(left) + len(right)
            if (
                9 * min(len(left), len(right)) >= 4 * total_size
                and 9 * len(left & right) >= 4 * total_size
            ):
                n_links.update((j, i))
                root_id, merged_id = sorted((class_ids[j], class_ids[i]))
                class_ids = [
                    root_id if class_id == merged_id else class_id
                    for class_id in class_ids
                ]
    text_counts = Counter(text or "" for text in texts)
    return [
        {
            "doc_id": n,
            "class_id": class_ids[n],
            "n_links": n_links[n],
            "n_copies": text_counts[text or ""],
        }
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long_text = prose(4, 330_000)
    cluster = [
        mutate_words(prose(1, 150), *rng.sample(range(150), 1 + n % 3))
        for n in range(150)
    ]
    chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 240, 8)
    ]
    at_threshold = [prose(3, 49), mutate_words(prose(3, 49), 20)]
    below_threshold = [prose(5, 48), mutate_words(prose(5, 48), 20)]
    shared_prefix = [f"{prose(6, 70)} {prose(100 + n, 25)}" for n in range(60)]
    format_variants = [
        prose(7),
        prose(7).upper(),
        prose(7).replace(" ", "\n "),
        "two words",
        "Two  words",
    ]
    all_texts = [
        *cluster,
        *cluster[:9],
        *[cluster[0]] * 100,
        *chain,
        *at_threshold,
        *below_threshold,
        *shared_prefix,
        *format_variants,
    ]
    all_texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and more",
        long_text[:1_000_000] + prose(8, 99_000),
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize(
    ("settings", "max_broadcast"),
    [(JoinSettings(), "10m"), (JoinSettings(block_texts=16, block_bytes=10**6), "-1")],
)
def test_classes_and_link_counts_match_brute_force(
    spark, texts, settings, max_broadcast
):
    docs = with_conflicting_columns(
        make_documents(spark, texts), "keys", "class_id", "size"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", max_broadcast):
        assert rows_of(jaccard_join(docs, settings)) == reference_classes(texts)


def test_shared_boilerplate_produces_few_candidates(spark):
    docs = make_documents(
        spark, [f"{prose(0, 54)} {prose(n, 100)}" for n in range(1, 3000)]
    )
    candidates_df = jaccard._build_candidate_groups(
        jaccard._deduplicate_texts(docs, JoinSettings()), JoinSettings()
    )
    assert candidates_df.count() < 30


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_link_tile", lambda *_: 1 / 0)
    docs = make_documents(
        spark, [f"{mutate_words(prose(1, 150), n % 150)} {n}" for n in range(6000)]
    )
    assert jaccard_join(docs).groupBy("class_id", "n_links").count().collect() == [
        (0, 5999, 6000)
    ]


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return an accumulator that counts the rows passed to `_link_tile`."""
    row_count = spark.sparkContext.accumulator(0)
    link_tile = jaccard._link_tile

    def spy_link_tile(settings, needed, tile):
        row_count.add(len(tile))
        return link_tile(settings, needed, tile)

    monkeypatch.setattr(jaccard, "_link_tile", spy_link_tile)
    return row_count


def test_templated_texts_are_compared_only_with_candidate_matches(spark, tile_rows):
    template = prose(0, 124)
    # Neither group has links within itself, but short-suffix texts link to the bare template.
    long_suffix = [f"{template} {prose(n, 45)}" for n in range(1, 700)]
    short_suffix = [f"{template} by{n} {prose(n, 19)}" for n in range(700, 1200)]
    mutated = [mutate_words(text, 160) for text in long_suffix[::2]]
    texts = [*long_suffix, *short_suffix, *mutated, template]
    result_df = jaccard_join(make_documents(spark, texts), JoinSettings(block_texts=32))
    assert rows_of(result_df) == reference_classes(texts)
    assert 0 < tile_rows.value < 2 * len(texts)


def test_sparse_cluster_is_deduplicated_without_comparing_all_block_pairs(
    spark, tile_rows
):
    rng = random.Random(5)
    settings = JoinSettings(block_texts=12)
    texts = [
        mutate_words(prose(1, 150), *rng.sample(range(150), 2)) for _ in range(1400)
    ]
    texts += [mutate_words(prose(1, 150), *range(n, 150, 25)) for n in range(10)]
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts), settings)
    representative_ids = sorted({row["class_id"] for row in reference_classes(texts)})
    assert [
        row["doc_id"] for row in rows_of(deduplicated_df)
    ] == representative_ids and len(representative_ids) > 1
    assert tile_rows.value < len(texts) ** 2 / settings.block_texts / 5


def test_keeps_one_row_per_class_with_duplicate_and_null_ids(spark):
    near_duplicate = mutate_words(prose(1, 200), 9)
    cases = [
        (5, prose(1, 200)),
        (4, near_duplicate),
        (4, near_duplicate),
        (None, near_duplicate),
        (4, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [text for _, text in cases], [doc_id for doc_id, _ in cases]
        )
    )
    row_counts = Counter(
        (row.doc_id, row.class_id, row.n_links) for row in jaccard_join(docs).collect()
    )
    assert row_counts == {
        (5, 4, 3): 1,
        (4, 4, 3): 2,
        (None, 4, 3): 1,
        (4, 4, 0): 1,
        (None, None, 1): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in rows_of(deduplicated_df)
    ) == Counter([cases[1], *cases[4:6]])


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_join(make_documents(spark, []))) == []
    assert rows_of(drop_near_duplicates(make_documents(spark, []))) == []
