"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import defaultdict

import pytest

from clickloom.llm.decontamination import decontaminate
from clickloom.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    """Return the word count, matched word count and matched item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, words_of(text)) for item_id, text in items if words_of(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def part(text: str, start: int, end: int) -> str:
    return " ".join(text.split()[start:end])


@pytest.mark.parametrize("block_bytes", [2**24, 300])
def test_overlap_matches_brute_force_search(spark, block_bytes):
    first_passage = prose(1, 30)
    second_passage = prose(2, 30)
    items = [
        (9, first_passage),
        (10, part(first_passage, 5, 20)),
        (10, second_passage),
        (2, "Çà va"),
        (None, "la " * 12),
        (3, "?"),
        (4, None),
        (9, first_passage),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{prose(n)}, {part(first_passage, n, 2 * n).upper()}; {prose(n + 50)}"
            for n in range(3, 16)
        ],
        *[first_passage] * 40,
        part(second_passage, 0, 5),
        part(second_passage, 5, 10),
        f"{prose(5, 350_000)} {part(second_passage, 20, 30)}",
        f"{second_passage} ÇÀ VA? Çà-VA! {first_passage}",
        "la " * 5000,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "items", "spans", "n_hit", "cleaned"
    )
    benchmark = with_conflicting_columns(
        create_local_df(spark, items, ITEM_SCHEMA), "doc_id"
    )
    rows = rows_of(decontaminate(docs, benchmark, block_bytes=block_bytes))
    assert [
        (row["n_words"], row["n_hit"], row["items"]) for row in rows
    ] == reference_overlap(texts, items)
    assert not any(
        n_hit
        for _, n_hit, _ in reference_overlap([row["cleaned"] for row in rows], items)
    )
    for row in rows:
        assert (
            sum(
                len(words_of(row["text"][span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )
        assert (row["cleaned"] == row["text"]) == (row["n_hit"] == 0)


def test_spans_use_code_point_offsets_and_removal_creates_no_new_match(spark):
    benchmark = create_local_df(spark, [(1, "a b c"), (2, "é 😀")], ITEM_SCHEMA)
    row, duplicate_row = rows_of(
        decontaminate(
            make_documents(spark, ["😀 a b (é 😀) c"] * 2, [None, None]), benchmark
        )
    )
    assert row == duplicate_row
    assert row["spans"] == [{"first_word": 3, "n_words": 2, "start": 7, "end": 10}]
    assert row["cleaned"] == "😀 a b ([REMOVED]) c"


def test_handles_empty_tables(spark):
    empty_benchmark = create_local_df(spark, [], ITEM_SCHEMA)
    assert [
        row["n_hit"]
        for row in rows_of(
            decontaminate(make_documents(spark, ["a b", None]), empty_benchmark)
        )
    ] == [0, 0]
    assert (
        rows_of(
            decontaminate(
                make_documents(spark, []),
                create_local_df(spark, [(1, "a")], ITEM_SCHEMA),
            )
        )
        == []
    )
