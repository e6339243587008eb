"""Tests for the named corpus queries on the provided tables, against reference implementations and held-out labels."""

import hashlib
import zlib
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries
from clickloom.llm.__main__ import main
from tests.helpers import read_table_rows
from tests.llm.corpus import rows_of
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_jaccard import reference_classes
from tests.llm.test_lm_scoring import assert_scores, reference_scores
from tests.llm.test_warc import expected_records, summarize_records

# query -> (label table, label column, prediction column, (held-out fold, n_folds), min accuracy)
CLASSIFIER_QUERIES = {
    queries.quality_scores: ("labels", "quality", "predicted", (1, 3), 0.98),
    queries.toxicity_scores: ("labels", "toxic", "predicted", (0, 5), 0.95),
    queries.language_predictions: ("documents", "lang", "lang_pred", (2, 4), 0.97),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium) -> list[str]:
    rows = sorted(read_table_rows(medium, "documents"), key=lambda row: row["doc_id"])
    assert [row["doc_id"] for row in rows] == list(range(len(rows)))
    return [row["text"] for row in rows]


def test_benchmark_overlap(spark, medium, texts):
    items = [tuple(row.values()) for row in read_table_rows(medium, "benchmark")]
    expected = [
        (n, n_hits, len(item_ids), sha256(",".join(item_ids)), n_hits > 0)
        for n, n_hits, item_ids in reference_overlap(texts, items)
    ]
    assert [
        tuple(row.values())[1:6]
        for row in rows_of(queries.benchmark_overlap(spark, medium))
    ] == expected
    assert any(contaminated for *_, contaminated in expected)


def test_near_duplicate_classes(spark, medium, texts):
    assert rows_of(queries.near_duplicate_classes(spark, medium)) == reference_classes(
        texts
    )


def test_archived_pages(spark, medium):
    pages = [tuple(row.values()) for row in read_table_rows(medium, "pages")]
    assert summarize_records(queries.archived_pages(spark, medium)) == expected_records(
        pages
    )


def test_cross_entropy_scores(spark, medium, texts):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(medium, "labels")
        if row["quality"] == 1
    }
    ids = range(len(texts))
    assert_scores(
        queries.cross_entropy_scores(spark, medium),
        reference_scores(ids, texts, [i in high_quality_ids for i in ids]),
    )


def test_paragraph_fingerprints_via_cli(spark, medium, texts, tmp_path):
    main(["paragraph_fingerprints", medium, str(tmp_path / "prints.parquet")])
    pairs = {
        (row["fingerprint"], texts[row["doc_id"]])
        for row in read_table_rows(tmp_path, "prints")
    }
    paragraph_multisets = {
        tuple(sorted(filter(None, text.split("\n")))) for text in texts
    }
    assert (len(pairs), len(dict(pairs))) == (len(set(texts)), len(paragraph_multisets))


def test_source_mix(spark, medium, texts):
    rows = rows_of(queries.source_mix(spark, medium))
    assert all(row["text"] == texts[row["doc_id"]] for row in rows)
    assert sum(len(row["text"]) for row in rows) == pytest.approx(
        sum(map(len, texts)), rel=0.15
    )


@pytest.mark.parametrize("query", CLASSIFIER_QUERIES, ids=lambda query: query.__name__)
def test_classifier_meets_held_out_accuracy_without_label_leakage(
    spark, medium, tmp_path, query
):
    label_table, label_col, prediction_col, (fold, n_folds), min_accuracy = (
        CLASSIFIER_QUERIES[query]
    )
    rows = rows_of(query(spark, medium))
    held_out = [
        zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold for row in rows
    ]
    assert [row["held_out"] for row in rows] == held_out
    held_out_rows = [
        row for row in read_table_rows(medium, label_table) if held_out[row["doc_id"]]
    ]
    assert (
        fmean(
            rows[row["doc_id"]][prediction_col] == row[label_col]
            for row in held_out_rows
        )
        >= min_accuracy
    )

    for name in ("documents", "labels"):
        original_table = pq.read_table(f"{medium}/{name}.parquet")
        label_override = (
            {label_col: held_out_rows[0][label_col]} if name == label_table else {}
        )
        modified_rows = [
            row | label_override if held_out[row["doc_id"]] else row
            for row in original_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(modified_rows[::-1], original_table.schema),
            tmp_path / f"{name}.parquet",
        )
    rerun_rows = rows_of(query(spark, str(tmp_path)))
    assert [row["score"] for row in rerun_rows] == pytest.approx(
        [row["score"] for row in rows], abs=1e-6
    )
