"""End-to-end tests for the corpus pipeline on synthetic data with injected test cases."""

import pytest

import corpus_pipeline
from clickloom.runtime.frames import create_local_df
from clickloom.runtime.storage import stage_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    prose,
    rows_of,
    with_conflicting_columns,
    mutate_words,
)

BENCHMARK_ITEM = prose(900, 25)
# The credential in the last text is a dummy test value.
INJECTED_TEXTS = [
    prose(0, 120),
    mutate_words(prose(2, 120), 60),
    f"{prose(901)}. {BENCHMARK_ITEM}.",
    BENCHMARK_ITEM,
    f"{prose(902)} api_key=abcd1234efgh",
]
TEXTS = [junk(n) if n % 2 else prose(n, 120) for n in range(80)] + INJECTED_TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(
            spark, TEXTS, sources=[f"source {n % 3}" for n in range(len(TEXTS))]
        ),
        "labels": create_local_df(
            spark, [(n, 1 - n % 2) for n in range(60)], "doc_id long, quality int"
        ),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_changes_only_the_expected_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = stage_as_parquet(stage(spark, docs, folder), name)
        stage_outputs.append(rows_of(docs))
    quality_filtered, deduplicated, decontaminated, redacted, mixed = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )

    expected = {n: text for n, text in enumerate(TEXTS) if n % 2 == 0 or n >= 80}
    assert quality_filtered == expected
    del expected[80], expected[81]
    assert deduplicated == expected
    del expected[83]
    expected[82] = f"{prose(901)}. [REMOVED]."
    assert decontaminated == expected
    expected[84] = f"{prose(902)} api_key=[REDACTED]"
    assert redacted == expected
    assert (
        mixed
        and mixed.items() < expected.items()
        and len(stage_outputs[-1]) > len(mixed)
    )
    assert all(
        row["n_chars"] == len(row["text"]) for rows in stage_outputs for row in rows
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs.collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, prose(5, 320_000)] * 2
    edge_case_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * 18),
        "score",
        "predicted",
        "cleaned",
        "redacted",
        "rate",
    )
    result_df = stage(spark, edge_case_df, folder)
    assert result_df.columns[:5] == list(corpus_pipeline.COLUMNS)
    output_texts = [row["text"] for row in rows_of(result_df)]
    assert set(output_texts) <= set(texts)
    assert name == "mixing" or len(output_texts) == (
        7 if name == "near_duplicates" else 18
    )
    assert rows_of(stage(spark, make_documents(spark, []), folder)) == []
