"""Tests for source mixing by Poisson resampling."""

import math
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clickloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from clickloom.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    rows_of,
    with_conflicting_columns,
)


def poisson_pmf(rate: float) -> list[float]:
    return [
        math.exp(-rate + n * math.log(rate) - math.lgamma(n + 1)) for n in range(300)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 3600 + ["books"] * 400 + ["spam"] * 100
    return make_documents(
        spark, [f"text {n:05d}" for n in range(len(sources))], sources=sources
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (probability, rate)
        for probability in (0.0, 0.01, 0.37, 0.5, 0.999999)
        for rate in (0.01, 1.0, 7.5, 64.0)
    ]
    df = create_local_df(spark, [*cases, (0.99, 0.0)], "share double, rate double")
    actual = [
        n for (n,) in df.select(poisson_quantile(col("share"), col("rate"))).collect()
    ]
    assert actual == [
        sum(p <= probability for p in accumulate(poisson_pmf(rate)))
        for probability, rate in cases
    ] + [0]


def test_mix_matches_target_weights_with_poisson_counts(corpus):
    rates = compute_sampling_rates(corpus, {"web": 1, "books": 1, "absent": 5})
    assert dict(rates.select("source", "rate").collect()) == pytest.approx(
        {"web": 2050 / 3600, "books": 2050 / 400, "spam": 0}
    )
    rows = rows_of(mix_sources(corpus, rates))
    assert Counter(row["source"] for row in rows) == pytest.approx(
        {"web": 2050, "books": 2050}, rel=0.08
    )
    copy_histogram = Counter(
        Counter(row["doc_id"] for row in rows if row["source"] == "web").values()
    )
    assert [copy_histogram[n] / 3600 for n in (1, 2, 3)] == pytest.approx(
        poisson_pmf(2050 / 3600)[1:4], abs=0.025
    )


def test_mix_is_shuffled_deterministically_without_python_udfs(corpus):
    rates = compute_sampling_rates(corpus)
    assert dict(rates.select("source", "share").collect()) == pytest.approx(
        {"web": 6 / 9, "books": 2 / 9, "spam": 1 / 9}
    )
    mixed_df = mix_sources(corpus, rates)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {row.source for row in rows[:100]} == {"web", "books", "spam"}
    assert mix_sources(corpus.repartition(7), rates).collect() == rows
    assert mix_sources(corpus, rates, seed=1).collect() != rows


def test_large_sampling_rate_is_split_into_multiple_draws(spark):
    docs = make_documents(spark, ["x" * 19_999, "y"], sources=["large", "tiny"])
    copy_numbers = [
        row["copy_no"]
        for row in rows_of(mix_sources(docs, compute_sampling_rates(docs, {"tiny": 1})))
    ]
    assert (
        len(set(copy_numbers)) == len(copy_numbers) == pytest.approx(20_000, rel=0.03)
    )


def test_heavily_duplicated_row_keeps_its_weight_without_partition_skew(spark, corpus):
    docs = corpus.unionByName(make_documents(spark, ["text again"] * 2000, [7] * 2000))
    rates = compute_sampling_rates(docs, {"web": 2, "": 1})
    mixed_df = mix_sources(docs, rates)
    rows = rows_of(mixed_df.withColumn("task", spark_partition_id()))
    copies = [row for row in rows if row["source"] is None]
    assert (
        len({row["copy_no"] for row in copies})
        == len(copies)
        == pytest.approx(2033, rel=0.08)
    )
    assert max(Counter(row["task"] for row in copies).values()) < len(copies) / 6
    assert mix_sources(docs.repartition(7), rates).collect() == mixed_df.collect()


def test_mix_handles_edge_cases(spark):
    sources = ["blank", "blank", *[None] * 3, *[""] * 3] * 2
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None] * 16, sources=sources),
        "rate",
        "part",
        "identity",
    )
    rates = compute_sampling_rates(docs, epochs=30)
    assert dict(rates.select("source", "rate").collect()) == pytest.approx(
        {"blank": 0, "": 30}
    )
    rows = rows_of(mix_sources(docs, rates))
    counts = Counter(row["text"] for row in rows)
    assert counts == pytest.approx(
        dict.fromkeys(EDGE_CASE_TEXTS[2:], 2 * 30), abs=3 * math.sqrt(2 * 30)
    )
    assert len({(row["text"], row["copy_no"]) for row in rows}) == len(rows)
    assert {(row["source"], row["part"], row["a.b"]) for row in rows} == {
        (None, "mine", "mine"),
        ("", "mine", "mine"),
    }
    empty_df = make_documents(spark, [])
    assert rows_of(mix_sources(empty_df, compute_sampling_rates(empty_df))) == []
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"": -1})
