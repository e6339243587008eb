"""Tests for the Spark helpers shared by the corpus operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from clickloom.llm import frames
from clickloom.llm.components import connected_components
from clickloom.llm.samples import collect_training_examples
from clickloom.runtime.frames import create_local_df
from tests.llm.corpus import make_documents, get_physical_plan, prose, rows_of


def test_udf_runs_once_when_output_is_filtered_and_selected(spark):
    annotated_df = frames.annotate(
        make_documents(spark, ["a", "bcd", None]),
        lambda texts: [list(map(len, texts))],
        "n long",
    )
    filtered_df = annotated_df.filter("n > 1")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [(row["doc_id"], row["n"]) for row in rows_of(filtered_df)] == [(1, 3)]


def test_skew_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(6000).withColumn("k", expr("if(id % 2 = 0, -1, id)"))
    lookup_df = skewed_df.filter("k < 3000").groupBy("k").count()
    joined_df = frames.skew_join(skewed_df, lookup_df, "k", "left", "count", "id")
    rows = rows_of(joined_df.withColumn("task", spark_partition_id()), "id")
    assert Counter(row["count"] for row in rows) == {3000: 3000, 1: 1500, None: 1500}
    assert len({row["task"] for row in rows if row["k"] == -1}) > 1


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [prose(n, 20) for n in range(600)] + ["huge " * 9000])
    labels_df = docs.select("doc_id", expr("int(doc_id % 40 = 0) AS mark"))
    texts, labels = collect_training_examples(
        docs, labels_df, "mark", max_rows=400, max_bytes=20_000
    )
    assert labels.sum() == 15
    assert (
        8000
        < sum(len(text) for text, label in zip(texts, labels) if not label)
        <= 10_000
    )
    repartitioned_texts, _ = collect_training_examples(
        docs.repartition(5), labels_df.repartition(3), "mark", 400, 20_000
    )
    assert repartitioned_texts == texts
    assert (
        55
        <= len(collect_training_examples(docs, labels_df, "mark", 100, 10**8)[0])
        <= 66
    )


@pytest.mark.parametrize(
    "links", [[], [(7 * n % 41, 7 * (n + 1) % 41) for n in range(40) if n != 19]]
)
def test_connected_components_of_two_long_chains(spark, links):
    components_df = connected_components(
        create_local_df(spark, links * 2 + [(99, 99)], "node long, other long")
    )
    chains = [
        {node for edge in edges for node in edge} for edges in (links[:19], links[19:])
    ]
    assert dict(components_df.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_connected_components_converges_on_chain_needing_fifteen_iterations(spark):
    edges_df = spark.range(20_000).selectExpr("id AS node", "id + 1 AS other")
    assert connected_components(edges_df).groupBy("component").count().collect() == [
        (0, 20_001)
    ]
