"""Size-limited samples for training classifiers, independent of row order and partitioning."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sequence,
    struct,
    substring,
    try_element_at,
)

from clickloom.functions.hashing import uniform_hash
from clickloom.llm.frames import text_or_empty, utf8_bytes
from clickloom.runtime.frames import cached

MAX_CLASSES = 1000
_LEVELS_PER_HALVING = 16
_CHUNK_BYTES = 2**12


def bounded_sample(
    df: DataFrame, sample_key: Column, size: Column, budget: int
) -> DataFrame:
    """Keep each label's rows with the lowest ``sample_key`` that fit an equal share of ``budget``.

    A class that fits is kept in full. Sizes are summed over a few hundred buckets of the key, so no
    input row is sorted or shuffled. Raises ``ValueError`` for more than ``MAX_CLASSES`` labels.
    """
    level = floor(-_LEVELS_PER_HALVING * log2(sample_key + 2.0**-53))
    sizes = df.groupBy("label", level.alias("level")).agg(F.sum(size).alias("size"))
    running_size = F.sum("size").over(
        Window.partitionBy("label").orderBy(desc("level"))
    )
    level_totals = sizes.select(
        "label", struct("level", running_size.alias("taken")).alias("step")
    )
    classes = (
        level_totals.groupBy("label")
        .agg(collect_list("step"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"A classifier can tell {MAX_CLASSES} labels apart at most.")
    min_levels = []
    for label, levels in classes:
        if within_budget := [
            row.level for row in levels if row.taken <= budget / len(classes)
        ]:
            min_levels += [lit(label), lit(min(within_budget))]
    if not min_levels:
        return df.limit(0)
    return df.filter(level >= try_element_at(create_map(*min_levels), "label"))


def sample_texts(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample rows (doc_id, text, label) up to ``max_bytes`` of text, split equally across labels.

    Texts larger than ``max_bytes / 16`` are excluded because they would dominate the sample.
    """
    size = octet_length(text_or_empty())
    eligible = labelled.filter(size <= max_bytes / 16)
    return bounded_sample(eligible, uniform_hash("doc_id", "text"), size, max_bytes)


def sample_text_chunks(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Like ``sample_texts``, but sample short chunks from anywhere in texts of any length.

    Use it for labels that apply to every part of a text. Chunks are bytes and may split characters.
    """
    texts = labelled.select("doc_id", "label", utf8_bytes().alias("whole")).filter(
        "length(whole) > 0"
    )
    starts = sequence(lit(1), length("whole"), lit(_CHUNK_BYTES))
    chunks = texts.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        substring("whole", col("start"), _CHUNK_BYTES).alias("text"),
        "label",
    )
    sample_key = uniform_hash("doc_id", "start", "text")
    return bounded_sample(chunks, sample_key, length("text"), max_bytes).drop("start")


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row (doc_id, label) per id whose ``label_col`` is 0 or 1. Conflicts become 1."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def collect_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect distinct texts and labels from at most ``max_rows`` ids and ``max_bytes`` of text.

    Only ids with a matching document are sampled. A classifier can't be trained on a single class,
    so in that case no examples are returned.
    """
    matched_labels = binary_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    with cached(matched_labels) as cached_labels:
        sampled_labels = bounded_sample(
            cached_labels, uniform_hash("doc_id"), lit(1), max_rows
        )
        with cached(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        ) as labelled:
            sample = (
                sample_texts(labelled, max_bytes)
                .select(utf8_bytes(), "label")
                .distinct()
                .toArrow()
            )
    examples = sorted(
        zip(*(column.to_pylist() for column in sample.columns), strict=True)
    )
    if len({label for _, label in examples}) < 2:
        examples = []
    return [text for text, _ in examples], np.array(
        [label for _, label in examples], np.int64
    )
