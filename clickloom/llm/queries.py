"""The corpus operators as named queries: functions of ``(spark, data_dir)`` over whole tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each classifier excludes one fold
of the ids from training and marks it ``held_out`` for unbiased evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from clickloom.llm import (
    capture_index,
    jaccard,
    language,
    lm_scoring,
    mixing,
    quality,
    toxicity,
    warc,
)
from clickloom.llm.decontamination import decontaminate
from clickloom.llm.fingerprints import fingerprint_to_hex, compute_fingerprint
from clickloom.llm.samples import binary_labels
from clickloom.operators.joins import fits_broadcast
from clickloom.runtime.storage import checkpoint_df, make_unique_path
from clickloom.sources.tables import repartition_if_small

_GENERIC_SECRET_TYPES = ("assign", "access", "hex")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; ``spread`` repartitions a small table over all cores."""
    path = f"{data_dir}/{name}.parquet"
    return (
        repartition_if_small(spark.read.parquet(path), path)
        if spread
        else spark.read.parquet(path)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned for expensive per-row processing."""
    return read_corpus_table(spark, data_dir, "documents", spread=True)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check ``crc32(doc_id) % n_folds == fold``, hashing the id as text. Null ids have no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    fingerprint_hex = fingerprint_to_hex(compute_fingerprint(col("text"))).alias(
        "fingerprint"
    )
    return read_documents(spark, data_dir).select("doc_id", fingerprint_hex)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag those that reach their language's threshold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scored = checkpoint_df(scored.select("doc_id", "lang", "score", "predicted"))
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.select(
        "doc_id", held_out, "score", "predicted", "threshold", "flagged"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose model encodes it in the fewest bits."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then fetch each page's record by URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = make_unique_path(spark, "archive")
    capture_index.write_index(warc.write_archive(pages, archive_dir), archive_dir)
    return warc.fetch_records(
        capture_index.find_captures_by_url(pages, archive_dir), archive_dir
    ).drop("payload")


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, relative to the whole corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = binary_labels(read_corpus_table(spark, data_dir, "labels"), "quality")
    positives = checkpoint_df(labels.filter("label = 1"))
    if fits_broadcast(positives.count()):
        positives = broadcast(positives)
    models = lm_scoring.fit_matched_models(
        docs.join(positives, "doc_id", "left"), col("label") == 1
    )
    return lm_scoring.score_cross_entropy(docs, models)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's cluster and matches at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return decontaminate(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(spans, ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out, "score", "predicted")
