"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Stages
take and return the five ``documents`` columns and ignore any others. All columns are nullable; null
text is treated as empty. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from clickloom.llm.decontamination import decontaminate
from clickloom.llm.jaccard import drop_near_duplicates
from clickloom.llm.mixing import mix_sources, compute_sampling_rates
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.queries import read_corpus_table, read_documents
from clickloom.llm.secret_scan import scan_secrets
from clickloom.runtime.storage import stage_as_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with ``column`` and recompute ``n_chars`` where the text changed."""
    n_chars = when(col(column) != col("text"), length(column)).otherwise(col("n_chars"))
    return (
        docs.withColumn("n_chars", n_chars)
        .withColumn("text", col(column))
        .select(*COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``labels`` and drop rows scoring below 0.5. With no labels, keep all."""
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("predicted = 1").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop fully contaminated documents."""
    decontaminated_df = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _with_text(
        decontaminated_df.filter("n_hit = 0 OR n_hit < n_words"), "cleaned"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped."""
    return _with_text(scan_secrets(docs), "redacted")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document may appear several times or not at all. Adds rate, copy_no and shuffle_key.
    """
    return mix_sources(docs.select(*COLUMNS), compute_sampling_rates(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
