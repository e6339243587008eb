"""Toxicity classification with a small convolutional network and per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from clickloom.llm.frames import (
    annotate,
    skew_join,
    pack_row,
    broadcast_model,
    unpack_row,
)
from clickloom.llm.kernels.convolution import (
    ConvolutionModel,
    ConvolutionSettings,
    fit_convolution,
)
from clickloom.llm.samples import binary_labels, collect_training_examples
from clickloom.runtime.storage import checkpoint_df

_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 2**24,
    settings: ConvolutionSettings = ConvolutionSettings(),
) -> ConvolutionModel:
    """Train a classifier to predict ``labels`` (doc_id, toxic: 1 or 0) from document text only.

    The training sample is capped at ``max_rows`` labelled ids and ``max_bytes`` of text, with half
    of each limit per class and no text larger than ``max_bytes`` / 16. This also bounds the model
    size. Null labels and ids are dropped, duplicates count once, and an id with conflicting labels
    is treated as toxic. If either class has no examples, the model never predicts toxic.
    """
    return fit_convolution(
        *collect_training_examples(docs, labels, "toxic", max_rows, max_bytes), settings
    )


def score_toxicity(docs: DataFrame, model: ConvolutionModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted`` (score >= 0.5).

    Pooling covers the whole text. Null and empty texts are scored like out-of-vocabulary text, and
    duplicate rows get the same score. Existing columns with these two names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scored = annotate(
        docs, lambda texts: [model_broadcast.value.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the (lang, threshold, n_labelled) rows that maximize F1 over all labelled documents.

    Thresholds are multiples of 0.01. Ties go to the threshold closest to 0.5, then the higher one.
    Null languages and languages with fewer than ``min_examples`` of either class are omitted.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        binary_labels(labels, "toxic"), "doc_id"
    )
    step = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        labelled.filter(col("lang").isNotNull()).groupBy("lang", "label", step).count()
    )
    toxic = col("label")
    flagged = (col("step") >= col("cut")).cast("int")
    confusion_counts = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum("count").alias("n_labelled"),
            F.sum(col("count") * toxic).alias("n_toxic"),
            F.sum(col("count") * flagged).alias("n_flagged"),
            F.sum(col("count") * toxic * flagged).alias("n_caught"),
        )
        .filter(
            least("n_toxic", col("n_labelled") - col("n_toxic")) >= max(min_examples, 1)
        )
    )
    f1 = 2 * col("n_caught") / (col("n_toxic") + col("n_flagged"))
    best_cutoff = max_by(
        "cut", struct(f1, -F.abs(col("cut") - _THRESHOLD_STEPS // 2), "cut")
    )
    return confusion_counts.groupBy("lang").agg(
        (best_cutoff / _THRESHOLD_STEPS).alias("threshold"),
        F.max("n_labelled").alias("n_labelled"),
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and ``flagged`` (score >= threshold)."""
    packed = pack_row(scored, col("lang"))
    joined = skew_join(
        packed, checkpoint_df(thresholds), "lang", "left", "n_labelled", "row.doc_id"
    )
    threshold = coalesce("threshold", lit(0.5))
    output_cols = {"flagged": col("row.score") >= threshold, "threshold": threshold}
    return unpack_row(joined.withColumns(output_cols), "threshold", "flagged")
