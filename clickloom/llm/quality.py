"""A quality classifier: supervised subword embeddings with a softmax output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.llm.frames import annotate, broadcast_model
from clickloom.llm.kernels.subwords import SubwordModel, SubwordSettings, fit_subwords
from clickloom.llm.samples import collect_training_examples


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 2**24,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train a classifier to predict ``labels`` (doc_id, quality: 1 good, 0 bad) from text alone.

    The training sample is limited to ``max_rows`` labelled ids and ``max_bytes`` of text, with half
    of each limit per label. Texts larger than ``max_bytes / 16`` are excluded. Null labels and ids
    are dropped, duplicates count once, and an id with both labels is treated as good. Unless both
    labels have examples, the model scores every text 0.5.
    """
    return fit_subwords(
        *collect_training_examples(docs, labels, "quality", max_rows, max_bytes),
        settings,
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and ``predicted`` (score >= 0.5).

    Null and empty texts are scored as whitespace, and duplicate rows get equal scores. The two
    columns replace input columns of those names. The model's size is fixed by its settings.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    scored = annotate(
        docs, lambda texts: [model_bc.value.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
