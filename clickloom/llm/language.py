"""Language identification: predict the language whose PPM model compresses a text best."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.llm.frames import annotate, partial_counts, broadcast_model
from clickloom.llm.kernels.ppm import ContextTree, compute_code_lengths, extract_ngrams
from clickloom.llm.kernels.spans import decode_utf8
from clickloom.llm.samples import sample_text_chunks
from clickloom.runtime.frames import cached

UNDETERMINED = "und"
MAX_ORDER = 5
# An aggregation key packs an n-gram into its low bits and the language index into its high bits.
_NGRAM_BITS = 8 * (MAX_ORDER + 1)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, texts: list[bytes]) -> list[list]:
        """Compute the output columns of ``identify_languages`` for a batch of texts."""
        languages = list(self.trees)
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        scorable_idx = [
            i
            for i, text in enumerate(texts)
            if any(map(str.isalpha, decode_utf8(text)))
        ]
        if languages and scorable_idx:
            bits = compute_code_lengths(
                list(self.trees.values()), [texts[i] for i in scorable_idx], self.order
            )
            best_lang_ids = bits.argmin(axis=0)
            min_bits = bits.min(axis=0)
            scores = 1 / np.exp2(min_bits - bits).sum(axis=0)
            for i, lang_id, score, n_bits in zip(
                scorable_idx, best_lang_ids, scores, min_bits, strict=True
            ):
                predictions[i] = languages[lang_id], score, n_bits / len(texts[i])
        return [list(column) for column in zip(*predictions, strict=True)]


def fit_language_model(
    docs: DataFrame, order: int = 4, max_bytes: int = 2**24
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes for each value of ``lang``.

    Counts come from a sample of at most ``max_bytes`` of text, split equally across languages,
    which also bounds the model size. Texts are sampled in chunks, so a language can be learned even
    from one huge text. Rows with a null language or no text are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}.")
    labelled_df = docs.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset="label"
    )
    with cached(sample_text_chunks(labelled_df, max_bytes)) as sample_df:
        languages = sorted(
            row.label for row in sample_df.select("label").distinct().collect()
        )
        key_prefixes = {
            lang: lang_id << _NGRAM_BITS for lang_id, lang in enumerate(languages)
        }

        def build_ngram_keys(texts: list[bytes], labels: list[str]) -> np.ndarray:
            sizes = [len(text) for text in texts]
            return extract_ngrams(texts, order) | np.repeat(
                [key_prefixes[label] for label in labels], sizes
            )

        ngram_counts = (
            partial_counts(sample_df, build_ngram_keys, "label")
            .groupBy("key")
            .sum("n")
            .toArrow()
        )
    keys, counts = (column.to_numpy() for column in ngram_counts.columns)
    lang_ids, grams = np.divmod(keys, 2**_NGRAM_BITS)
    trees = {
        lang: ContextTree(
            grams[lang_ids == lang_id], counts[lang_ids == lang_id], order
        )
        for lang_id, lang in enumerate(languages)
    }
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the text's ``bits_per_byte`` in that language.

    Code lengths are exact and cover the whole text; the model is not updated during scoring. The
    score is the predicted language's posterior under equal priors, with ties broken alphabetically.
    Texts that are null or have no letters get 'und' with score 0 and null ``bits_per_byte``, as do
    all texts if the model has no languages. Input columns with the same names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate(docs, lambda texts: model_broadcast.value.identify(texts), schema)
