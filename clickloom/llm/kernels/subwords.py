"""A text classifier over averaged word and character n-gram embeddings (Joulin et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clickloom.llm.kernels.runs import (
    reduce_segments,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from clickloom.llm.kernels.spans import decode_utf8
from clickloom.llm.kernels.words import WHITESPACE_TABLE, mix64, split_words

# The odd integer nearest to 2^32 divided by the golden ratio.
_GOLDEN = 0x9E3779B9
_STEP = 2**16
_KEPT_BAG_BYTES = 2**23


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters. Small samples get extra epochs to reach ``min_steps``.

    In a text's mean embedding, each word or word bigram counts as ``word_weight`` character
    n-grams, which would otherwise outnumber them ten to one.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    longest_gram: int = 4
    word_weight: int = 3
    epochs: int = 3
    min_steps: int = 3000
    learning_rate: float = 0.5
    seed: int = 0


def _to_code_points(
    texts: Sequence[bytes], settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points and offsets, space-padded so no n-gram spans two texts."""
    padding = " " * (settings.longest_gram - 1)
    strings = [decode_utf8(text) for text in texts]
    code_points = np.frombuffer(
        padding.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(
        [len(padding) + len(string) for string in strings]
    )


def _ngram_buckets(
    code_points: np.ndarray, low: int, high: int, settings: SubwordSettings
) -> list[np.ndarray]:
    """Return the hash buckets of the n-grams starting in ``[low, high)``, one array per n >= 2."""
    hashes = code_points[low:high] * _GOLDEN
    buckets = []
    for shift in range(1, settings.longest_gram):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[low + shift : high + shift]
        ) * _GOLDEN
        buckets.append(hashes >> (32 - settings.bucket_bits))
    return buckets


def _word_buckets(
    texts: Sequence[bytes], settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of words (row 0) and word bigrams (row 1), and the text offsets.

    A bigram is hashed from the difference between a word's hash and the previous word's, so all
    bigrams of a repeated word share one embedding.
    """
    words = split_words(texts, WHITESPACE_TABLE)
    prev_hashes = np.append(np.uint64(0), words.hashes)
    prev_hashes[words.offsets] = 0
    hashes = np.stack((words.hashes, mix64(words.hashes - prev_hashes[:-1])))
    return (hashes >> (64 - settings.bucket_bits)).astype(np.uint32), words.offsets


def bag_of_features(
    text: bytes, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their weighted counts."""
    code_points, offsets = _to_code_points([text], settings)
    word_buckets, _ = _word_buckets([text], settings)
    ngram_buckets = _ngram_buckets(code_points, 0, offsets[-1], settings)
    features = np.concatenate(
        [word_buckets.repeat(settings.word_weight), *ngram_buckets]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, counts.astype(np.min_scalar_type(counts.max()))


def _precompute_bags(
    texts: Sequence[bytes], settings: SubwordSettings
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Cache feature bags by text index within a memory budget, longest (costliest) texts first.

    A bag takes up to ten times the memory of its text, so the rest are recomputed on each use.
    """
    bags, remaining_bytes = {}, _KEPT_BAG_BYTES
    for text_idx in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        buckets, counts = bag_of_features(texts[text_idx], settings)
        remaining_bytes -= buckets.nbytes + counts.nbytes
        if remaining_bytes < 0:
            break
        bags[text_idx] = buckets, counts
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier. Averaging is linear, so embeddings are stored projected to logits."""

    logits: np.ndarray
    bias: np.ndarray
    settings: SubwordSettings

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        code_points, offsets = _to_code_points(texts, self.settings)
        word_buckets, word_offsets = _word_buckets(texts, self.settings)

        def sum_ngram_logits(low: int, high: int) -> np.ndarray:
            ngram_buckets = _ngram_buckets(code_points, low, high, self.settings)
            return sum(self.logits.take(buckets, axis=0) for buckets in ngram_buckets).T

        text_idx = offsets_to_segment_ids(word_offsets)
        word_logits = self.logits.take(word_buckets, axis=0).sum(axis=0)
        sums = np.array(
            [np.bincount(text_idx, row, len(texts)) for row in word_logits.T], float
        )
        weight = self.settings.word_weight
        n_sizes = self.settings.longest_gram - 1
        sums = reduce_segments(np.add, weight * sums, offsets, sum_ngram_logits, _STEP)
        n_features = 2 * weight * np.diff(word_offsets) + n_sizes * np.diff(offsets)
        return _softmax(sums / n_features + self.bias[:, None])[1]


def fit_subwords(
    texts: Sequence[bytes], labels: np.ndarray, settings: SubwordSettings
) -> SubwordModel:
    """Train the embeddings and softmax layer by stochastic gradient descent, one text per step.

    The learning rate decays linearly to zero. Updates are normalised, so a text's mean embedding
    moves equally far regardless of its feature count.
    """
    rng = np.random.default_rng(settings.seed)
    bags = _precompute_bags(texts, settings)
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
    bias = np.zeros(2)
    epochs = max(settings.epochs, -(-settings.min_steps // len(texts))) if texts else 0
    train_order = [
        text_idx for _ in range(epochs) for text_idx in rng.permutation(len(texts))
    ]
    for step, text_idx in enumerate(train_order):
        buckets, counts = bags.get(text_idx) or bag_of_features(
            texts[text_idx], settings
        )
        frequencies = counts / np.float32(counts.sum())
        active_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ active_embeddings
        error = _softmax(mean_embedding @ output_weights + bias)
        error[labels[text_idx]] -= 1
        error *= settings.learning_rate * (1 - step / len(train_order))
        update = (output_weights @ error / (frequencies @ frequencies)).astype(
            np.float32
        )
        embeddings[buckets] = active_embeddings - np.outer(frequencies, update)
        output_weights -= np.outer(mean_embedding, error) / (
            1 + mean_embedding @ mean_embedding
        )
        bias -= error / settings.dimensions
    return SubwordModel(embeddings @ output_weights, bias, settings)
