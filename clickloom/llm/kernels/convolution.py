"""A convolutional text classifier with max pooling over hashed word embeddings (Kim, 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.kernels.runs import (
    reduce_segments,
    offsets_to_segment_ids,
    pad_segments,
)
from clickloom.llm.kernels.words import ALPHANUMERIC_TABLE, split_words

_CHUNK_SIZE = 2**12


@dataclass(frozen=True)
class ConvolutionSettings:
    """Network and training hyperparameters. Small samples are trained for more than ``epochs``."""

    bucket_bits: int = 32
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    embedding_decay: float = 0.004
    seed: int = 0


def _hash_to_buckets(
    texts: Sequence[bytes], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    return words.hashes >> (64 - bits), words.offsets


@dataclass
class ConvolutionModel:
    """A text CNN. Only learned buckets are stored; all others share the zero embedding in row 0."""

    bucket_bits: int
    buckets: pd.Index
    embeddings: np.ndarray
    # Shape (filter, window position, dimension). Narrower filters are right-padded with zeros.
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(
        self, buckets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of each sliding window, and each text's offsets."""
        width = self.filters.shape[1]
        rows, padded_offsets = pad_segments(
            self.buckets.get_indexer(buckets) + 1, offsets, width
        )
        return sliding_window_view(rows, width), padded_offsets

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the response of each filter (row) to each window (column)."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return self.filters.reshape(len(self.filters), -1) @ embedded.T

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hidden activations and probabilities from pooled responses (one row per text)."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, np.exp(
            -np.logaddexp(0, -(hidden @ self.output + self.output_bias))
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        windows, offsets = self.rows_of(*_hash_to_buckets(texts, self.bucket_bits))
        pooled = np.zeros((len(self.filters), len(texts)), np.float32)
        reduce_segments(
            np.maximum,
            pooled,
            offsets,
            lambda start, end: self.responses(windows[start:end]),
            _CHUNK_SIZE,
        )
        return self.decide(pooled.T)[1]

    def layers(self) -> list[np.ndarray]:
        """Return all trainable parameters except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def gradients(
        self, max_windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the mean log-loss gradients for the embeddings at ``max_windows`` and the layers.

        ``max_windows`` holds the window selected by max pooling for each text and filter.
        """
        embedded = self.embeddings[max_windows]
        hidden, probabilities = self.decide(
            np.einsum("tfwd,fwd->tf", embedded, self.filters)
        )
        error = (probabilities - labels) / len(labels)
        hidden_grad = np.outer(error, self.output) * (hidden > 0)
        filter_grad = np.einsum("tf,tfwd->fwd", hidden_grad, embedded)
        layer_grads = [
            filter_grad,
            hidden_grad.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ]
        return hidden_grad[:, :, None, None] * self.filters, layer_grads


def _compute_bucket_polarities(
    buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in two or more texts and their polarity to label 1 (at most 1)."""
    codes, unique_buckets = pd.factorize(buckets)
    pair_keys, term_counts = np.unique(
        offsets_to_segment_ids(offsets) * len(unique_buckets) + codes,
        return_counts=True,
    )
    text_idx, code = np.divmod(pair_keys, max(len(unique_buckets), 1))
    weight = np.log2(1 + term_counts)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    residual_sums = np.bincount(
        code, weight * (labels[text_idx] - base_rate) / (1 - base_rate)
    )
    # Smooth with a prior of one positive observation plus the negatives implied by the base rate.
    polarities = residual_sums / (np.bincount(code, weight) + 1 / base_rate)
    is_common = np.bincount(code) > 1
    return unique_buckets[is_common], polarities[is_common]


def _init_model(
    buckets: np.ndarray,
    polarities: np.ndarray,
    settings: ConvolutionSettings,
    rng: np.random.Generator,
) -> ConvolutionModel:
    """Initialize small random weights, warm-starting the first dimension and filter on polarity.

    Max pooling backpropagates to one window only, so a purely random initialization would rarely
    find the few discriminative words in a long text.
    """
    embeddings = np.zeros((len(buckets) + 1, settings.dimensions), np.float32)
    embeddings[1:] = rng.normal(0, 0.01, embeddings[1:].shape)
    embeddings[1:, 0] = np.maximum(polarities, 0)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    output = rng.normal(0, 0.1, len(widths))
    filters[0, 0, 0] = output[0] = 4
    return ConvolutionModel(
        bucket_bits=settings.bucket_bits,
        buckets=pd.Index(buckets),
        embeddings=embeddings,
        filters=filters.astype(np.float32),
        filter_bias=np.zeros(len(widths)),
        output=output,
        output_bias=np.array([-5.0]),
    )


def fit_convolution(
    texts: Sequence[bytes], labels: np.ndarray, settings: ConvolutionSettings
) -> ConvolutionModel:
    """Train on random mini-batches: RMSProp for the layers, SGD with weight decay for embeddings.

    Weight decay suppresses words that merely co-occur with words that already explain the label.
    """
    rng = np.random.default_rng(settings.seed)
    buckets, word_offsets = _hash_to_buckets(texts, settings.bucket_bits)
    model = _init_model(
        *_compute_bucket_polarities(buckets, word_offsets, labels), settings, rng
    )
    windows, offsets = model.rows_of(buckets, word_offsets)
    text_windows = np.split(windows, offsets[1:])
    filter_mask = model.filters != 0
    mean_squares = [np.zeros_like(layer) for layer in model.layers()]
    n_steps = max(
        settings.min_steps, settings.epochs * len(texts) // settings.batch_size
    )
    for step in range(n_steps if texts else 0):
        batch = rng.integers(len(texts), size=settings.batch_size)
        max_windows = np.stack(
            [
                text_windows[i][model.responses(text_windows[i]).argmax(axis=1)]
                for i in batch
            ]
        )
        embedding_grad, layer_grads = model.gradients(max_windows, labels[batch])
        lr_scale = 1 - step / n_steps
        for layer, grad, mean_square in zip(
            model.layers(), layer_grads, mean_squares, strict=True
        ):
            mean_square += (grad**2 - mean_square) / min(step + 1, 100)
            layer -= (
                lr_scale * settings.learning_rate * grad / (np.sqrt(mean_square) + 1e-4)
            )
        model.filters *= filter_mask
        model.embeddings *= 1 - lr_scale * settings.embedding_decay
        np.subtract.at(
            model.embeddings,
            max_windows,
            lr_scale * settings.embedding_rate * embedding_grad,
        )
        model.embeddings[0] = 0
    return model
