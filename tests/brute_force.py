"""Reference implementations of hashing, fitting and ranking, used to verify the Spark jobs."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from clickloom.schema import FEATURE_COLUMNS

NUM_FEATURES = 2**18
_UINT32_MASK = 0xFFFFFFFF


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> (32 - bits)) & _UINT32_MASK


@cache
def murmur(text: str) -> int:
    """Return the signed MurmurHash3 x86-32 hash with seed 42."""
    data, state = text.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        word = int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK
        state ^= _rotate_left(word, 15) * 0x1B873593 & _UINT32_MASK
        if len(block) == 4:
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    return ((state ^ state >> 16) + 2**31) % 2**32 - 2**31


def seeded_hash(key: object) -> int:
    """Return the first eight hex digits of the seeded MD5 digest as an integer."""
    return int(hashlib.md5(f"12345:{key}".encode()).hexdigest()[:8], 16)


def held_out(key: object) -> bool:
    return seeded_hash(key) >= 0xE6666666


def filter_labelled(rows: Sequence[Mapping]) -> list[Mapping]:
    return [row for row in rows if row["label"] in (0, 1)]


def split(rows: Sequence[Mapping], key: str = "row_id") -> tuple[list, list]:
    """Split the labelled rows into training and test sets."""
    subsets = [], []
    for row in filter_labelled(rows):
        subsets[held_out("" if row[key] is None else row[key])].append(row)
    return subsets


def extract_terms(
    row: Mapping, columns: Sequence[str] = FEATURE_COLUMNS
) -> list[tuple[str, str, float]]:
    """Return (column, term, value) for each string or finite numeric feature."""
    terms = []
    for name in columns:
        if isinstance(row[name], str):
            terms.append((name, f"{name}={row[name]}", 1.0))
        elif row[name] is not None and math.isfinite(row[name]):
            terms.append((name, name, row[name]))
    return terms


def features(
    row: Mapping, width: int = NUM_FEATURES, columns: Sequence[str] = FEATURE_COLUMNS
) -> dict[int, float]:
    vector = defaultdict(float)
    for _, term, value in extract_terms(row, columns):
        vector[murmur(term) % width] += value
    return vector


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def auc(labels: Sequence[float], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive/negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [np.mean(negatives < s) + np.mean(negatives == s) / 2 for s in positives]
        )
    )


class Model(NamedTuple):
    weights: Mapping[int, float]
    intercept: float
    width: int = NUM_FEATURES
    columns: Sequence[str] = FEATURE_COLUMNS

    def contributions(self, row: Mapping) -> dict[str, float]:
        return {
            name: value * self.weights.get(murmur(term) % self.width, 0.0)
            for name, term, value in extract_terms(row, self.columns)
        }

    def margins(self, rows: Sequence[Mapping]) -> np.ndarray:
        return self.intercept + np.array(
            [math.fsum(self.contributions(r).values()) for r in rows]
        )

    def quality(self, rows: Sequence[Mapping]) -> tuple[float | None, float]:
        labels = np.array([row["label"] for row in rows])
        margins = self.margins(rows)
        return auc(labels, margins), float(np.mean((margins > 0) == labels))


class ElasticNetProblem:
    """Elastic-net objective over labelled rows, scaling penalties by feature standard deviation."""

    def __init__(
        self, rows, reg=0.01, l1_share=0.0, width=NUM_FEATURES, columns=FEATURE_COLUMNS
    ):
        self.hashing = (width, columns)
        self.l1 = reg * l1_share
        self.l2 = reg * (1 - l1_share)
        self.labels = np.array([row["label"] for row in rows])
        n = len(rows)
        vectors = [features(row, *self.hashing) for row in rows]
        entries = [
            (i, *entry) for i, vector in enumerate(vectors) for entry in vector.items()
        ]
        self.row, indexes, self.value = map(np.array, zip(*entries))
        self.indexes, self.column = np.unique(indexes, return_inverse=True)
        self.mean = np.bincount(self.column, self.value) / n
        sum_sq_dev = np.bincount(
            self.column, (self.value - self.mean[self.column]) ** 2
        )
        self.sd = np.sqrt(
            (sum_sq_dev + (n - np.bincount(self.column)) * self.mean**2) / (n - 1)
        )

    def loss(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[float, np.ndarray, float]:
        """Return the mean log-loss and its gradients with respect to the weights and intercept."""
        n = len(self.labels)
        margins = intercept + np.bincount(
            self.row, self.value * weights[self.column], n
        )
        residuals = (sigmoid(margins) - self.labels) / n
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return (
            loss,
            np.bincount(self.column, self.value * residuals[self.row]),
            residuals.sum(),
        )

    def dense(self, model: Model) -> np.ndarray:
        return np.array(
            [model.weights.get(index, 0.0) for index in self.indexes.tolist()]
        )

    def objective(self, model: Model) -> float:
        scaled = self.dense(model) * self.sd
        penalty = self.l1 * np.abs(scaled).sum() + self.l2 / 2 * np.square(scaled).sum()
        return self.loss(self.dense(model), model.intercept)[0] + penalty

    def solve(self) -> Model:
        """Minimise the objective by accelerated proximal gradient on standardised features."""
        inv_sd = np.divide(1, self.sd, np.zeros_like(self.sd), where=self.sd > 0)
        penalty_mask = np.append(np.ones(len(inv_sd)), 0)

        def unscale(params):
            weights = params[:-1] * inv_sd
            return weights, params[-1] - np.sum(weights * self.mean)

        def compute_gradient(params):
            _, weight_grad, intercept_grad = self.loss(*unscale(params))
            return np.append(
                (weight_grad - self.mean * intercept_grad) * inv_sd, intercept_grad
            )

        x = lookahead = np.zeros(len(penalty_mask))
        step, k = 1.0, 0
        for _ in range(20_000):
            gradient = compute_gradient(lookahead)
            while True:
                z = lookahead - step * gradient
                x_next = np.sign(z) * np.maximum(
                    np.abs(z) - step * self.l1 * penalty_mask, 0
                )
                x_next /= 1 + step * self.l2 * penalty_mask
                delta = x_next - lookahead
                if step * np.sum(
                    (compute_gradient(x_next) - gradient) * delta
                ) <= np.sum(delta**2):
                    break
                step /= 2
            if np.abs(delta).max() < 1e-8 * step:
                weights, intercept = unscale(x_next)
                return Model(
                    dict(zip(self.indexes.tolist(), weights)), intercept, *self.hashing
                )
            k = 0 if np.sum(delta * (x_next - x)) < 0 else k + 1
            x, lookahead, step = (
                x_next,
                x_next + k / (k + 3) * (x_next - x),
                step * 1.05,
            )
        raise AssertionError("The brute-force fit did not converge.")


def run_reference_experiment(
    train, test, **kwargs
) -> tuple[int, int, float | None, float | None]:
    """Return the training and test set sizes, and the exact solution's test AUC and accuracy."""
    if any({row["label"] for row in subset} != {0, 1} for subset in (train, test)):
        return len(train), len(test), None, None
    return (
        len(train),
        len(test),
        *ElasticNetProblem(train, **kwargs).solve().quality(test),
    )
