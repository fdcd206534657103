"""Hashed text features, and linear models fitted on a bounded sample of them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ridedesk.llm.arrays import (
    to_list_array,
    from_lists,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    value_counts,
)

FEATURE_BITS = 17
FEATURES = 2**FEATURE_BITS
FEATURES_TYPE = "struct<columns: array<int>, values: array<float>>"

_EPOCHS = 5


@dataclass(frozen=True)
class Features:
    """Sparse vectors in CSR format: vector ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, num_texts: int, *namespaces: tuple[np.ndarray, np.ndarray]
    ) -> "Features":
        """Build vectors from token namespaces, each given as ``(text indices, hashes)``.

        Each namespace has its own column range. Values are the square root of a token's relative
        frequency in its namespace, so the L2 norm is at most 1 and long texts get no extra weight.
        """
        num_buckets = FEATURES // len(namespaces)
        keys = [
            _feature_keys(*tokens, num_buckets) + i * num_buckets
            for i, tokens in enumerate(namespaces)
        ]
        return cls._tallied(
            num_texts, len(namespaces), *value_counts(np.concatenate(keys))
        )

    @classmethod
    def counted_in_parts(
        cls, num_texts: int, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> "Features":
        """Like :meth:`counted` for a single namespace, holding one chunk of tokens at a time."""
        keys, counts = zip(
            *(value_counts(_feature_keys(*tokens, FEATURES)) for tokens in chunks)
        )
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return cls._tallied(
            num_texts, 1, keys, np.bincount(inverse, np.concatenate(counts))
        )

    @classmethod
    def _tallied(
        cls, num_texts: int, num_namespaces: int, keys: np.ndarray, counts: np.ndarray
    ) -> "Features":
        text_ids = keys >> FEATURE_BITS
        columns = (keys & FEATURES - 1).astype(np.int32)
        group_ids = text_ids * num_namespaces + columns // (FEATURES // num_namespaces)
        frequencies = (
            counts / np.bincount(group_ids, counts)[group_ids] / num_namespaces
        )
        offsets = np.searchsorted(text_ids, np.arange(num_texts + 1))
        return cls(offsets, columns, np.sqrt(frequencies).astype(np.float32))

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "Features":
        """Deserialize from an Arrow column of ``FEATURES_TYPE``."""
        (columns, offsets), (values, _) = map(from_lists, column.flatten())
        return cls(offsets, columns, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Serialize to an Arrow column of ``FEATURES_TYPE``."""
        arrays = [
            to_list_array(self.columns, self.offsets),
            to_list_array(self.values, self.offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    def take(self, selector: np.ndarray) -> "Features":
        """Select vectors by index or boolean mask."""
        sizes = np.diff(self.offsets)[selector]
        entries = concat_ranges(self.offsets[:-1][selector], sizes)
        return Features(
            counts_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with ``weights``."""
        row_ids = segment_ids(np.diff(self.offsets))
        return np.bincount(row_ids, weights[self.columns] * self.values, len(self))

    def shuffled_passes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each vector's index, columns and values once per epoch, in seeded random order."""
        rng = np.random.default_rng(0)
        for _ in range(_EPOCHS):
            for row in rng.permutation(len(self)):
                entries = slice(self.offsets[row], self.offsets[row + 1])
                yield row, self.columns[entries], self.values[entries]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_svm(
    features: Features, is_positive: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit a linear support vector machine by dual coordinate descent and return its weights."""
    weights = np.zeros(FEATURES, np.float32)
    duals = np.zeros(len(features))
    for row, columns, values in features.shuffled_passes():
        sign = 1 if is_positive[row] else -1
        # Every vector has an L2 norm of at most 1, so a unit step never overshoots.
        dual = min(max(duals[row] + 1 - sign * (weights[columns] @ values), 0), cost)
        if dual != duals[row]:
            weights[columns] += (dual - duals[row]) * sign * values
            duals[row] = dual
    return weights


def fit_logistic(
    features: Features, targets: np.ndarray, learning_rate: float = 0.3
) -> np.ndarray:
    """Fit a logistic regression to soft labels with AdaGrad and return its weights."""
    weights = np.zeros(FEATURES, np.float32)
    sum_sq_gradients = np.full(FEATURES, 0.01, np.float32)
    for row, columns, values in features.shuffled_passes():
        gradient = (sigmoid(weights[columns] @ values) - targets[row]) * values
        sum_sq_gradients[columns] += gradient**2
        weights[columns] -= (
            learning_rate * gradient / np.sqrt(sum_sq_gradients[columns])
        )
    return weights


def _feature_keys(
    text_ids: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Pack each token's text index and hash bucket into a single integer key."""
    return text_ids << FEATURE_BITS | ((hashes >> 32) * num_buckets >> 32).astype(
        np.int64
    )
