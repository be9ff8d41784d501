"""Jointly train embeddings and a binary softmax classifier on their averages, using full-batch Adam."""

from collections.abc import Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np

from cupel.llm.ragged import Ragged, lengths_to_offsets

_STEPS = 300
_LEARNING_RATE = 0.05
WEIGHT_DECAY = 5e-4

# Adam's beta1 and beta2: decay rates for the moving averages of the gradient and the squared gradient.
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99

# Entries per block in sparse products, sized to fit the CPU cache.
_BLOCK_ENTRIES = 1 << 17
_THREADS = 4


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of ``width`` columns, with ``weights`` (default 1) at indices ``columns``. Duplicates are summed."""

    columns: Ragged
    width: int
    weights: np.ndarray | None = None

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns.values, kind="stable")
        num_rows = len(self.columns)
        row_indices = self.columns.spread(np.arange(num_rows, dtype=np.int32))[order]
        offsets = lengths_to_offsets(
            np.bincount(self.columns.values, minlength=self.width)
        )
        return SparseRows(
            Ragged(row_indices, offsets),
            num_rows,
            None if self.weights is None else self.weights[order],
        )

    def times(self, vector: np.ndarray, pool: Executor) -> np.ndarray:
        """Multiply by a vector. Each row is summed by one thread, so the result is independent of the thread count."""
        offsets = self.columns.offsets
        totals = np.zeros(len(self.columns), vector.dtype)

        def sum_rows(start: int, end: int) -> None:
            entries = slice(offsets[start], offsets[end])
            non_empty = np.diff(offsets[start : end + 1]) > 0
            terms = vector.take(self.columns.values[entries])
            if self.weights is not None:
                terms *= self.weights[entries]
            totals[start:end][non_empty] = np.add.reduceat(
                terms, offsets[start:end][non_empty] - offsets[start]
            )

        boundaries = np.unique(
            [
                *np.searchsorted(offsets, np.arange(0, offsets[-1], _BLOCK_ENTRIES)),
                len(totals),
            ]
        )
        list(pool.map(sum_rows, boundaries[:-1], boundaries[1:]))
        return totals


class SparseBags:
    """A text-by-subword matrix stored as a product of sparse ``factors``, with per-column ``scales``.

    Supports left and right multiplication by a vector with ``@``, like a NumPy array.
    """

    # Make NumPy defer ``vector @ bags`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(
        self, factors: Sequence[SparseRows], scales: np.ndarray | float = 1.0
    ) -> None:
        self.shape = len(factors[0].columns), factors[-1].width
        self._factors = factors
        self._transposed = [factor.transposed() for factor in factors]
        self._scales = scales

    def __matmul__(self, subword_vector: np.ndarray) -> np.ndarray:
        return _multiply_chain(subword_vector * self._scales, self._factors[::-1])

    def __rmatmul__(self, text_vector: np.ndarray) -> np.ndarray:
        return _multiply_chain(text_vector, self._transposed) * self._scales


def train_jointly(
    bags: np.ndarray | SparseBags, labels: np.ndarray, embedding_dim: int
) -> list[np.ndarray]:
    """Fit and return the embeddings, output weights and bias of ``softmax(bags @ embeddings @ output + bias)``.

    The loss weights both classes equally, regardless of class imbalance. Training is deterministic.
    """
    rng = np.random.default_rng(0)
    initial_values = (
        rng.normal(0, 0.01, (bags.shape[1], embedding_dim)),
        rng.normal(0, 0.3, (embedding_dim, 2)),
        np.zeros(2),
    )
    parameters = [values.astype(np.float32, order="F") for values in initial_values]
    if 0 in bags.shape:
        return parameters
    first_moments, second_moments = (
        [np.zeros_like(values) for values in parameters] for _ in range(2)
    )
    with ThreadPoolExecutor(_THREADS) as pool:
        for step in range(1, _STEPS + 1):
            for arrays in zip(
                parameters,
                compute_gradients(bags, labels, *parameters),
                first_moments,
                second_moments,
            ):
                list(
                    pool.map(
                        partial(_apply_adam_step, step),
                        *(np.atleast_2d(array.T) for array in arrays)
                    )
                )
    return parameters


def compute_gradients(
    bags: np.ndarray | SparseBags,
    labels: np.ndarray,
    embeddings: np.ndarray,
    output: np.ndarray,
    bias: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradients of the class-balanced cross-entropy loss with weight decay."""
    # The two classes' errors differ only in sign, so one left and one right vector product with the bags suffice.
    signs = np.array([-1, 1], output.dtype)
    log_odds = bags @ np.einsum("sd,d->s", embeddings, output @ signs) + bias @ signs
    errors = (
        (0.5 + 0.5 * np.tanh(log_odds / 2) - labels) * 0.5 / np.bincount(labels)[labels]
    )
    subword_errors = (errors @ bags).astype(embeddings.dtype)
    return [
        np.outer(output @ signs, subword_errors).T + WEIGHT_DECAY * embeddings,
        np.outer(np.einsum("s,sd->d", subword_errors, embeddings), signs)
        + WEIGHT_DECAY * output,
        errors.sum() * signs,
    ]


def _apply_adam_step(
    step: int,
    values: np.ndarray,
    gradient: np.ndarray,
    mean: np.ndarray,
    square: np.ndarray,
) -> None:
    """Apply one Adam update in place to ``values`` and the moment estimates ``mean`` and ``square``."""
    learning_rate = _LEARNING_RATE * (1 - step / (_STEPS + 1))
    mean += (1 - _MOMENTUM) * (gradient - mean)
    square += (1 - _SQUARE_MOMENTUM) * (gradient**2 - square)
    denominator = np.sqrt(square / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
    values -= learning_rate / (1 - _MOMENTUM**step) * mean / denominator


def _multiply_chain(vector: np.ndarray, matrices: Sequence[SparseRows]) -> np.ndarray:
    with ThreadPoolExecutor(_THREADS) as pool:
        for matrix in matrices:
            vector = matrix.times(vector.astype(np.float32, copy=False), pool)
    return vector
