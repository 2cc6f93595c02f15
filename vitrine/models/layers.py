"""Layers and optimizer for training on a single shard. Each layer returns its output and a backward function."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np

from vitrine.functions.matrices import unique_with_inverse, sum_rows_by_group

# Takes a layer's output gradient, accumulates its parameter gradients, and returns its input gradient.
Backward = Callable[[np.ndarray], np.ndarray | None]

_ADAM_BETAS = (0.9, 0.99)
_ADAGRAD_INITIAL_ACCUMULATOR = 0.1


def random_matrix(
    rng: np.random.Generator, output_dim: int, input_dim: int, std: float
) -> np.ndarray:
    """Return normally distributed weights of shape (output_dim, input_dim)."""
    return rng.standard_normal((output_dim, input_dim), np.float32) * np.float32(std)


def dropout_mask(
    rng: np.random.Generator | None, shape: tuple[int, ...], rate: float
) -> np.ndarray:
    """Return an inverted dropout mask, scaled to preserve the mean. Dropout is disabled if ``rng`` is None."""
    if rng is None or rate == 0:
        return np.ones(1, np.float32)
    return (rng.random(shape, np.float32) >= rate) / np.float32(1 - rate)


def l2_normalize(inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Scale each row to unit L2 norm."""
    norms = np.linalg.norm(inputs, axis=1, keepdims=True)
    norms[norms == 0] = 1
    outputs = inputs / norms
    return (
        outputs,
        lambda gradient: (
            gradient - outputs * (gradient * outputs).sum(1, keepdims=True)
        )
        / norms,
    )


class Parameters:
    """A task-local copy of the dense weights and the required embedding rows.

    The last row of every embedding table is fixed at zero, so index -1 represents an out-of-vocabulary value.
    """

    def __init__(self, weights: dict[str, np.ndarray], tables: dict[str, np.ndarray]):
        self.weights, self.tables = weights, tables
        self.gradients: dict[str, np.ndarray] = {}
        self.row_gradients: dict[str, list[tuple[np.ndarray, np.ndarray]]] = (
            defaultdict(list)
        )

    def record(self, name: str, gradient: np.ndarray) -> None:
        """Accumulate the gradient of a dense weight."""
        self.gradients[name] = (
            self.gradients[name] + gradient if name in self.gradients else gradient
        )

    def dense(
        self,
        name: str,
        inputs: np.ndarray,
        relu: bool = False,
        learned: int | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """Apply a fully connected layer, adding a bias if the weights include ``<name>_bias``.

        Set ``learned`` to backpropagate to only that many leading input columns, when the rest are constants.
        """
        matrix = self.weights[name]
        bias_name = f"{name}_bias"
        outputs = inputs @ matrix.T
        if bias_name in self.weights:
            outputs += self.weights[bias_name]
        if relu:
            np.maximum(outputs, 0, out=outputs)

        def backward(gradient: np.ndarray) -> np.ndarray:
            gradient = gradient * (outputs > 0) if relu else gradient
            self.record(name, gradient.T @ inputs)
            if bias_name in self.weights:
                self.record(bias_name, gradient.sum(axis=0))
            return gradient @ matrix[:, :learned]

        return outputs, backward

    def embed(self, feature: str, indices: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Look up rows in a feature's embedding table."""
        embeddings = self.tables[feature].take(indices, axis=0)
        return embeddings, lambda gradient: self.row_gradients[feature].append(
            (indices, gradient)
        )


class Optimizer:
    """Adam for dense weights, and row-wise Adagrad for embeddings so that each step updates only the rows it used."""

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        dense_rate: float,
        embedding_rate: float,
        shrinkage: float,
    ):
        self._dense_rate = dense_rate
        self._embedding_rate = embedding_rate
        self._shrinkage = shrinkage
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }
        self._steps = 0

    def begin_shard(self, parameters: Parameters) -> None:
        """Switch to a new shard's parameters, resetting the Adagrad accumulators but keeping the Adam moments."""
        self._parameters = parameters
        self._squares = {
            name: np.full(len(table), _ADAGRAD_INITIAL_ACCUMULATOR)
            for name, table in parameters.tables.items()
        }

    def evidence(self, feature: str) -> np.ndarray:
        """Return each embedding row's weight for averaging across replicas (Agarwal et al., JMLR 2014).

        The weight is the row's Adagrad denominator, so the averaged update follows the sum of the replicas'
        gradients. Rows that received no gradient have weight 0.
        """
        squared_sums = self._squares[feature]
        return np.where(
            squared_sums > _ADAGRAD_INITIAL_ACCUMULATOR, np.sqrt(squared_sums), 0
        ).astype(np.float32)

    def step(self) -> None:
        """Apply and clear the accumulated gradients."""
        parameters, (beta1, beta2) = self._parameters, _ADAM_BETAS
        self._steps += 1
        step_size = (
            self._dense_rate
            * (1 - beta2**self._steps) ** 0.5
            / (1 - beta1**self._steps)
        )
        for name, gradient in parameters.gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            parameters.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )

        for feature, sparse_gradients in parameters.row_gradients.items():
            table = parameters.tables[feature]
            indices, gradients = map(np.concatenate, zip(*sparse_gradients))
            row_ids, group_ids = unique_with_inverse(indices, len(table))
            embeddings = table.take(row_ids, axis=0)
            gradient = (
                sum_rows_by_group(gradients, group_ids, len(row_ids))
                + self._shrinkage * embeddings
            )
            squared_sums = self._squares[feature][row_ids] = self._squares[feature][
                row_ids
            ] + (gradient * gradient).mean(axis=1)
            table[row_ids] = (
                embeddings
                - gradient * (self._embedding_rate / np.sqrt(squared_sums))[:, None]
            )
            table[-1] = 0
        parameters.gradients.clear()
        parameters.row_gradients.clear()
