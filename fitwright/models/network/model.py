"""Feed-forward neural network with a forward pass, backpropagation and Parquet persistence."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from fitwright.functions.columns import ColumnOrName
from fitwright.operators.blocks import matrix_to_vectors, vectors_to_matrix
from fitwright.sources.tables import small_table

Activation = Literal["sigmoid", "tanh"]

NETWORK_SCHEMA = "layers array<int>, activation string, parameters array<double>"

# (function, derivative) pairs, with each derivative expressed in terms of the function's output.
# The sigmoid is computed via tanh to avoid overflow.
_ACTIVATIONS = {
    "sigmoid": (lambda x: 0.5 + 0.5 * np.tanh(0.5 * x), lambda y: y - y * y),
    "tanh": (np.tanh, lambda y: 1 - y * y),
}


@dataclass(frozen=True)
class Network:
    """A fully connected network that uses the same activation function in every layer.

    `layers` lists the layer sizes from input to output. `parameters` concatenates the flattened weight
    matrices. Each matrix has one column per unit, with the biases in the first row followed by one row
    per unit of the previous layer. A 2-D `parameters` array represents a batch of networks with the
    same architecture, one per row, which are evaluated together.
    """

    layers: tuple[int, ...]
    activation: Activation
    parameters: np.ndarray

    @classmethod
    def random(cls, layers: Sequence[int], activation: Activation, seed: int) -> Self:
        """Create a network with Glorot uniform initialisation to keep variance stable (Glorot and Bengio 2010)."""
        rng = np.random.default_rng(seed)
        gain = 2 if activation == "sigmoid" else 1
        weights = [
            rng.uniform(-gain, gain, (fan_in + 1) * fan_out)
            * np.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(layers)
        ]
        return cls(tuple(layers), activation, np.concatenate(weights))

    @classmethod
    def from_formula(
        cls,
        layers: Sequence[int],
        activation: Activation,
        weight_fn: Callable[[int, int, int], float],
    ) -> Self:
        """Create a network from `weight_fn(layer, source, unit)`. Indices are 1-based, and source 0 is the bias."""
        weights = [
            weight_fn(layer, source, unit)
            for layer, (fan_in, fan_out) in enumerate(pairwise(layers), 1)
            for source in range(fan_in + 1)
            for unit in range(1, fan_out + 1)
        ]
        return cls(tuple(layers), activation, np.array(weights))

    def with_parameters(self, parameters: np.ndarray) -> Self:
        """Return a network with the same architecture and the given parameters."""
        return replace(self, parameters=parameters)

    @cached_property
    def weights(self) -> list[np.ndarray]:
        """The weight matrix of each layer, as a view of `parameters`."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.layers)]
        parts = np.split(
            self.parameters,
            np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes]),
            axis=-1,
        )
        return [
            part.reshape(*part.shape[:-1], *shape) for part, shape in zip(parts, shapes)
        ]

    def signals(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on an input matrix and return every layer's activations, from inputs to outputs."""
        activation_fn = _ACTIVATIONS[self.activation][0]
        activations = [inputs]
        for weights in self.weights:
            activations.append(
                activation_fn(
                    activations[-1] @ weights[..., 1:, :] + weights[..., :1, :]
                )
            )
        return activations

    def error(self, samples: np.ndarray) -> np.ndarray:
        """Return half the sum of squared errors. Each sample row holds the inputs followed by the targets."""
        n_inputs = self.layers[0]
        return _half_sum_of_squares(
            self.signals(samples[:, :n_inputs])[-1] - samples[:, n_inputs:]
        )

    def backpropagate(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of `error`, in the same layout as `parameters`, and the error itself."""
        derivative = _ACTIVATIONS[self.activation][1]
        n_inputs = self.layers[0]
        activations = self.signals(samples[:, :n_inputs])
        delta = activations[-1] - samples[:, n_inputs:]
        error, grads = _half_sum_of_squares(delta), []
        bias_input = np.ones(len(samples), delta.dtype)
        for layer in reversed(range(len(self.weights))):
            delta *= derivative(activations[layer + 1])
            grads[:0] = bias_input @ delta, (activations[layer].mT @ delta).reshape(
                *delta.shape[:-2], -1
            )
            if layer:
                delta = delta @ self.weights[layer][..., 1:, :].mT
        return np.concatenate(grads, axis=-1), error

    def outputs(self, inputs: ColumnOrName) -> Column:
        """Return a column of output vectors for an array column of inputs. A null array yields null."""

        def forward(vectors: pa.Array) -> pa.Array:
            valid_vectors = vectors.drop_null()
            matrix = (
                vectors_to_matrix(valid_vectors)
                if len(valid_vectors)
                else np.empty((0, self.layers[0]))
            )
            is_valid = vectors.is_valid()
            output_indices = np.cumsum(is_valid.to_numpy(zero_copy_only=False)) - 1
            outputs = matrix_to_vectors(self.signals(matrix)[-1])
            return outputs.take(pc.if_else(is_valid, output_indices, None))

        return arrow_udf(forward, "array<double>")(inputs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the layer sizes, activation and parameters."""
        return small_table(
            spark, [(self.layers, self.activation, self.parameters)], NETWORK_SCHEMA
        )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialise a network from a row with the columns produced by `to_table`."""
        return cls(tuple(row.layers), row.activation, np.array(row.parameters))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network as Parquet to a new directory."""
        self.to_table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a network written by `save`."""
        return cls.from_row(spark.read.schema(NETWORK_SCHEMA).parquet(path).first())


def _half_sum_of_squares(residuals: np.ndarray) -> np.ndarray:
    return np.einsum("...ij,...ij->...", residuals, residuals) / 2
