"""Vectorised training and evaluation of many small networks.

For one mini-batch through one small network, NumPy call overhead exceeds the cost of the arithmetic. This module
concatenates the units of several networks and stacks their per-shard replicas, so that one call processes them
all. Each replica keeps its own weights and gets the same batches and updates as it would if trained separately.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise

import numpy as np

from fitwright.models.network.model import Network

# Approximate limits on the weights trained and the activations evaluated at once, chosen to fit the CPU cache.
MAX_STACKED_WEIGHTS = 50_000
_ACTIVATIONS_PER_BATCH = 2**17

# Each activation function can be written as `shift + scale * tanh(scale * x)`.
_SHIFT_AND_SCALE = {"sigmoid": (0.5, 0.5), "tanh": (0.0, 1.0)}


class NetworkStack:
    """Per-shard float32 replicas of a group of networks with the same depth and activation.

    Each row of `parameters` holds one shard's weights, packed by `arranged` and unpacked by `separated`.
    """

    def __init__(
        self, networks: Sequence[Network], shards: Sequence[np.ndarray], batch_size: int
    ):
        self.networks = networks
        self.shards = sorted(shards, key=len, reverse=True)
        self.lengths = np.array([len(shard) for shard in self.shards])
        self.ends = np.cumsum([len(net.parameters) for net in networks])
        param_indices = np.split(np.arange(self.ends[-1]), self.ends[:-1])
        first_layer, *later_layers = zip(
            *(
                net.with_parameters(idx).weights
                for net, idx in zip(networks, param_indices)
            )
        )
        # The first layers are concatenated into one matrix, with the biases in the last row. Each later layer has
        # one row of all its biases, plus a stack of matrices per group of consecutive networks with the same shape.
        layout = [[np.roll(np.hstack(first_layer), -1, axis=0)]]
        for layer in later_layers:
            stacks = (
                np.stack([matrix[1:] for matrix in group])
                for _, group in groupby(layer, np.shape)
            )
            layout.append([np.hstack([matrix[:1] for matrix in layer]), *stacks])
        self.order = np.concatenate(
            [part.ravel() for layer in layout for part in layer]
        )
        self.parameters = self.arranged([net.parameters for net in networks])
        self.gradient = np.empty_like(self.parameters)
        self.weights, self.slopes = _build_layout_views(
            self.parameters, layout
        ), _build_layout_views(self.gradient, layout)

        self.batch_rows = min(batch_size, int(self.lengths[0]))
        shapes = [(len(shards), self.batch_rows, layer[0].shape[1]) for layer in layout]
        self.signals, self.blames, self.spares = (
            [np.empty(shape, np.float32) for shape in shapes] for _ in range(3)
        )
        self.links = [self._links(layer) for layer in range(1, len(layout))]

    def arranged(self, values: Sequence[np.ndarray | float]) -> np.ndarray:
        """Pack one scalar or per-weight array for each network into the layout of `parameters`."""
        expanded = [
            np.broadcast_to(value, net.parameters.shape)
            for value, net in zip(values, self.networks)
        ]
        return np.tile(
            np.concatenate(expanded)[self.order].astype(np.float32),
            (len(self.shards), 1),
        )

    def separated(self, rows: np.ndarray) -> list[np.ndarray]:
        """Unpack rows in the layout of `parameters` into one array per network, in its original parameter order."""
        return np.split(rows.take(self.order.argsort(), axis=1), self.ends[:-1], axis=1)

    def train(
        self,
        velocities: Sequence,
        learning_rates: Sequence[float],
        momenta: Sequence[float],
        epochs: int,
        seed: Sequence[int],
    ) -> list[np.ndarray]:
        """Train all replicas using mini-batch SGD with momentum.

        Returns one array per network, with a row of weights for each epoch followed by the final velocity.
        Values are summed over the shards, weighted by row count.
        """
        velocity, learning_rate, momentum = map(
            self.arranged, (velocities, learning_rates, momenta)
        )
        rate_per_row = cache(
            lambda *sizes: learning_rate[: len(sizes)]
            / np.float32(sizes)[:, np.newaxis]
        )
        # Split each shard into near-equal batches. Padding points to a trailing zero row, which adds no gradient.
        n_batches = -(-self.lengths // self.batch_rows)
        batch_index = np.arange(n_batches[0])[:, np.newaxis]
        batch_sizes = (
            self.lengths // n_batches + (batch_index < self.lengths % n_batches)
        ) * (batch_index < n_batches)
        is_valid = np.arange(self.batch_rows) < batch_sizes.T[..., np.newaxis]
        schedule = [
            (rate_per_row(*sizes[sizes > 0]), _group_by_size(sizes[sizes > 0]))
            for sizes in batch_sizes
        ]
        samples = np.pad(
            np.insert(np.vstack(self.shards), self.networks[0].layers[0], 1, axis=1),
            ((0, 1), (0, 0)),
        )
        target_columns = np.eye(samples.shape[1], dtype=np.float32)[
            :, -self.networks[0].layers[-1] :
        ]
        target_selector = np.tile(target_columns, len(self.networks))

        samplers = [
            (np.random.default_rng(seed), n, end - n)
            for n, end in zip(self.lengths, self.lengths.cumsum())
        ]
        row_indices = np.full(is_valid.shape, len(samples) - 1)
        trajectory = []
        for _ in range(epochs):
            row_indices[is_valid] = np.concatenate(
                [start + rng.permutation(n) for rng, n, start in samplers]
            )
            for rows, (step_size, size_groups) in zip(
                row_indices.swapaxes(0, 1), schedule
            ):
                self._backpropagate(
                    samples.take(rows, axis=0), target_selector, size_groups
                )
                n_active = len(step_size)
                update = self.gradient[:n_active]
                active_velocity = velocity[:n_active]
                update *= step_size
                active_velocity *= momentum[0]
                active_velocity -= update
                self.parameters[:n_active] += active_velocity
            trajectory.append(self.lengths @ self.parameters)
        return self.separated(np.array([*trajectory, self.lengths @ velocity]))

    def _links(self, layer: int) -> list[tuple[np.ndarray, ...]]:
        """Return views for each weight stack of a layer after the first.

        Each tuple holds the weights, the (weight, bias) gradients, the input activations and deltas, and the
        output activations and deltas.
        """

        def split_by_network(values: np.ndarray, axis: int) -> Iterator[np.ndarray]:
            ends = np.cumsum([stack.shape[1] * stack.shape[axis] for stack in stacks])
            for stack, part in zip(stacks, np.split(values, ends, axis=-1)):
                yield part.reshape(*part.shape[:2], stack.shape[1], -1).swapaxes(1, 2)

        stacks = self.weights[layer][1:]
        input_views = (
            split_by_network(values[layer - 1], -2)
            for values in (self.signals, self.blames)
        )
        output_views = (
            split_by_network(values[layer], -1)
            for values in (self.signals, self.blames)
        )
        grads = zip(self.slopes[layer][1:], split_by_network(self.slopes[layer][0], -1))
        return list(zip(stacks, grads, *input_views, *output_views))

    def _backpropagate(
        self,
        batches: np.ndarray,
        target_selector: np.ndarray,
        size_groups: list[tuple[slice, int]],
    ) -> None:
        """Compute `gradient` in place from rows of `[inputs, 1, targets]`. `size_groups` gives the unpadded batch sizes.

        BLAS rounding in vector products depends on the vector's length and strides. Single-unit layers are
        therefore computed from contiguous, unpadded copies so that the results match `Network.backpropagate`.
        """
        is_sigmoid = self.networks[0].activation == "sigmoid"
        inputs = batches[..., : self.networks[0].layers[0] + 1]
        np.matmul(inputs, self.weights[0][0], out=self.signals[0])
        for layer, activations in enumerate(self.signals):
            if layer:
                for weights, _, layer_in, _, layer_out, _ in self.links[layer - 1]:
                    if weights.shape[-1] > 1:
                        np.matmul(layer_in, weights, out=layer_out)
                        continue
                    for group, size in size_groups:
                        layer_out[group, :, :size] = (
                            layer_in[group, :, :size].copy() @ weights[group]
                        )
                activations += self.weights[layer][0]
            if is_sigmoid:
                activations *= 0.5
            np.tanh(activations, out=activations)
            if is_sigmoid:
                activations *= 0.5
                activations += 0.5

        residuals = np.matmul(batches, target_selector, out=self.blames[-1])
        np.subtract(self.signals[-1], residuals, out=residuals)
        min_size = min(size for _, size in size_groups)
        ones = np.ones(self.batch_rows, np.float32)
        residuals[:, min_size:] *= inputs[:, min_size:, -1:]
        for layer in reversed(range(len(self.signals))):
            activations = self.signals[layer]
            delta = self.blames[layer]
            squared = np.square(activations, out=self.spares[layer])
            delta *= np.subtract(activations if is_sigmoid else 1, squared, out=squared)
            if layer:
                np.matmul(ones, delta, out=self.slopes[layer][0][:, 0])
                for (
                    weights,
                    (weight_grads, bias_grads),
                    layer_in,
                    delta_in,
                    _,
                    delta_out,
                ) in self.links[layer - 1]:
                    if weights.shape[-1] > 1:
                        np.matmul(layer_in.mT, delta_out, out=weight_grads)
                        np.matmul(delta_out, weights.mT.copy(), out=delta_in)
                        continue
                    np.multiply(delta_out, weights.mT, out=delta_in)
                    for group, size in size_groups:
                        unpadded_delta = delta_out[group, :, :size].copy()
                        weight_grads[group] = (
                            layer_in[group, :, :size].copy().mT @ unpadded_delta
                        )
                        bias_grads[group, :, 0] = ones[:size] @ unpadded_delta
        np.matmul(inputs.mT, self.blames[0], out=self.slopes[0][0])


def _group_by_size(sizes: np.ndarray) -> list[tuple[slice, int]]:
    boundaries = [0, *np.flatnonzero(np.diff(sizes)) + 1, len(sizes)]
    return [
        (slice(start, end), int(sizes[start])) for start, end in pairwise(boundaries)
    ]


def _build_layout_views(
    rows: np.ndarray, layout: list[list[np.ndarray]]
) -> list[list[np.ndarray]]:
    """Split a matrix's columns into views shaped like the arrays in `layout`, keeping the leading row axis."""
    parts = iter(
        np.split(
            rows, np.cumsum([part.size for layer in layout for part in layer]), axis=1
        )
    )
    return [
        [next(parts).reshape(len(rows), *part.shape) for part in layer]
        for layer in layout
    ]


def compute_trajectory_errors(
    network: Network, trajectory: Sequence[np.ndarray], samples: np.ndarray
) -> np.ndarray:
    """Compute `network.error(samples)` in float64 for each parameter vector in `trajectory`.

    The activation's shift and scale are folded into the weights and targets, so each layer applies a plain tanh.
    """
    errors = np.zeros(len(trajectory))
    if not len(trajectory):
        return errors
    (shift, scale), n_inputs = _SHIFT_AND_SCALE[network.activation], network.layers[0]
    first_layer, *later_layers = (
        scale * np.ascontiguousarray(w.mT)
        for w in network.with_parameters(np.array(trajectory)).weights
    )
    later_layers = [
        (
            scale * w[..., 1:],
            w[..., :1] + shift * w[..., 1:].sum(axis=-1, keepdims=True),
        )
        for w in later_layers
    ]
    for batch in np.array_split(
        samples,
        math.ceil(len(samples) * first_layer[..., 0].size / _ACTIVATIONS_PER_BATCH),
    ):
        activations = first_layer @ np.ascontiguousarray(
            np.vstack([np.ones(len(batch)), batch[:, :n_inputs].T])
        )
        for weights, biases in later_layers:
            activations = weights @ np.tanh(activations, out=activations)
            activations += biases
        np.tanh(activations, out=activations)
        activations -= np.ascontiguousarray(batch[:, n_inputs:].T - shift) / scale
        residuals = activations.reshape(len(trajectory), -1)
        errors += np.vecdot(residuals, residuals)
    return errors * scale**2 / 2
