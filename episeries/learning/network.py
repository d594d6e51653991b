"""Forward and backward passes for one mini-batch: stacked LSTMs (Hochreiter and Schmidhuber, 1997), then dense layers.

MLlib has no recurrent model, so this is the only component implemented in NumPy. All weights are stored in a single
flat vector, which Spark broadcasts and averages. Internally, arrays use a (step, unit, sample) layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of float32 values in a cache line, and in the widest SIMD register.
_LINE = 16

# Above this many multiplications, OpenBLAS copies both matmul operands. Smaller products are computed in place.
_SMALL_PRODUCT = 10**6

# Products with a larger inner dimension use a single matmul call, which does its own cache blocking.
_LONGEST_SUM = 256

# Accumulate each time step's gradient in groups of this many blocks, while they are still in the cache.
_CACHED_BLOCKS = 4


@dataclass(frozen=True)
class NetworkArchitecture:
    """LSTM layers, ReLU layers and a linear output. ``dropout`` has one rate per layer, applied to its input."""

    inputs: int
    lstm_units: tuple[int, ...]
    dense_units: tuple[int, ...]
    outputs: int
    dropout: tuple[float, ...]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return Glorot-uniform weights and zero biases, except for forget gate biases, which are set to 1."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        for matrix in self.matrices(weights):
            limit = np.sqrt(6 / sum(matrix.shape))
            matrix[:, :-1] = rng.uniform(-limit, limit, matrix[:, :-1].shape)
        for matrix, units in zip(self.matrices(weights), self.lstm_units):
            matrix[2 * units : 3 * units, -1] = 1
        return weights

    def matrices(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of a flat vector as one matrix per layer, with the bias in the last column."""
        shapes = self._shapes()
        segments = np.split(
            vector, np.cumsum([rows * columns for rows, columns in shapes])
        )
        return [segment.reshape(shape) for segment, shape in zip(segments, shapes)]

    def _shapes(self) -> list[tuple[int, int]]:
        widths = (self.inputs, *self.lstm_units, *self.dense_units, self.outputs)
        return [
            (
                (4 * units, input_size + units + 1)
                if depth < len(self.lstm_units)
                else (units, input_size + 1)
            )
            for depth, (input_size, units) in enumerate(zip(widths, widths[1:]))
        ]


class LayerStack:
    """Network layers backed by a weight vector, which may be updated in place between mini-batches.

    If ``learns`` is false, each time step overwrites the previous step's gates, so ``backward`` cannot be used.
    """

    def __init__(
        self, network: NetworkArchitecture, weights: np.ndarray, learns: bool = True
    ) -> None:
        self._dropout = network.dropout
        self._gradient = allocate_aligned(len(weights), weights.dtype)
        layer_params = list(
            zip(network.matrices(weights), network.matrices(self._gradient))
        )
        num_lstm_layers = len(network.lstm_units)
        self._layers = [
            (
                _LstmLayer(
                    *params,
                    lowest=depth == 1,
                    last_only=depth == num_lstm_layers,
                    learns=learns,
                )
                if depth <= num_lstm_layers
                else _DenseLayer(*params, relu=depth < len(layer_params))
            )
            for depth, params in enumerate(layer_params, start=1)
        ]
        self._masks: dict[int, np.ndarray] = {}

    def forward(
        self, x: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        """Map (sample, step, feature) to (sample, output). Dropout is applied only if ``rng`` is given."""
        activations, self._masks = x.transpose(1, 2, 0), {}
        for depth, (layer, rate) in enumerate(
            zip(self._layers, self._dropout, strict=True)
        ):
            if rng is not None and rate:
                self._masks[depth] = (
                    rng.random(activations.shape[-2:]) >= rate
                ).astype(activations.dtype) / (1 - rate)
            activations = layer.forward(activations, self._masks.get(depth))
        return activations.T

    def backward(self, output_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the last ``forward`` call's outputs and return the weight gradient."""
        upstream = output_gradient.T
        for depth in reversed(range(len(self._layers))):
            upstream = self._layers[depth].backward(upstream)
            if depth and depth in self._masks:
                upstream *= self._masks[depth]
        return self._gradient


class _DenseLayer:
    def __init__(self, matrix: np.ndarray, gradient: np.ndarray, relu: bool) -> None:
        self._weights = matrix[:, :-1]
        self._bias = matrix[:, -1:]
        self._relu = relu
        self._d_weights = gradient[:, :-1]
        self._d_bias = gradient[:, -1]

    def forward(self, x: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
        self._x = x if mask is None else x * mask
        self._y = self._weights @ self._x + self._bias
        return np.maximum(self._y, 0) if self._relu else self._y

    def backward(self, upstream: np.ndarray) -> np.ndarray:
        if self._relu:
            upstream = upstream * (self._y > 0)
        self._d_weights[:], self._d_bias[:] = upstream @ self._x.T, np.add.reduce(
            upstream, 1
        )
        return self._weights.T @ upstream


class _LstmLayer:
    """An LSTM layer whose weight rows are ordered as output gate, input gate, forget gate and cell candidate.

    Allocating or even slicing the small per-step arrays would cost as much as filling them, so each step operates
    in place on views that are built once per mini-batch shape.
    """

    def __init__(
        self,
        matrix: np.ndarray,
        gradient: np.ndarray,
        lowest: bool,
        last_only: bool,
        learns: bool,
    ) -> None:
        self._matrix = matrix
        self._gradient = gradient
        self._lowest = lowest
        self._last_only = last_only
        self._units = len(matrix) // 4
        self._learns = learns
        self._one = np.array(1, matrix.dtype)
        self._half = np.array(0.5, matrix.dtype)
        self._memory: dict[str, np.ndarray] = {}
        self._shape: tuple[int, ...] = ()

    def forward(self, x: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
        if x.shape != self._shape:
            self._shape, self._backward_steps = x.shape, []
            self._cut_forward_views()
        add = np.add
        multiply = np.multiply
        tanh = np.tanh
        one = self._one
        half = self._half
        gate_rows = (
            3 * self._units
        )  # Compute the sigmoid as (1 + tanh(z / 2)) / 2 to avoid overflow
        multiply(self._matrix[:gate_rows], half, self._halved[:gate_rows])
        self._halved[gate_rows:], self._inputs[:], self._gates[0][4] = (
            self._matrix[gate_rows:],
            x,
            0,
        )
        if mask is not None:
            self._inputs *= mask
        blocks, cell_terms, (input_term, forget_term) = (
            self._halved_blocks,
            self._shares,
            self._shares,
        )
        matmul_fn = _select_matmul(blocks, self._shape[-1])
        for (
            concat,
            gates,
            sigmoids,
            output_gate,
            input_forget,
            candidate_cell,
            cell,
            tanh_cell,
            hidden,
        ) in self._steps:
            tanh(matmul_fn(blocks, concat, gates), gates)
            multiply(add(sigmoids, one, sigmoids), half, sigmoids)
            multiply(input_forget, candidate_cell, cell_terms)
            multiply(
                output_gate, tanh(add(forget_term, input_term, cell), tanh_cell), hidden
            )
        return self._outputs[-1] if self._last_only else self._outputs

    def backward(self, upstream: np.ndarray) -> np.ndarray | None:
        """Compute the weight gradient in place and return the input gradient, or None for the first layer."""
        if not self._backward_steps:
            self._cut_backward_views()
        add = np.add
        multiply = np.multiply
        subtract = np.subtract
        matmul = np.matmul
        terms, d_gates, ((weights_t, d_first), *other_parts) = (
            self._terms,
            self._d_gates,
            self._parts,
        )
        output_term, _, _, candidate_term, d_cell, scratch = terms
        gate_terms = terms[:4].reshape(d_gates.shape)
        input_forget_terms = terms[1:3]
        candidate_cell_terms = terms[3:5]
        d_candidate = d_gates[-self._units :]
        d_step = self._d_step
        matmul_fn = _select_matmul(d_step, self._shape[-1])
        d_hidden = upstream if self._last_only else 0
        d_cell[:], self._by_sample[:], last_step = (
            0,
            self._joined[:-1].mT,
            len(self._steps) - 1,
        )
        for (
            step,
            gates,
            gate_views,
            candidate_cell,
            tanh_cell,
            concat_t,
            d_concat,
            d_prev,
        ) in self._backward_steps:
            output_gate, input_gate, forget_gate, candidate = gate_views
            if not self._last_only:
                d_hidden = add(d_hidden, upstream[step], scratch)
            add(d_cell, multiply(d_hidden, output_gate, scratch), d_cell)
            multiply(scratch, tanh_cell, output_term)
            subtract(d_cell, multiply(output_term, tanh_cell, scratch), d_cell)
            multiply(d_cell, input_gate, candidate_term)
            multiply(d_cell, forget_gate, d_cell)
            multiply(candidate_cell_terms, candidate_cell, input_forget_terms)
            # The derivative is (1 - y) y for the sigmoid gates and (1 - y) (1 + y) for the tanh candidate.
            multiply(subtract(self._one, gates, d_gates), gate_terms, d_gates)
            add(d_candidate, multiply(d_candidate, candidate, scratch), d_candidate)
            for d_blocks, d_sum in self._sums:
                if step == last_step:
                    matmul_fn(d_blocks, concat_t, d_sum)
                else:
                    add(d_sum, matmul_fn(d_blocks, concat_t, d_step), d_sum)
            if step or not self._lowest:
                matmul(weights_t, d_first, d_concat)
                for part in other_parts:
                    add(d_concat, matmul(*part, self._d_part), d_concat)
            d_hidden = d_prev
        self._gradient[:] = self._d_matrix[:, : self._matrix.shape[1]]
        return None if self._lowest else self._d_inputs

    def _cut_forward_views(self) -> None:
        (steps, width, size), units = self._shape, self._units
        concat = self._joined = self._buffer(
            "joined", steps + 1, width + units + 1, size
        )  # Input, previous output, 1
        gates = self._gates = self._trace(
            "gates", steps + 1, 5, units, size
        )  # Gates, then the previous cell state
        self._squashed = self._trace("squashed", steps, units, size)
        self._halved, self._shares = self._buffer(
            "halved", *self._matrix.shape
        ), self._buffer("shares", 2, units, size)
        self._inputs, self._outputs = concat[:-1, :width], concat[1:, width:-1]
        concat[0, width:-1], concat[:, -1] = 0, 1
        num_blocks = (
            4 if size % _LINE else _block_count(4 * units, width + units + 1, size)
        )
        self._halved_blocks = _split_row_blocks(self._halved, num_blocks)
        self._steps = [
            (
                inputs,
                _split_row_blocks(curr[:4], num_blocks),
                curr[:3],
                curr[0],
                curr[1:3],
                curr[3:],
                nxt[4],
                tanh_cell,
                hidden,
            )
            for inputs, curr, nxt, tanh_cell, hidden in zip(
                concat, gates, gates[1:], self._squashed, self._outputs
            )
        ]

    def _cut_backward_views(self) -> None:
        (steps, width, size), units, (rows, columns) = (
            self._shape,
            self._units,
            self._matrix.shape,
        )
        self._terms, self._d_gates = self._buffer(
            "terms", 6, units, size
        ), self._buffer("d_gates", rows, size)

        padded_cols = columns + (
            -columns % _LINE if rows * size * columns > _SMALL_PRODUCT else 0
        )
        num_blocks = _block_count(rows, size, padded_cols)
        group_size, self._d_matrix = min(num_blocks, _CACHED_BLOCKS), self._buffer(
            "d_matrix", rows, padded_cols
        )
        self._d_step = _split_row_blocks(
            self._buffer("d_step", rows // num_blocks * group_size, padded_cols),
            group_size,
        )
        groups = zip(
            np.split(self._d_gates, num_blocks // group_size),
            np.split(self._d_matrix, num_blocks // group_size),
        )
        self._sums = [
            (
                _split_row_blocks(d_gates, group_size),
                _split_row_blocks(d_sum, group_size),
            )
            for d_gates, d_sum in groups
        ]
        concat_t = self._buffer("by_sample", steps, size, padded_cols)
        self._by_sample, concat_t[..., columns:] = concat_t[..., :columns], 0

        grad_rows = (
            slice(None) if size % _LINE else slice(width if self._lowest else 0, -1)
        )
        # A single matmul would also split an inner dimension of this size in half, so rounding is identical.
        num_parts = 2 if rows == 2 * _LONGEST_SUM and not size % _LINE else 1
        weights_t = self._matrix.T[grad_rows]
        num_blocks = _block_count(len(weights_t), rows // num_parts, size)
        operands = zip(
            np.split(weights_t, num_parts, axis=1), np.split(self._d_gates, num_parts)
        )
        self._parts = [
            (_split_row_blocks(weights, num_blocks), d_gates)
            for weights, d_gates in operands
        ]
        self._d_part = _split_row_blocks(
            self._buffer("d_part", len(weights_t), size), num_blocks
        )
        d_concat = self._buffer("d_joined", steps, columns, size)
        self._d_inputs = d_concat[:, :width]
        for step in reversed(range(steps)):
            gates = self._gates[step]
            d_inputs = d_concat[0 if self._lowest else step]
            saved = (
                gates[:4].reshape(rows, size),
                tuple(gates[:4]),
                gates[3:],
                self._squashed[step],
                concat_t[step],
            )
            self._backward_steps.append(
                (
                    step,
                    *saved,
                    _split_row_blocks(d_inputs[grad_rows], num_blocks),
                    d_inputs[width:-1],
                )
            )

    def _trace(self, name: str, steps: int, *shape: int) -> list[np.ndarray]:
        """Return one array per time step. All steps share a single array if gradients are not needed."""
        return (
            list(self._buffer(name, steps, *shape))
            if self._learns
            else [self._buffer(name, *shape)] * steps
        )

    def _buffer(self, name: str, *shape: int) -> np.ndarray:
        """Return a named buffer that is reused across mini-batches."""
        length = math.prod(shape)
        if len(self._memory.get(name, ())) < length:
            self._memory[name] = allocate_aligned(length, self._matrix.dtype)
        return self._memory[name][:length].reshape(shape)


def allocate_aligned(length: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized vector. Arrow aligns it to a cache line, which speeds up SIMD loads."""
    return np.frombuffer(pa.allocate_buffer(length * dtype.itemsize), dtype)


def _block_count(rows: int, inner_dim: int, columns: int) -> int:
    """Return how many equal row blocks to split a matmul into so that each fits within ``_SMALL_PRODUCT``."""
    count = 1
    if inner_dim <= _LONGEST_SUM and not columns % _LINE:
        while rows * inner_dim * columns > count * _SMALL_PRODUCT and not rows % (
            2 * count
        ):
            count *= 2
    return count


def _split_row_blocks(rows: np.ndarray, count: int) -> np.ndarray:
    """Split rows into a stack of ``count`` matrices, or return a single matrix if ``count`` is 1."""
    blocks = rows.reshape(count, -1, rows.shape[-1])
    return blocks if count > 1 else blocks[0]


def _select_matmul(weights: np.ndarray, batch_size: int) -> Callable[..., np.ndarray]:
    """Select the matmul function for an operand or output shaped like ``weights``.

    ``dot`` has lower call overhead, which matters for a single small product.
    """
    use_dot = (
        weights.ndim == 2
        and not batch_size % _LINE
        and weights.size * batch_size <= _SMALL_PRODUCT
    )
    return np.ndarray.dot if use_dot else np.matmul
