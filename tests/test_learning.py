"""Tests for the network's forward and backward passes and the training loop."""

from __future__ import annotations

import gc
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from episeries.learning.network import LayerStack, NetworkArchitecture
from episeries.learning.recipe import (
    MULTI_HORIZON_CONFIG,
    STATION_CONFIG,
    TrainingConfig,
)
from episeries.operators.scaling import Scaler
from episeries.operators.series import with_position
from episeries.operators.splits import tail_split
from tests.support import make_df, week

TINY_RECIPE = TrainingConfig(
    lookback=5,
    horizon=2,
    lstm_units=(6,),
    dense_units=(4,),
    dropout=(0.1, 0, 0),
    loss="mse",
    batch_size=32,
    epochs=3,
)
SCALER = Scaler(["cases"], [10.0], [5.0], rows=1)


@pytest.fixture(scope="module")
def series() -> DataFrame:
    rows = [
        (city, week(n), round(10 + 8 * math.sin(city + n / 3)))
        for city in range(20)
        for n in range(150 + city)
    ]
    return with_position(
        make_df("city_id bigint, date date, cases bigint", rows), "city_id"
    )


def test_gradients_match_finite_differences():
    network = NetworkArchitecture(3, (4, 3), (5,), 2, dropout=(0.2, 0.2, 0, 0.2))
    rng = np.random.default_rng(0)
    weights = network.initial_weights(1) + rng.normal(
        0, 0.1, len(network.initial_weights(1))
    )
    x = rng.normal(size=(6, 5, 3))

    def loss(params: np.ndarray) -> float:
        return (
            LayerStack(network, params).forward(x, np.random.default_rng(3)) ** 2
        ).sum()

    layers = LayerStack(network, weights)
    analytic_grad = layers.backward(2 * layers.forward(x, np.random.default_rng(3)))
    numeric_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(analytic_grad, numeric_grad, atol=1e-7)


def test_station_batch_matmuls_stay_within_small_matrix_limit(monkeypatch):
    network = STATION_CONFIG.network(12)
    multiply_counts = []
    original_matmul = np.matmul

    def matmul_spy(left, right, out):
        multiply_counts.append(math.prod(left.shape[-2:]) * right.shape[-1])
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    layers = LayerStack(network, network.initial_weights(1))
    layers.backward(
        layers.forward(
            np.ones(
                (STATION_CONFIG.batch_size, STATION_CONFIG.lookback, 12), np.float32
            )
        )
    )
    assert max(multiply_counts) <= 10**6


@pytest.mark.parametrize(
    ("recipe", "inputs"), [(STATION_CONFIG, 12), (MULTI_HORIZON_CONFIG, 42)]
)
def test_full_batch_gradient_equals_sum_of_uneven_sub_batch_gradients(recipe, inputs):
    network = recipe.network(inputs)
    layers = LayerStack(network, network.initial_weights(1).astype(np.float64))
    x = np.random.default_rng(0).normal(
        size=(recipe.batch_size, recipe.lookback, inputs)
    )
    head_grad, full_grad, tail_grad, rerun_grad = (
        layers.backward(layers.forward(batch)).copy() for batch in (x[:5], x, x[5:], x)
    )
    np.testing.assert_allclose(head_grad + tail_grad, full_grad, atol=1e-10)
    assert np.array_equal(rerun_grad, full_grad)


def test_multi_horizon_batch_matmuls_are_small_and_outputs_fit_in_cache(monkeypatch):
    network = MULTI_HORIZON_CONFIG.network(42)
    matmul_sizes = []
    original_matmul = np.matmul

    def matmul_spy(left, right, out):
        matmul_sizes.append((math.prod(left.shape[-2:]) * right.shape[-1], out.nbytes))
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    layers = LayerStack(network, network.initial_weights(1))
    layers.backward(
        layers.forward(
            np.ones(
                (MULTI_HORIZON_CONFIG.batch_size, MULTI_HORIZON_CONFIG.lookback, 42),
                np.float32,
            )
        )
    )
    max_multiply_count, max_output_bytes = map(max, zip(*matmul_sizes))
    assert max_multiply_count <= 10**6
    assert max_output_bytes <= 2**18
