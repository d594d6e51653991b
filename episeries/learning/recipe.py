"""Training configurations and per-epoch results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from episeries.learning.network import NetworkArchitecture
from episeries.operators.splits import SEED


@dataclass(frozen=True)
class EpochResult:
    """Metrics for one epoch. Losses are in case units; ``stale`` counts the epochs since the best validation loss."""

    epoch: int
    train_loss: float
    val_loss: float | None
    stale: int
    learning_rate: float


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training schedule, both independent of the dataset size.

    Attributes:
        dropout: Dropout rate for each layer's input, including the output layer.
        batch_size: Samples per optimizer step.
        epochs: Maximum number of epochs. An epoch uses every training sample once.
        patience: Stop early after this many epochs without validation improvement, and keep the best weights.
        halving_patience: Halve the learning rate each time this many epochs pass without validation improvement.
    """

    lookback: int
    lstm_units: tuple[int, ...]
    dense_units: tuple[int, ...]
    dropout: tuple[float, ...]
    loss: Literal["mse", "mae"]
    batch_size: int
    epochs: int
    horizon: int = 1
    learning_rate: float = 1e-3
    patience: int | None = None
    halving_patience: int | None = None
    seed: int = SEED

    def network(self, num_features: int) -> NetworkArchitecture:
        return NetworkArchitecture(
            num_features,
            tuple(self.lstm_units),
            tuple(self.dense_units),
            self.horizon,
            tuple(self.dropout),
        )

    def sample_cost(self, num_features: int) -> int:
        """Return the number of multiplications per sample in the LSTM layers, which dominate the compute cost."""
        widths = (num_features, *self.lstm_units)
        return self.lookback * sum(
            4 * units * (input_size + units + 1)
            for input_size, units in pairwise(widths)
        )

    def stops_at(self, epoch: int, stale_epochs: int) -> bool:
        return epoch >= self.epochs or stale_epochs == self.patience

    def halves_at(self, stale_epochs: int) -> bool:
        return bool(
            self.halving_patience
            and stale_epochs
            and stale_epochs % self.halving_patience == 0
        )

    def rate_after(self, history: Sequence[EpochResult]) -> float:
        return self.learning_rate / 2 ** sum(
            self.halves_at(epoch.stale) for epoch in history
        )


# Preset configurations for the three standard models.
UNIVARIATE_CONFIG = TrainingConfig(
    lookback=12,
    lstm_units=(64,),
    dense_units=(32,),
    dropout=(0, 0, 0),
    loss="mse",
    batch_size=16,
    epochs=60,
)
STATION_CONFIG = TrainingConfig(
    lookback=8,
    lstm_units=(64, 32),
    dense_units=(16,),
    dropout=(0, 0.2, 0, 0),
    loss="mse",
    batch_size=64,
    epochs=200,
    patience=10,
)
MULTI_HORIZON_CONFIG = TrainingConfig(
    lookback=24,
    horizon=12,
    lstm_units=(128, 64),
    dense_units=(64,),
    dropout=(0.2, 0.2, 0, 0.2),
    loss="mae",
    batch_size=128,
    epochs=200,
    patience=10,
    halving_patience=5,
)
