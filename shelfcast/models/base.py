"""The learner and fitted model interfaces used by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

SEED = 42

# Takes one array for each of the twelve features and returns the predictions.
ArrayScorer = Callable[[Sequence[np.ndarray]], np.ndarray]


class Model(Protocol):
    """A fitted regression model shared by all series.

    Models that predict in Python also expose an `array_scorer`, which lets a task run all forecast
    steps in a single call.
    """

    def predict(self, df: DataFrame, output: str = "yhat") -> DataFrame:
        """Add an unclipped prediction column computed from the twelve feature columns."""


class Learner(Protocol):
    """A regression algorithm and its hyperparameters. `name` identifies it in the output tables."""

    name: str

    def fit(self, df: DataFrame) -> Model:
        """Fit a model of label `y` on the twelve features, or raise `NoTrainingRowsError`."""
