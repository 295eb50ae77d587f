"""Exact ridge regression from one aggregation pass.

Spark aggregates the training table into means and co-moments per month. These can be merged over
any range of months, so one pass supports both a single fit and every rolling validation window.
Fitting then only requires solving a 12 by 12 linear system, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CALENDAR_FEATURES, FEATURES
from shelfcast.errors import NoTrainingRowsError

_VARIABLES = [*FEATURES, "y"]

# Calendar features are constant within a month, so their monthly co-moments are exactly zero.
_NON_CALENDAR_INDICES = [
    i for i, name in enumerate(_VARIABLES) if name not in CALENDAR_FEATURES
]
_INDEX_PAIRS = list(combinations_with_replacement(_NON_CALENDAR_INDICES, 2))


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred cross-products of the features followed by the label."""

    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        means = self.means + delta * (other.n_rows / n_rows)
        return Moments(n_rows, means, self.scatter + other.scatter + between_scatter)


def monthly_moments(df: DataFrame) -> dict[date, Moments]:
    """Compute the feature and label moments for each month, in chronological order."""
    mean_exprs = ", ".join(f"avg({name})" for name in _VARIABLES)
    product_exprs = ", ".join(
        f"sum({_VARIABLES[i]} * {_VARIABLES[j]})" for i, j in _INDEX_PAIRS
    )
    monthly_df = df.groupBy("month_start").agg(
        F.count("*"), F.expr(f"array({mean_exprs})"), F.expr(f"array({product_exprs})")
    )
    return {
        month: _build_centred_moments(*stats)
        for month, *stats in sorted(monthly_df.collect())
    }


def _build_centred_moments(
    n_rows: int, means: list[float], products: list[float]
) -> Moments:
    scatter = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    for (i, j), product in zip(_INDEX_PAIRS, products, strict=True):
        scatter[i, j] = scatter[j, i] = product - n_rows * means[i] * means[j]
    return Moments(n_rows, np.array(means), scatter)


def linear_prediction(
    weights: Sequence[float] | Column, intercept: float | Column
) -> Column:
    """Build a linear prediction expression from constant or per-row coefficients."""
    return (
        reduce(add, (F.col(name) * weights[i] for i, name in enumerate(FEATURES)))
        + intercept
    )


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model: one weight per feature, an intercept and the training row count."""

    weights: tuple[float, ...]
    intercept: float
    train_rows: int

    @cached_property
    def _prediction(self) -> Column:
        return linear_prediction(self.weights, self.intercept)

    def predict(self, df: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the prediction as column `output`."""
        return df.withColumn(output, self._prediction)

    def coefficients(self) -> dict[str, float]:
        """Return the weights keyed by feature name, followed by `intercept`."""
        return dict(zip(FEATURES, self.weights, strict=True)) | {
            "intercept": self.intercept
        }


@dataclass(frozen=True)
class Ridge:
    """Ridge regression, minimising total squared error plus `alpha` times the squared weights.

    Features are not scaled and the intercept is not penalised.
    """

    name: str = "ridge"
    alpha: float = 1.0

    def fit(self, df: DataFrame) -> RidgeModel:
        """Fit the model in a single pass over `df`."""
        moments_by_month = monthly_moments(df)
        if not moments_by_month:
            raise NoTrainingRowsError
        return self.solve(reduce(add, moments_by_month.values()))

    def solve(self, moments: Moments) -> RidgeModel:
        """Solve the penalised normal equations.

        A leak-free rolling mean is collinear with the lag features, and on a large table the
        penalty that resolves this is lost to rounding error. Least squares on the diagonally scaled
        system remains numerically stable.
        """
        penalised_gram = moments.scatter[:-1, :-1] + self.alpha * np.eye(len(FEATURES))
        scale = 1 / np.sqrt(np.maximum(np.diag(penalised_gram), 1.0))
        scaled_gram = penalised_gram * np.outer(scale, scale)
        weights = (
            scale
            * np.linalg.lstsq(
                scaled_gram, scale * moments.scatter[:-1, -1], rcond=None
            )[0]
        )
        intercept = moments.means[-1] - moments.means[:-1] @ weights
        return RidgeModel(tuple(weights.tolist()), float(intercept), moments.n_rows)
