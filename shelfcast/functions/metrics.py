"""Regression metrics as aggregate expressions, and a fallback blend for underperforming models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# R-squared threshold below which a model or series is considered underperforming.
GOOD_R2 = 0.5

# Weights of the base model and of ridge regression in a blend.
BASE_WEIGHT, RIDGE_WEIGHT = 0.7, 0.3


def blend(base: Column, ridge: Column) -> Column:
    """Return the weighted mean of the base and ridge predictions."""
    return BASE_WEIGHT * base + RIDGE_WEIGHT * ridge


def sum_squared_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the sum of squared errors."""
    error = actual - predicted
    return F.sum(error * error)


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (null for empty input)."""
    return F.avg(F.abs(actual - predicted))


def r2_score(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for R-squared over rows where both values are non-null.

    The score is at most 1 and has no lower bound, unlike Spark's `regr_r2`, a squared correlation.
    It is null for fewer than two rows. With constant actuals it is 1 for a perfect fit, else 0.
    """
    paired_actual = F.when(predicted.isNotNull(), actual)
    sse = sum_squared_error(actual, predicted)
    return (
        F.when(F.count(paired_actual) < 2, F.lit(None))
        .when(F.min(paired_actual) == F.max(paired_actual), (sse == 0).cast("double"))
        .otherwise(1 - F.try_divide(sse, F.regr_syy(actual, predicted)))
    )
