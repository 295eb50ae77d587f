"""Evaluate predictions against actual demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HISTORY_FEATURES, SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.metrics import (
    GOOD_R2,
    mean_absolute_error,
    r2_score,
    sum_squared_error,
)


def accuracy_metrics(predicted: Column) -> list[Column]:
    """Return `mae` and `r2` aggregate expressions comparing `predicted` with `y`."""
    actual = F.col("y")
    return [
        mean_absolute_error(actual, predicted).alias("mae"),
        r2_score(actual, predicted).alias("r2"),
    ]


def build_metric_rows(scores: DataFrame, blend_threshold: float = GOOD_R2) -> DataFrame:
    """Unpivot scores into an `r2` row, plus an `r2_blend` row if `r2` is below `blend_threshold`.

    `is_best` marks the blend's row if it is strictly better, and the base row otherwise. Other
    columns are repeated on both.
    """
    below_threshold = F.col("r2") < blend_threshold
    is_blend_better = F.coalesce(
        below_threshold & (F.col("r2_blend") > F.col("r2")), F.lit(False)
    )

    def build_metric_struct(metric: str, model: Column, is_best: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("value"),
            model.alias("model"),
            is_best.alias("is_best"),
        )

    base_row = build_metric_struct("r2", F.col("model"), ~is_blend_better)
    blend_row = build_metric_struct(
        "r2_blend", F.concat("model", F.lit("+ridge")), is_blend_better
    )
    rows = F.when(below_threshold, F.array(base_row, blend_row)).otherwise(
        F.array(base_row)
    )
    return scores.select(
        F.inline(rows), *scores.drop("model", "r2", "r2_blend").columns
    )


def score_series(predictions: DataFrame) -> DataFrame:
    """Compute the R-squared of `yhat` per series; it is null for single-row series."""
    actual, predicted = F.col("y"), F.col("yhat")
    return predictions.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_holdout"),
        F.avg(actual).alias("y_mean"),
        sum_squared_error(actual, predicted).alias("sse"),
        r2_score(actual, predicted).alias("r2"),
    )


def score_baselines(holdout: DataFrame) -> DataFrame:
    """Score each lag and rolling mean as a naive baseline forecast."""
    n_rows = F.count("*").alias("n_rows")
    baselines = (
        F.struct(F.lit(name).alias("baseline"), n_rows, *accuracy_metrics(F.col(name)))
        for name in HISTORY_FEATURES
    )
    return holdout.agg(F.array(*baselines).alias("scores")).select(F.inline("scores"))


def score_steps(forecast: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute forecast error by `step` and `is_fallback`, scoring only months with actuals."""
    actual = F.col("y")
    predicted = F.when(actual.isNotNull(), F.col("yhat_monthly"))
    joined = forecast.join(panel, SERIES_MONTH_KEY, "left")
    return joined.groupBy("step", "is_fallback").agg(
        F.count("*").alias("n_forecasts"),
        F.count(actual).alias("n_scored"),
        F.sum(actual).alias("actual_total"),
        F.sum(predicted).alias("forecast_total"),
        mean_absolute_error(actual, predicted).alias("mae"),
    )
