"""Time-based validation: fit learners on earlier months and evaluate them on later months."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_MONTH_KEY
from shelfcast.concurrency import map_concurrently
from shelfcast.config import ForecastConfig
from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.metrics import blend, r2_score
from shelfcast.models.base import Learner, Model
from shelfcast.models.presets import RIDGE
from shelfcast.models.ridge import linear_prediction, monthly_moments
from shelfcast.operators.evaluation import (
    accuracy_metrics,
    build_metric_rows,
    score_series,
)
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.splits import HOLDOUT_MONTHS, split_per_series, split_by_time
from shelfcast.sources.scratch import create_literal_table

log = logging.getLogger(__name__)

ROLLING_HOLDOUT_MONTHS = 3


@dataclass(frozen=True)
class Holdout:
    """The training and validation sets of a time-based split, with their row counts."""

    train: DataFrame
    valid: DataFrame
    train_rows: int
    valid_rows: int


@dataclass(frozen=True)
class Validation:
    """A model fitted on the training set, with its `metrics` (one or two rows) and `summary` row."""

    model: Model
    metrics: DataFrame
    summary: DataFrame


def split_holdout(
    encoded: DataFrame, holdout_months: int = HOLDOUT_MONTHS, *, leak_free: bool = False
) -> Holdout:
    """Split the feature table by time, raising `NoTrainingRowsError` if the training set is empty."""
    agg_exprs = F.max("cutoff"), F.count_if(~F.col("is_valid")), F.count_if("is_valid")
    cutoff, train_rows, valid_rows = (
        split_by_time(encoded, holdout_months).agg(*agg_exprs).first()
    )
    if train_rows == 0:
        raise NoTrainingRowsError
    features = build_feature_table(encoded, leak_free=leak_free)
    is_holdout = F.col("month_start") >= cutoff
    return Holdout(
        features.filter(~is_holdout),
        features.filter(is_holdout),
        train_rows,
        valid_rows,
    )


def predict_holdout(holdout: Holdout, learner: Learner) -> DataFrame:
    """Fit a model and return the validation rows with actual demand `y` and prediction `yhat`."""
    return (
        learner.fit(holdout.train)
        .predict(holdout.valid)
        .select(*SERIES_MONTH_KEY, "y", "yhat")
    )


def score_series_holdouts(
    encoded: DataFrame, model: Model, config: ForecastConfig
) -> DataFrame:
    """Compute R2 on the last months of each series, which may overlap the training set."""
    split_df = split_per_series(
        encoded, config.holdout_months, leak_free=config.leak_free
    )
    return score_series(model.predict(split_df.filter("is_valid")))


def validate(encoded: DataFrame, config: ForecastConfig) -> Validation:
    """Fit a model and evaluate it on the holdout set.

    If R2 is below `config.blend_threshold`, also evaluate a blend with ridge regression. A better
    blend raises the reported score, but the returned model is always the base model.
    """
    holdout = split_holdout(encoded, config.holdout_months, leak_free=config.leak_free)
    log.info("Fitting %s on %d training rows", config.learner, holdout.train_rows)
    model = config.learner.fit(holdout.train)
    predictions = model.predict(holdout.valid)
    actual, yhat_base = F.col("y"), F.col("yhat")
    r2 = predictions.agg(r2_score(actual, yhat_base)).first()[0]
    r2_blend = None
    log.info("R2 on %d validation rows: %s", holdout.valid_rows, r2)
    if r2 is not None and r2 < config.blend_threshold:
        with_ridge = RIDGE.fit(holdout.train).predict(predictions, output="yhat_ridge")
        r2_blend = with_ridge.agg(
            r2_score(actual, blend(yhat_base, F.col("yhat_ridge")))
        ).first()[0]

    scores = create_literal_table(
        encoded.sparkSession,
        [(config.learner.name, r2, r2_blend, holdout.train_rows, holdout.valid_rows)],
        "model string, r2 double, r2_blend double, train_rows bigint, valid_rows bigint",
    )
    summary = scores.withColumns(
        {
            "r2_overall": F.greatest("r2", "r2_blend"),
            "total_rows": F.col("train_rows") + F.col("valid_rows"),
        }
    )
    return Validation(model, build_metric_rows(scores, config.blend_threshold), summary)


def compute_ridge_coefficients(holdout: Holdout) -> DataFrame:
    """Fit ridge regression on the training set and return its weights and intercept."""
    model = RIDGE.fit(holdout.train)
    return create_literal_table(
        holdout.train.sparkSession,
        [
            (term, value, model.train_rows)
            for term, value in model.coefficients().items()
        ],
        "term string, coefficient double, train_rows bigint",
    )


def compare_learners(holdout: Holdout, learners: Sequence[Learner]) -> DataFrame:
    """Fit the learners concurrently and flag the one with the highest R2, breaking ties by name."""
    spark = holdout.train.sparkSession

    def evaluate(learner: Learner) -> tuple[str, float | None, float]:
        predictions = predict_holdout(holdout, learner)
        mae, r2 = predictions.agg(*accuracy_metrics(F.col("yhat"))).first()
        return learner.name, r2, mae

    scores = map_concurrently(spark, evaluate, learners)
    *_, best_name = min((r2 is None, -(r2 or 0.0), name) for name, r2, _ in scores)
    row_counts = holdout.train_rows, holdout.valid_rows
    return create_literal_table(
        spark,
        [(name, *row_counts, r2, mae, name == best_name) for name, r2, mae in scores],
        "model string, train_rows long, valid_rows long, r2 double, mae double, is_best boolean",
    )


def measure_target_leakage(encoded: DataFrame, learner: Learner) -> DataFrame:
    """Measure how much of the default validation score is due to target leakage in rolling means.

    The first row is the default score. The second evaluates the same model on the leak-free rolling
    means available at forecast time. The third both trains and evaluates on leak-free features.
    """
    spark = encoded.sparkSession
    holdouts = {
        "leaky": split_holdout(encoded),
        "leak_free": split_holdout(encoded, leak_free=True),
    }
    fitted = map_concurrently(
        spark, lambda holdout: learner.fit(holdout.train), holdouts.values()
    )
    models = dict(zip(holdouts, fitted, strict=True))

    def evaluate(trained_on: str, scored_on: str) -> DataFrame:
        predictions = models[trained_on].predict(holdouts[scored_on].valid)
        return predictions.agg(
            F.lit(trained_on).alias("trained_on"),
            F.lit(scored_on).alias("scored_on"),
            F.count("*").alias("valid_rows"),
            *accuracy_metrics(F.col("yhat")),
        )

    baseline_scores = evaluate("leaky", "leaky")
    inference_scores = evaluate("leaky", "leak_free")
    return baseline_scores.union(inference_scores).union(
        evaluate("leak_free", "leak_free")
    )


def _months_between(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def run_rolling_validation(
    features: DataFrame, holdout_months: int = ROLLING_HOLDOUT_MONTHS
) -> DataFrame:
    """Run monthly walk-forward validation with ridge regression, returning one row per window.

    Windows without training data are skipped. Only two passes over `features` are needed in total.
    The first aggregates monthly moments, whose cumulative sums are used to fit each window's model.
    The second scores each row in every window whose holdout contains it.
    """
    moments = monthly_moments(features)
    months = list(moments)
    cumulative_moments = list(accumulate(moments.values()))
    model_rows = []
    for n_months, window_end in enumerate(months, start=1):
        recent_months = months[max(n_months - holdout_months, 0) : n_months]
        held_out = [
            month
            for month in recent_months
            if _months_between(month, window_end) < holdout_months
        ]
        if n_train_months := n_months - len(held_out):
            model = RIDGE.solve(cumulative_moments[n_train_months - 1])
            model_fields = window_end, model.train_rows, model.weights, model.intercept
            model_rows += [(month, *model_fields) for month in held_out]

    # Safe to broadcast: at most `holdout_months` rows per calendar month, regardless of data volume.
    models = create_literal_table(
        features.sparkSession,
        model_rows,
        "month_start date, window_end date, train_rows long, weights array<double>, bias double",
    )
    predictions = features.join(F.broadcast(models), "month_start").withColumn(
        "yhat", linear_prediction(F.col("weights"), F.col("bias"))
    )
    return predictions.groupBy("window_end", "train_rows").agg(
        F.count("*").alias("valid_rows"), *accuracy_metrics(F.col("yhat"))
    )
