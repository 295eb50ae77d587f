"""Recursive multi-step forecasting: each prediction is an input for the following month.

Each series is reduced to one self-contained state row. The loop iterates over the horizon rather
than over series, and all steps run in a single stage without a shuffle.

A series' seed is the demand history that initializes its forecast. By default it excludes the
warm-up months, so a series needs 24 observed months to start from its own history;
`seed_all_months` lowers that to 12. Until predictions have filled the seed window, every history
feature is set to the item's seasonal fallback.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    CALENDAR_FEATURES,
    FEATURES,
    FREQUENCY_FEATURES,
    SERIES_KEY,
    SERIES_MONTH_KEY,
    WARMUP_MONTHS,
)
from shelfcast.functions.history import history_features, next_month_history
from shelfcast.functions.months import calendar_parts, months_apart
from shelfcast.models.base import ArrayScorer, Model
from shelfcast.operators.features import add_calendar_features
from shelfcast.operators.seasonal import add_fallbacks
from shelfcast.operators.series import explode_latest_months

HORIZON_MONTHS = 12


def _with_seed_length(series: DataFrame, seed_all_months: bool = False) -> DataFrame:
    count_col = "n_months" if seed_all_months else "n_feature_rows"
    seeded = series.withColumn(
        "seed_length", F.expr(f"int(least({count_col}, {WARMUP_MONTHS}))")
    )
    return seeded.withColumn(
        "n_fallback_steps", F.expr(f"{WARMUP_MONTHS} - seed_length")
    )


def _with_step_columns(series: DataFrame, step: int | str) -> DataFrame:
    """Add the forecast month, `step` months after `last_month`, and its fallback if one applies."""
    month_start = f"add_months(last_month, {step})"
    is_fallback = f"{step} <= n_fallback_steps"
    return series.selectExpr(
        "*",
        f"{month_start} AS month_start",
        f"{is_fallback} AS is_fallback",
        f"if({is_fallback}, element_at(fallbacks, month({month_start})), NULL) AS fallback",
    )


def _explode_steps(series: DataFrame, horizon: int) -> DataFrame:
    return _with_step_columns(
        series.selectExpr("*", f"explode(sequence(1, {horizon})) AS step"), "step"
    )


def _step_features() -> dict[str, Column]:
    series_features = history_features("recent")
    history = {
        name: F.coalesce("fallback", feature)
        for name, feature in series_features.items()
    }
    return history | calendar_parts("month_start")


def compute_series_coverage(series: DataFrame) -> DataFrame:
    """Return each series' date range, gap and idle months, and number of fallback steps."""
    span_months = months_apart("first_month", "last_month") + 1
    latest_month = series.agg(F.max("last_month")).scalar()
    return _with_seed_length(series).select(
        *SERIES_KEY,
        "first_month",
        "last_month",
        "n_months",
        (span_months - F.col("n_months")).alias("n_gap_months"),
        months_apart("last_month", latest_month).alias("months_idle"),
        "n_feature_rows",
        "n_fallback_steps",
    )


def build_seed_history(
    series: DataFrame, *, seed_all_months: bool = False
) -> DataFrame:
    """Return one row per seed value, with `steps_back` starting at 1 for the most recent."""
    seeds = explode_latest_months(
        _with_seed_length(series, seed_all_months), "seed_length"
    )
    return seeds.selectExpr(
        *SERIES_KEY, "age + 1 AS steps_back", "month_start", "y", "seed_length"
    )


def build_forecast_horizon(
    series: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return the `horizon` months after each series' last month, with fallbacks where they apply."""
    steps = _explode_steps(_with_seed_length(add_fallbacks(series)), horizon)
    return add_calendar_features(steps).select(
        *SERIES_KEY,
        "step",
        "month_start",
        *CALENDAR_FEATURES,
        "is_fallback",
        "fallback",
    )


def build_series_states(
    encoded_series: DataFrame, *, seed_all_months: bool = False
) -> DataFrame:
    """Build one state row per series with its latest 12 values, frequency features and fallbacks."""
    recent = F.slice("demand", 1, WARMUP_MONTHS).alias("recent")
    return _with_seed_length(add_fallbacks(encoded_series), seed_all_months).select(
        *SERIES_KEY,
        "last_month",
        "n_fallback_steps",
        *FREQUENCY_FEATURES,
        "fallbacks",
        recent,
    )


def build_first_step_features(states: DataFrame) -> DataFrame:
    """Build the model features for each series' first forecast month."""
    feature_rows = _with_step_columns(states, 1).withColumns(_step_features())
    return feature_rows.select(*SERIES_MONTH_KEY, "is_fallback", *FEATURES)


def recursive_forecast(
    states: DataFrame, model: Model, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast `horizon` months per series. Predictions are fed back unclipped, even if negative."""
    if scorer := getattr(model, "array_scorer", None):
        states = _advance_states_vectorized(states, scorer, horizon)
    else:
        states = _advance_states(states, model, horizon)
    prediction = F.expr(f"recent[{horizon} - step]").alias("yhat_monthly")
    return _explode_steps(states, horizon).select(
        *SERIES_KEY, "step", "month_start", "is_fallback", prediction
    )


def _advance_states(states: DataFrame, model: Model, horizon: int) -> DataFrame:
    """Predict each step in turn and prepend the result to `recent`."""
    features = _step_features()
    passthrough_cols = [F.col(name) for name in states.columns if name != "recent"]
    updated_recent = F.concat(F.array("yhat"), "recent").alias("recent")
    for step in range(1, horizon + 1):
        predictions = model.predict(
            _with_step_columns(states, step).withColumns(features)
        )
        states = predictions.select(*passthrough_cols, updated_recent)
    return states


def _advance_states_vectorized(
    states: DataFrame, scorer: ArrayScorer, horizon: int
) -> DataFrame:
    """Run the `_advance_states` loop in one Arrow UDF to avoid starting a Python worker per step."""

    def forecast_batch(batch: pa.Array) -> pa.Array:
        def to_matrix(field_name: str) -> np.ndarray:
            return (
                np.asarray(batch.field(field_name).flatten()).reshape(len(batch), -1).T
            )

        recent = to_matrix("recent")
        fallbacks = to_matrix("fallbacks")
        last_month, n_fallback_steps, *frequencies = to_matrix("scalars")
        for step in range(1, horizon + 1):
            year, month = np.divmod(last_month.astype(int) + step - 1, 12)
            fallback = fallbacks[month, np.arange(len(batch))]
            history = np.where(
                step <= n_fallback_steps, fallback, next_month_history(recent)
            )
            predictions = scorer(
                [*history, year, month + 1, month // 3 + 1, *frequencies]
            )
            recent = np.vstack([predictions, recent])
        return pa.array(list(recent[:horizon].T), pa.list_(pa.float64()))

    def pad_array(name: str, length: int) -> Column:
        return F.expr(
            f"transform(sequence(0, {length - 1}), i -> get({name}, i))"
        ).alias(name)

    last_month = F.year("last_month") * 12 + F.month("last_month")
    scalars = F.array(last_month, "n_fallback_steps", *FREQUENCY_FEATURES).alias(
        "scalars"
    )
    state = F.struct(
        pad_array("recent", WARMUP_MONTHS), pad_array("fallbacks", 12), scalars
    )
    return states.withColumn(
        "recent", F.arrow_udf(forecast_batch, "array<double>")(state)
    )
