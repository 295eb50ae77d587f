"""Tests for the recursive forecast against a brute-force, per-series reference implementation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from shelfcast.config import ForecastConfig
from shelfcast.models.presets import GBT, RIDGE
from shelfcast.models.ridge import RidgeModel
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.recursion import recursive_forecast, build_series_states
from shelfcast.plans.forecasting import backtest, forecast_if_possible, prepare_series
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.panels import (
    BOUNDARY_PANEL,
    make_linear_series,
    create_panel_df,
    make_seasonal_panel,
)

# Each feature has a distinct weight, so an error in any feature changes the result. The intercept
# makes some predictions negative.
WEIGHTS = (0.5, -0.2, 0.1, 0.07, 0.25, 0.3, -0.11, 0.01, 0.4, -0.6, 3.0, -2.0)
INTERCEPT = -24.0
RIDGE_FORECAST = ForecastConfig(RIDGE, leak_free=True)


@pytest.fixture(scope="module")
def encoded(spark):
    return prepare_series(create_panel_df(spark, BOUNDARY_PANEL))


@pytest.mark.parametrize(
    ("horizon", "seed_all_months"), [(12, False), (1, False), (30, True)]
)
def test_linear_forecast_matches_brute_force(encoded, horizon, seed_all_months):
    states_df = build_series_states(encoded, seed_all_months=seed_all_months)
    forecast_df = recursive_forecast(
        states_df, RidgeModel(WEIGHTS, INTERCEPT, 0), horizon
    )

    predict = brute_force.make_linear_predictor(WEIGHTS, INTERCEPT)
    expected = brute_force.forecast(
        BOUNDARY_PANEL, predict, horizon, 0 if seed_all_months else 12
    )
    assert any(row[-1] < 0 for row in expected)
    assert_same_rows(forecast_df, expected)


def test_gbt_forecast_matches_row_by_row_prediction(encoded):
    model = replace(GBT, trees=2, depth=3).fit(build_feature_table(encoded))

    def predict_tree(tree, inputs, node=0):
        while (left := tree.left_children[node]) != node:
            feature = tree.features[node]
            node = left + (
                inputs[feature] > model.edges[feature][tree.last_left_bins[node]]
            )
        return float(tree.values[node])

    expected = brute_force.forecast(
        BOUNDARY_PANEL,
        lambda inputs: model.base + sum(predict_tree(t, inputs) for t in model.trees),
    )
    assert_same_rows(recursive_forecast(build_series_states(encoded), model), expected)


def test_month_without_sales_falls_back_to_mean_of_monthly_means(encoded):
    naive_model = RidgeModel((1.0, *[0.0] * 11), 0.0, 0)
    forecast_df = recursive_forecast(build_series_states(encoded), naive_model).filter(
        "item_code = 'I3'"
    )
    predictions_from_march = [
        row.yhat_monthly for row in forecast_df.orderBy("step").collect()
    ]
    assert predictions_from_march == [2.25] * 10 + [1.5, 3.0]


def test_history_without_feature_rows_returns_empty_forecast(spark):
    panel_df = create_panel_df(
        spark, make_linear_series("C", "I", date(2024, 1, 1), 12)
    )

    forecast_df = forecast_if_possible(prepare_series(panel_df), RIDGE_FORECAST)

    assert forecast_df.isEmpty()
    assert forecast_df.columns[-1] == "yhat_monthly"
    assert backtest(panel_df, RIDGE_FORECAST).isEmpty()


def test_backtest_does_not_leak_holdout_year(spark):
    panel = [
        *make_seasonal_panel(customers=3, items=2),
        *make_linear_series("late", "I0", date(2022, 1, 1), 21),
        *make_linear_series("gone", "I1", date(2021, 1, 1), 16),
        *make_linear_series("unseen", "I0", date(2023, 6, 1), 8),
    ]
    scores_df = backtest(create_panel_df(spark, panel), RIDGE_FORECAST)
    assert_same_rows(scores_df, brute_force.backtest(panel), tolerance=1e-7)
