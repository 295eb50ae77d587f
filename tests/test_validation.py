"""Tests for evaluating fitted models on holdout months."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.errors import InputError, NoTrainingRowsError
from shelfcast.functions.metrics import r2_score
from shelfcast.models.presets import RIDGE
from shelfcast.models.ridge import Ridge, RidgeModel
from shelfcast.operators.features import build_feature_table
from shelfcast.plans import validation
from shelfcast.plans.forecasting import prepare_series
from shelfcast.sources.scratch import create_literal_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.panels import (
    BOUNDARY_PANEL,
    make_linear_series,
    create_panel_df,
    make_seasonal_panel,
)

PANEL = make_seasonal_panel()
CUTOFF = date(2023, 12, 1)


@dataclass
class SeasonalNaiveSpy:
    """Test learner that predicts a multiple of the 12-month lag and records its training months."""

    multiple: float = 1.0
    name: str = "last_year"
    months_seen: set = field(default_factory=set)

    def fit(self, train_df):
        self.months_seen |= {
            month for (month,) in train_df.select("month_start").distinct().collect()
        }
        return RidgeModel((0.0, 0.0, 0.0, 0.0, self.multiple, *[0.0] * 7), 0.0, 0)


@pytest.fixture(scope="module")
def encoded(spark):
    return prepare_series(create_panel_df(spark, PANEL))


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3], [1, 2, 4], 0.5),
        ([1, 2, 3], [11, 12, 13], -149),
        ([1, 2, 3, 50], [1, 2, 4, None], 0.5),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], [1e9 + 1, 1e9 + 2, 1e9 + 4], 0.5),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], 1),
        ([5, 5], [4, 6], 0),
        ([5], [4], None),
        ([], [], None),
    ],
)
def test_r2(spark, actual, predicted, expected):
    df = create_literal_table(
        spark, list(zip(actual, predicted, strict=True)), "y double, yhat double"
    )
    assert df.agg(r2_score(F.col("y"), F.col("yhat"))).first()[0] == expected


def test_strong_model_skips_ridge_blend_and_is_not_trained_on_holdout(
    encoded, monkeypatch
):
    monkeypatch.delattr(Ridge, "fit")
    learner = SeasonalNaiveSpy()

    (row,) = validation.validate(encoded, ForecastConfig(learner)).metrics.collect()

    assert (row.metric, row.model, row.is_best) == ("r2", "last_year", True)
    assert (row.train_rows, row.valid_rows) == (32 * 23, 32 * 5)
    assert max(learner.months_seen) == brute_force.add_months(CUTOFF, -1)


def test_weak_model_is_also_scored_with_ridge_blend(encoded):
    rows = brute_force.build_feature_rows(PANEL, leak_free=False)
    predict_ridge = brute_force.make_linear_predictor(
        *brute_force.fit_ridge([row for row in rows if row.month < CUTOFF])
    )
    holdout_rows = [row for row in rows if row.month >= CUTOFF]
    actual = [row.y for row in holdout_rows]
    base_r2 = brute_force.r2(actual, [0.5 * row.inputs[4] for row in holdout_rows])
    blend_predictions = [
        0.7 * 0.5 * row.inputs[4] + 0.3 * predict_ridge(row.inputs)
        for row in holdout_rows
    ]
    blend_r2 = brute_force.r2(actual, blend_predictions)

    result = validation.validate(encoded, ForecastConfig(SeasonalNaiveSpy(0.5)))

    expected = [
        ("r2", base_r2, "last_year", False),
        ("r2_blend", blend_r2, "last_year+ridge", True),
    ]
    assert_same_rows(
        result.metrics.select("metric", "value", "model", "is_best"), expected
    )
    assert_same_rows(
        result.summary.select("r2_overall", "model"), [(blend_r2, "last_year")]
    )
    assert result.model.weights[4] == 0.5


def test_lower_scoring_blend_is_reported_but_not_selected(encoded, monkeypatch):
    monkeypatch.setattr(validation, "RIDGE", SeasonalNaiveSpy(-1.0))

    result = validation.validate(
        encoded, ForecastConfig(SeasonalNaiveSpy(), blend_threshold=1.0)
    )

    is_best_by_metric = dict(result.metrics.select("metric", "is_best").collect())
    assert is_best_by_metric == {"r2": True, "r2_blend": False}
    assert result.summary.first().r2_overall > 0.9


def test_split_holdout_raises_when_no_training_rows_remain(spark):
    short_series = prepare_series(
        create_panel_df(spark, make_linear_series("C", "I", date(2023, 1, 1), 17))
    )
    with pytest.raises(NoTrainingRowsError):
        validation.split_holdout(short_series)


def test_config_rejects_zero_holdout_months():
    with pytest.raises(InputError):
        ForecastConfig(holdout_months=0)


def test_each_series_is_scored_on_its_own_holdout_window(spark):
    panel = [
        *BOUNDARY_PANEL,
        *make_linear_series("C6", "I1", date(2010, 1, 1), 14, every=6),
    ]
    rows_by_series, expected = defaultdict(list), []
    for row in brute_force.build_feature_rows(panel, leak_free=False):
        rows_by_series[row.series].append(row)
    for series_key, rows in rows_by_series.items():
        holdout_rows = [
            row
            for row in rows
            if row.month >= brute_force.add_months(rows[-1].month, -4)
        ]
        actual = [row.y for row in holdout_rows]
        predicted = [row.inputs[0] for row in holdout_rows]
        if len(holdout_rows) < len(rows):
            score = brute_force.r2(actual, predicted)
            expected.append(
                (
                    *series_key,
                    len(holdout_rows),
                    fmean(actual),
                    float(len(holdout_rows)),
                    score,
                )
            )

    naive_model = RidgeModel((1.0, *[0.0] * 11), 0.0, 0)
    encoded = prepare_series(create_panel_df(spark, panel))
    scores_df = validation.score_series_holdouts(encoded, naive_model, ForecastConfig())

    assert ("C6", "I1", 1, 14.0, 1.0, None) in expected
    assert_same_rows(scores_df, expected)


def test_compare_learners_flags_best_and_breaks_ties_by_name(encoded):
    learners = [
        SeasonalNaiveSpy(name="c"),
        SeasonalNaiveSpy(0.5, name="a"),
        SeasonalNaiveSpy(name="b"),
    ]
    comparison_df = validation.compare_learners(
        validation.split_holdout(encoded), learners
    )
    assert_same_rows(
        comparison_df.select("model", "is_best"),
        [("a", False), ("b", True), ("c", False)],
    )


def test_ridge_recovers_target_from_leaky_rolling_means(encoded):
    coefficients = RIDGE.fit(validation.split_holdout(encoded).train).coefficients()
    leakage_weights = [
        coefficients[name] for name in ("rolling_3", "lag_1", "lag_2", "lag_12")
    ]
    assert leakage_weights == pytest.approx([3, -1, -1, 0], abs=0.02)


def test_measure_target_leakage_compares_leaky_and_leak_free_features(encoded):
    rows_by_feature_set = {
        "leaky": brute_force.build_feature_rows(PANEL, leak_free=False),
        "leak_free": brute_force.build_feature_rows(PANEL, leak_free=True),
    }

    def score(trained_on, scored_on):
        train_rows = [
            row for row in rows_by_feature_set[trained_on] if row.month < CUTOFF
        ]
        holdout_rows = [
            row for row in rows_by_feature_set[scored_on] if row.month >= CUTOFF
        ]
        return (
            trained_on,
            scored_on,
            len(holdout_rows),
            *brute_force.evaluate_ridge(train_rows, holdout_rows),
        )

    leaky = score("leaky", "leaky")
    serving = score("leaky", "leak_free")
    leak_free = score("leak_free", "leak_free")

    assert serving[-1] < leak_free[-1] < leaky[-1]
    assert_same_rows(
        validation.measure_target_leakage(encoded, RIDGE),
        [leaky, serving, leak_free],
        tolerance=1e-7,
    )


def test_rolling_validation_matches_separate_fit_per_window(spark):
    panel = [
        row for row in PANEL if row[2] not in (date(2022, 9, 1), date(2022, 10, 1))
    ]
    features_df = build_feature_table(
        prepare_series(create_panel_df(spark, panel)), leak_free=True
    )

    window_scores_df = validation.run_rolling_validation(features_df)

    assert_same_rows(
        window_scores_df, brute_force.rolling_validation(panel), tolerance=1e-6
    )
    assert validation.run_rolling_validation(features_df.filter("y < 0")).isEmpty()
