"""Queries that train models and return their validation metrics and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.models.base import Learner
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.presets import GBT, GBT_DEEP, PRESETS, RANDOM_FOREST, RIDGE
from shelfcast.operators.evaluation import score_baselines
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.splits import split_by_time
from shelfcast.plans import forecasting, validation
from shelfcast.queries.inputs import Inputs
from shelfcast.sources.scratch import create_scratch_folder

_RIDGE_FORECAST = ForecastConfig(RIDGE, leak_free=True)


def _load_holdout(
    spark: SparkSession, warehouse: str, *, leak_free: bool = False
) -> validation.Holdout:
    return validation.split_holdout(
        Inputs(spark, warehouse).stored_encoded(), leak_free=leak_free
    )


def gbt_validation(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Predict the holdout months with gradient-boosted trees."""
    return validation.predict_holdout(_load_holdout(spark, warehouse), learner)


def gbt_deep_validation(
    spark: SparkSession, warehouse: str, learner: Learner = GBT_DEEP
) -> DataFrame:
    """Predict the holdout months with deeper gradient-boosted trees and row subsampling."""
    return validation.predict_holdout(_load_holdout(spark, warehouse), learner)


def forest_validation(
    spark: SparkSession, warehouse: str, learner: Learner = RANDOM_FOREST
) -> DataFrame:
    """Predict the holdout months with a random forest."""
    return validation.predict_holdout(_load_holdout(spark, warehouse), learner)


def ridge_fit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the coefficients of the ridge regression that is blended with low-scoring models."""
    return validation.compute_ridge_coefficients(_load_holdout(spark, warehouse))


def validate_with_blend(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Train a model and report its holdout R-squared; if low, also evaluate a ridge blend."""
    encoded = Inputs(spark, warehouse).stored_encoded()
    return validation.validate(encoded, ForecastConfig(learner)).metrics


def series_holdout_r2(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Train a model and evaluate it on each series' last months to find poorly fitted series."""
    encoded = Inputs(spark, warehouse).stored_encoded()
    model = learner.fit(validation.split_holdout(encoded).train)
    return validation.score_series_holdouts(encoded, model, ForecastConfig(learner))


def learner_comparison(
    spark: SparkSession, warehouse: str, learners: Sequence[Learner] = PRESETS["full"]
) -> DataFrame:
    """Evaluate all learners on the same leak-free holdout and flag the best one."""
    return validation.compare_learners(
        _load_holdout(spark, warehouse, leak_free=True), learners
    )


def validation_leak_gap(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Compare the default holdout score with scores computed without target leakage."""
    return validation.measure_target_leakage(
        Inputs(spark, warehouse).stored_encoded(), learner
    )


def baseline_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate each lag and leak-free rolling mean as a baseline forecast on the holdout."""
    split_df = split_by_time(Inputs(spark, warehouse).stored_series(), leak_free=True)
    return score_baselines(split_df.filter("is_valid"))


def rolling_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure ridge regression accuracy over time with monthly retraining."""
    encoded = Inputs(spark, warehouse).stored_encoded()
    return validation.run_rolling_validation(
        build_feature_table(encoded, leak_free=True)
    )


def refit_and_score(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Fit a model on the full history, save and reload it, and predict each series' next month."""
    encoded = Inputs(spark, warehouse).stored_encoded()
    model_path = f"{create_scratch_folder(spark, 'refit')}/model"
    model = learner.fit(build_feature_table(encoded))
    model.save(model_path)
    predictions = forecasting.score_next_month(encoded, type(model).load(model_path))
    fit_rows = encoded.agg(F.sum("n_feature_rows")).scalar().alias("fit_rows")
    return predictions.select(*predictions.drop("yhat").columns, fit_rows, "yhat")


def recursive_forecast_ridge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate a fast, reproducible 12-month forecast with leak-free ridge regression."""
    encoded = Inputs(spark, warehouse).stored_encoded()
    return forecasting.forecast_if_possible(encoded, _RIDGE_FORECAST)


def recursive_forecast_leak_free(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Generate a 12-month GBT forecast from leak-free features, seeded with the full history."""
    config = ForecastConfig(learner, leak_free=True, seed_all_months=True)
    return forecasting.refit_and_forecast(
        Inputs(spark, warehouse).stored_encoded(), config
    )


def forecast_reproducibility(
    spark: SparkSession, warehouse: str, learner: BoostedTrees = GBT
) -> DataFrame:
    """Compare two independent forecasts on the same sales, ordered and partitioned differently."""
    return forecasting.compare_repeated_forecasts(
        Inputs(spark, warehouse).table("route_sales"), learner
    )


def recursive_backtest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest the ridge forecast on the last year and report the error by forecast horizon."""
    return forecasting.backtest(
        Inputs(spark, warehouse).stored_panel(), _RIDGE_FORECAST
    )
