"""Queries for training features and forecast inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SERIES_MONTH_KEY
from shelfcast.operators import features, lags, recursion, seasonal, splits
from shelfcast.queries.inputs import Inputs


def _load_encoded_series(spark: SparkSession, warehouse: str) -> DataFrame:
    return features.encode_series(Inputs(spark, warehouse).stored_series())


def series_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the history length, months of inactivity and fallback step count for each series."""
    return recursion.compute_series_coverage(Inputs(spark, warehouse).stored_spans())


def lag_rolling_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return lags, rolling means and calendar features for all months, including warm-up months."""
    panel = Inputs(spark, warehouse).panel()
    return features.add_calendar_features(lags.add_rolling_means(lags.add_lags(panel)))


def calendar_lag_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return lags and rolling means over calendar months, filling gaps with zero demand."""
    return lags.add_rolling_means(
        lags.add_lags(lags.fill_gaps(Inputs(spark, warehouse).panel()))
    )


def feature_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the feature table with rolling means that include the target month."""
    return features.build_feature_table(_load_encoded_series(spark, warehouse))


def feature_table_leak_free(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the feature table with rolling means over prior months only."""
    return features.build_feature_table(
        _load_encoded_series(spark, warehouse), leak_free=True
    )


def code_frequencies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the relative frequency of each customer and item code in the feature table."""
    return features.build_frequency_lookup(Inputs(spark, warehouse).stored_spans())


def time_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the feature rows, flagged as training or validation."""
    split_df = splits.split_by_time(Inputs(spark, warehouse).stored_series())
    return split_df.select(*SERIES_MONTH_KEY, "y", "cutoff", "is_valid")


def series_holdout_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the holdout size and training overlap for each series that has its own holdout."""
    return splits.compute_series_holdout_sizes(Inputs(spark, warehouse).stored_series())


def item_seasonal_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each item's mean demand per customer by month of year."""
    return seasonal.build_item_seasonal_profile(Inputs(spark, warehouse).panel())


def forecast_seed_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the demand history that seeds each series' forecast."""
    return recursion.build_seed_history(Inputs(spark, warehouse).series())


def forecast_horizon(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the next twelve months per series, flagging those that use the seasonal fallback."""
    return recursion.build_forecast_horizon(Inputs(spark, warehouse).stored_series())


def first_step_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the model features for each series' next month."""
    return recursion.build_first_step_features(
        recursion.build_series_states(_load_encoded_series(spark, warehouse))
    )
