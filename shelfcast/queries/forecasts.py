"""Rollups, extracts and quality checks for archived forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import review, rollups
from shelfcast.operators.archive import RUN_KEY
from shelfcast.operators.demand import aggregate_total_history_from_lines
from shelfcast.queries.inputs import Inputs


def forecast_quarterly(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate forecasts by run, series and calendar quarter."""
    return rollups.roll_up_quarterly(Inputs(spark, warehouse).forecasts(), RUN_KEY)


def forecast_yearly(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate forecasts by run, series and calendar year."""
    return rollups.roll_up_yearly(Inputs(spark, warehouse).forecasts(), RUN_KEY)


def total_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate forecasts across all series by run and month."""
    return rollups.total_forecast(Inputs(spark, warehouse).forecasts(), RUN_KEY)


def history_vs_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Combine total historical demand and the latest run's total forecast into one time series."""
    inputs = Inputs(spark, warehouse)
    forecast = rollups.total_forecast(inputs.latest_forecasts())
    return rollups.history_vs_forecast(
        aggregate_total_history_from_lines(inputs.lines()), forecast
    )


def forecast_previews(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first ten monthly, quarterly and yearly forecast rows of the latest run."""
    monthly = Inputs(spark, warehouse).latest_forecasts()
    quarterly = rollups.roll_up_quarterly(monthly)
    yearly = rollups.roll_up_yearly(monthly)
    return rollups.forecast_previews(monthly, quarterly, yearly)


def top_forecast_series(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top ten series by total forecast for each run."""
    totals = rollups.compute_series_totals(
        Inputs(spark, warehouse).forecasts(), RUN_KEY
    )
    return rollups.get_top_series(totals, RUN_KEY)


def forecast_accuracy_by_horizon(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare archived forecasts with actual demand, by run and months ahead."""
    inputs = Inputs(spark, warehouse)
    forecasts = inputs.table("forecast_archive")
    return review.compute_accuracy_by_horizon(forecasts, inputs.runs(), inputs.panel())


def forecast_revisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the change in each item's forecast between consecutive runs."""
    inputs = Inputs(spark, warehouse)
    return review.compute_forecast_revisions(
        inputs.table("forecast_archive"), inputs.runs()
    )


def forecast_output_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each run's duplicate, invalid, negative and past-dated rows, and its missing series."""
    inputs = Inputs(spark, warehouse)
    forecasts = inputs.table("forecast_archive")
    return review.audit_forecasts(forecasts, inputs.runs(), inputs.lines())
