"""Queries that backfill the streaming jobs from the warehouse's sales feed and export files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs import Inputs
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.streaming.backfill import backfill_exports, backfill_feed
from shelfcast.streaming.clean_lines import CleanLinesJob
from shelfcast.streaming.daily_demand import DailyDemandJob
from shelfcast.streaming.file_profile import FileProfileJob
from shelfcast.streaming.forecast_tracking import ForecastTracker
from shelfcast.streaming.job import FeedJob, StreamJob
from shelfcast.streaming.route_monitor import RouteStaleMonitor
from shelfcast.streaming.series_state import SeriesStateJob

# Job factories. Each takes the warehouse inputs, an inbox path and the job's working directory.
STREAM_JOBS: dict[str, Callable[[Inputs, str, str], StreamJob]] = {
    "clean_lines": lambda inputs, *paths: CleanLinesJob(inputs.spark, *paths),
    "daily_demand": lambda inputs, *paths: DailyDemandJob(inputs.spark, *paths),
    "file_profile": lambda inputs, *paths: FileProfileJob(inputs.spark, *paths),
    "series_state": lambda inputs, *paths: SeriesStateJob(
        inputs.spark, *paths, inputs.panel()
    ),
    "route_stale_monitor": lambda inputs, *paths: RouteStaleMonitor(
        inputs.spark, *paths, inputs.lines()
    ),
    "forecast_tracking": lambda inputs, *paths: ForecastTracker(
        inputs.spark, *paths, inputs.panel(), inputs.latest_forecasts()
    ),
}


def _backfill(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    inputs = Inputs(spark, warehouse)
    scratch_dir = create_scratch_folder(spark, name)
    job = STREAM_JOBS[name](inputs, f"{scratch_dir}/inbox", f"{scratch_dir}/job")
    if isinstance(job, FeedJob):
        return backfill_feed(job, inputs.table("sales_feed"))
    return backfill_exports(job, inputs.table("sales_exports"))


def stream_clean_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean the sales feed and store each valid line exactly once."""
    return _backfill(spark, warehouse, "clean_lines")


def stream_daily_demand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate the sales feed's net demand by series and day, including late-arriving lines."""
    return _backfill(spark, warehouse, "daily_demand")


def stream_route_stale_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each route's stale rate over sliding four-week windows.

    Flag windows in which the rate exceeds the route's historical baseline.
    """
    return _backfill(spark, warehouse, "route_stale_monitor")


def stream_forecast_tracking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Track each series' month-to-date demand against the latest forecast."""
    return _backfill(spark, warehouse, "forecast_tracking")


def stream_series_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Maintain each series' latest lags and rolling means from the sales history and feed."""
    return _backfill(spark, warehouse, "series_state")


def stream_file_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Update the sales profile of all received files as new files arrive in the inbox."""
    return _backfill(spark, warehouse, "file_profile")
