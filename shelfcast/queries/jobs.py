"""Run the forecast, publish and report jobs end to end against the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.base import Learner
from shelfcast.models.presets import GBT
from shelfcast.plans.forecast_job import run_forecast
from shelfcast.plans.publish import (
    publish_latest_run,
    build_run_overview,
    compute_control_totals,
)
from shelfcast.plans.report import run_report
from shelfcast.plans.retrain import MONTHLY_REFRESH, retrain
from shelfcast.queries.inputs import Inputs
from shelfcast.sources.sales_files import write_sales_csv
from shelfcast.sources.scratch import create_scratch_folder


def _export_history(spark: SparkSession, warehouse: str) -> tuple[str, str]:
    """Export the sales history as the job's CSV input; return its path and a new output path."""
    folder = create_scratch_folder(spark, "forecast")
    write_sales_csv(Inputs(spark, warehouse).table("route_sales"), f"{folder}/sales")
    return f"{folder}/sales", f"{folder}/run"


def forecast_run(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Run the full forecast job on the sales history and return the monthly forecast."""
    run_folder = run_forecast(spark, *_export_history(spark, warehouse), learner)
    return run_folder.read()["forecast_monthly"]


def forecast_run_restart(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Stop the forecast job after validation, restart it and return the run overview."""
    paths = _export_history(spark, warehouse)
    run_forecast(spark, *paths, learner, validate_only=True)
    return build_run_overview(run_forecast(spark, *paths, learner))


def monthly_retrain(
    spark: SparkSession, warehouse: str, learner: Learner = GBT
) -> DataFrame:
    """Retrain on the history plus the sales feed and summarize each series' new forecast."""
    inputs = Inputs(spark, warehouse)
    history = inputs.table("route_sales")
    feed = inputs.table("sales_feed")
    config = replace(MONTHLY_REFRESH, learner=learner)
    return retrain(history, feed, create_scratch_folder(spark, "run"), config)


def publish_run_outputs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish the latest archived run and read its nine tables back to compute control totals."""
    return compute_control_totals(
        publish_latest_run(spark, warehouse, create_scratch_folder(spark, "run"))
    )


def demand_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate the report for the latest archived run and return its headline metrics."""
    run_folder = publish_latest_run(
        spark, warehouse, create_scratch_folder(spark, "run")
    )
    return run_report(
        spark, run_folder.location, create_scratch_folder(spark, "report")
    )
