"""Publish the latest archived run as the nine output tables of a run folder."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import archive
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import aggregate_monthly_demand, aggregate_total_history
from shelfcast.operators.evaluation import build_metric_rows
from shelfcast.operators.profile import monthly_subtotals, build_sales_profile
from shelfcast.plans.forecast_job import build_forecast_tables
from shelfcast.sources.run_folder import FINISHED, STARTED, RunFolder
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.warehouse import read_table


def publish_latest_run(
    spark: SparkSession, warehouse: str, output_folder: str
) -> RunFolder:
    """Rebuild the latest run's outputs from the archive and the sales history, without a model."""
    lines = clean_lines(read_table(spark, warehouse, "route_sales"))
    runs = read_table(spark, warehouse, "forecast_runs")
    forecasts = read_table(spark, warehouse, "forecast_archive")
    predictions = read_table(spark, warehouse, "holdout_predictions")
    folder = RunFolder(spark, output_folder)
    run_id = uuid4().hex
    is_latest = archive.is_latest_run(runs)
    with scratch_scope(spark):
        subtotals = materialize(monthly_subtotals(lines), "subtotals")
        panel = materialize(aggregate_monthly_demand(subtotals), "panel")
        scored = archive.join_predictions_to_actuals(
            predictions.filter(is_latest), panel
        )
        scored = materialize(scored, "scored")
        scores = archive.compute_run_scores(runs.filter(is_latest), scored)
        tables = {
            "eda_summary": build_sales_profile(subtotals),
            "viz_total_history": aggregate_total_history(panel),
            "validation_metrics": build_metric_rows(scores),
            "run_summary": archive.summarize_runs(scores, panel),
            "validation_r2_by_series": archive.compute_series_scores(scored),
            **build_forecast_tables(archive.latest_forecasts(forecasts, runs)),
        }
        folder.mark(run_id, STARTED)
        folder.write(tables)
        folder.mark(run_id, FINISHED)
    return folder


def compute_control_totals(folder: RunFolder) -> DataFrame:
    """Read each table back and return its row count and the sum of its last double column."""

    def aggregate_totals(name: str, table: DataFrame) -> DataFrame:
        *_, value_col = (column for column, dtype in table.dtypes if dtype == "double")
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.sum(value_col).alias("value_sum"),
        )

    return reduce(
        DataFrame.union, (aggregate_totals(*entry) for entry in folder.read().items())
    )


def build_run_overview(folder: RunFolder) -> DataFrame:
    """Return a finished run's summary row with counts of scored series and forecast rows."""
    tables = folder.read()
    n_scored_series, n_forecast_rows = (
        tables[name].agg(F.count("*")).scalar()
        for name in ("validation_r2_by_series", "forecast_monthly")
    )
    return tables["run_summary"].withColumns(
        {"n_scored_series": n_scored_series, "n_forecast_rows": n_forecast_rows}
    )
