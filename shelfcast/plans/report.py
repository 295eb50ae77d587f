"""Report job: build chart data, extracts and stock recommendations from a run's nine tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.concurrency import map_concurrently
from shelfcast.functions.stock import safety_factor, stale_rate
from shelfcast.operators import diagnostics, rollups
from shelfcast.operators.demand import seasonality
from shelfcast.sources.csv_tables import read_csv, write_csv
from shelfcast.sources.filesystem import reserve_outputs
from shelfcast.sources.run_folder import RunFolder
from shelfcast.sources.scratch import scratch_scope

SCORE_PREVIEW_ROWS = 5


def run_report(spark: SparkSession, run_folder: str, report_folder: str) -> DataFrame:
    """Write the report for a finished run as CSV tables and return its `headline` row.

    Raises:
        IncompleteRunError: if a table is missing or the run has not finished.
        OccupiedFolderError: if a table would overwrite anything other than previous report output.
    """

    def write_report_table(name: str) -> None:
        write_csv(report_tables[name], f"{report_folder}/{name}", replace=True)

    run_tables = RunFolder(spark, run_folder).read()
    with scratch_scope(spark):
        report_tables = build_report_tables(run_tables) | {
            "headline": headline(run_tables)
        }
        reserve_outputs(spark, report_folder, report_tables, "_REPORT")
        map_concurrently(spark, write_report_table, report_tables)
    return read_csv(
        spark, f"{report_folder}/headline", report_tables["headline"].schema
    )


def build_report_tables(run_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the table for each report chart and listing. Sizes do not grow with sales volume."""
    history = run_tables["viz_total_history"]
    scores = run_tables["validation_r2_by_series"]
    forecasts = (
        run_tables["forecast_monthly"],
        run_tables["forecast_quarterly"],
        run_tables["forecast_yearly"],
    )
    totals = rollups.compute_series_totals(
        run_tables["forecast_yearly"], value="yhat_yearly"
    )
    trend = rollups.history_vs_forecast(history, run_tables["viz_total_forecast"])
    return {
        "history_vs_forecast": trend.orderBy(F.desc("kind"), "month_start"),
        "seasonality": seasonality(history).orderBy("month"),
        "validation_metrics": run_tables["validation_metrics"],
        "r2_preview": scores.orderBy(*SERIES_KEY).limit(SCORE_PREVIEW_ROWS),
        "r2_histogram": diagnostics.score_histogram(scores).orderBy("bin"),
        "r2_density": diagnostics.score_density(scores).orderBy("point"),
        "forecast_previews": rollups.forecast_previews(*forecasts),
        "top_forecast_series": rollups.get_top_series(totals),
    }


def headline(run_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the sales profile, model accuracy, stale rate and safety factor."""
    scores = diagnostics.score_summary(run_tables["validation_r2_by_series"])
    metrics = run_tables["eda_summary"].withColumns(
        {
            "overall": run_tables["run_summary"]
            .select(F.struct("model", "r2_overall"))
            .scalar(),
            "by_series": scores.select(
                F.struct("n_negative", "n_good", "median_r2")
            ).scalar(),
        }
    )
    rate = stale_rate(F.col("total_sales_qty"), F.col("total_stales_qty"))
    return metrics.select(
        *run_tables["eda_summary"].columns,
        "overall.*",
        "by_series.*",
        rate.alias("stale_rate"),
        safety_factor(rate, F.col("overall.r2_overall")).alias("safety_factor"),
    )
