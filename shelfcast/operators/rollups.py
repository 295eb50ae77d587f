"""Rollups and previews of monthly forecasts.

For tables that contain several runs, pass `by=["run_id"]` to process each run separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.months import quarter_label
from shelfcast.operators.ranking import take_first_n_per_group

PREVIEW_ROWS = 10
TOP_SERIES = 10


def add_periods(forecast: DataFrame) -> DataFrame:
    """Add the calendar `quarter`, such as 2026Q1, and `year` of each forecast month."""
    return forecast.withColumns(
        {"quarter": quarter_label("month_start"), "year": F.year("month_start")}
    )


def _roll_up(
    forecast: DataFrame, period_col: str, total_col: str, by: Sequence[str]
) -> DataFrame:
    grouped = add_periods(forecast).groupBy(*by, *SERIES_KEY, period_col)
    return grouped.agg(
        F.sum("yhat_monthly").alias(total_col), F.count("*").alias("n_months")
    )


def roll_up_quarterly(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the forecast per series and calendar quarter. Incomplete quarters are not scaled up."""
    return _roll_up(forecast, "quarter", "yhat_quarterly", by)


def roll_up_yearly(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the forecast per series and calendar year. Incomplete years are not scaled up."""
    return _roll_up(forecast, "year", "yhat_yearly", by)


def total_forecast(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the forecast across all series per month.

    Each series is forecast from its own last month, so the number of series varies by month.
    """
    return forecast.groupBy(*by, "month_start").agg(
        F.sum("yhat_monthly").alias("total_forecast"), F.count("*").alias("n_series")
    )


def compute_series_totals(
    forecast: DataFrame, by: Sequence[str] = (), value: str = "yhat_monthly"
) -> DataFrame:
    """Compute each series' `forecast_total` across all periods."""
    return forecast.groupBy(*by, *SERIES_KEY).agg(F.sum(value).alias("forecast_total"))


def get_top_series(
    totals: DataFrame, by: Sequence[str] = (), n: int = TOP_SERIES
) -> DataFrame:
    """Return the top `n` series, ranked by rounded total so floating-point error can't break ties."""
    top_series = take_first_n_per_group(
        totals, [-F.round("forecast_total", 6), *SERIES_KEY], n, by
    )
    return top_series.select(*by, "position", *SERIES_KEY, "forecast_total")


def history_vs_forecast(history: DataFrame, forecast_totals: DataFrame) -> DataFrame:
    """Union monthly historical and forecast totals. A month can have a row for each."""

    def label_totals(totals: DataFrame, kind: str, value_col: str) -> DataFrame:
        return totals.select(
            F.lit(kind).alias("kind"), "month_start", F.col(value_col).alias("total")
        )

    history_totals = label_totals(history, "history", "total_net")
    return history_totals.unionByName(
        label_totals(forecast_totals, "forecast", "total_forecast")
    )


def forecast_previews(
    monthly: DataFrame, quarterly: DataFrame, yearly: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows of each forecast table, ordered by series and period."""

    def build_preview(name: str, df: DataFrame, period: Column) -> DataFrame:
        projected = df.select(
            *SERIES_KEY,
            period.cast("string").alias("period"),
            F.col(f"yhat_{name}").alias("yhat"),
        )
        first_rows = take_first_n_per_group(projected, [*SERIES_KEY, "period"], n)
        return first_rows.select(
            F.lit(name).alias("table_name"), "position", *projected.columns
        )

    previews = [
        build_preview("monthly", monthly, F.col("month_start")),
        build_preview("quarterly", quarterly, F.col("quarter")),
        build_preview("yearly", yearly, F.col("year")),
    ]
    return reduce(DataFrame.unionByName, previews)
