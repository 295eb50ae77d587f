"""Input tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import archive
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import aggregate_monthly_demand
from shelfcast.operators.series import build_series_table
from shelfcast.plans.forecasting import prepare_series
from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import read_table


class Inputs:
    """Input DataFrames for a warehouse. The `stored_` methods materialize their result for reuse."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        self.spark = spark
        self._warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        """Read a warehouse table without transforming it."""
        return read_table(self.spark, self._warehouse, name)

    def lines(self) -> DataFrame:
        """Return the cleaned sales history lines."""
        return clean_lines(self.table("route_sales"))

    def panel(self) -> DataFrame:
        """Return net demand per series and month."""
        return aggregate_monthly_demand(self.lines())

    def stored_panel(self) -> DataFrame:
        """Materialize and return `panel`."""
        return materialize(self.panel(), "panel")

    def series(self) -> DataFrame:
        """Return one row per series with its demand history."""
        return build_series_table(self.panel())

    def stored_series(self) -> DataFrame:
        """Materialize and return `series`."""
        return materialize(self.series(), "series")

    def stored_spans(self) -> DataFrame:
        """Materialize `series` without the monthly arrays, avoiding the cost of building them."""
        return materialize(self.series().drop("months", "demand"), "spans")

    def stored_encoded(self) -> DataFrame:
        """Materialize `series` with frequency encodings."""
        return prepare_series(self.panel())

    def runs(self) -> DataFrame:
        """Return the metadata table of archived runs."""
        return self.table("forecast_runs")

    def forecasts(self) -> DataFrame:
        """Return the valid forecasts of all archived runs."""
        return archive.get_valid_forecasts(self.table("forecast_archive"))

    def latest_forecasts(self) -> DataFrame:
        """Return the valid forecasts of the latest run."""
        return archive.latest_forecasts(self.table("forecast_archive"), self.runs())

    def upcoming_forecasts(self) -> DataFrame:
        """Return the latest run's forecasts for the months after its `last_month`."""
        return archive.upcoming_forecasts(self.table("forecast_archive"), self.runs())

    def predictions(self) -> DataFrame:
        """Return the holdout predictions of all archived runs."""
        return self.table("holdout_predictions")

    def latest_predictions(self) -> DataFrame:
        """Return the holdout predictions of the latest run."""
        return self.predictions().filter(archive.is_latest_run(self.runs()))

    def scored(self, panel: DataFrame) -> DataFrame:
        """Join all holdout predictions to the actual demand in `panel`."""
        return archive.join_predictions_to_actuals(self.predictions(), panel)
