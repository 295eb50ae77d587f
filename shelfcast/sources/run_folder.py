"""The output folder of a forecasting run: nine CSV tables and a status file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.concurrency import map_concurrently
from shelfcast.errors import IncompleteRunError
from shelfcast.sources.csv_tables import read_csv, write_csv
from shelfcast.sources.filesystem import SparkPath, reserve_outputs

STARTED = "started"
VALIDATED = "validated"
FINISHED = "finished"
_STATUS_FILE = "_STATUS.json"


@dataclass(frozen=True)
class OutputTable:
    """An output table's DDL schema, with columns in file order, and its sort keys."""

    columns: str
    order: Sequence[str] = ()


_SERIES = "customer_code string, item_code string"

OUTPUT_TABLES = {
    "eda_summary": OutputTable(
        "date_min date, date_max date, n_rows bigint, n_customers bigint, n_items bigint, "
        "n_routes bigint, total_sales_qty double, total_stales_qty double, total_net_qty double"
    ),
    "validation_metrics": OutputTable(
        "metric string, value double, model string", ["metric"]
    ),
    "validation_r2_by_series": OutputTable(f"{_SERIES}, r2 double", SERIES_KEY),
    "run_summary": OutputTable(
        "r2_overall double, model string, train_rows bigint, valid_rows bigint, total_rows bigint"
    ),
    "forecast_monthly": OutputTable(
        f"{_SERIES}, month_start date, yhat_monthly double, quarter string, year int",
        SERIES_MONTH_KEY,
    ),
    "forecast_quarterly": OutputTable(
        f"{_SERIES}, quarter string, yhat_quarterly double", [*SERIES_KEY, "quarter"]
    ),
    "forecast_yearly": OutputTable(
        f"{_SERIES}, year int, yhat_yearly double", [*SERIES_KEY, "year"]
    ),
    "viz_total_history": OutputTable(
        "month_start date, total_net double", ["month_start"]
    ),
    "viz_total_forecast": OutputTable(
        "month_start date, total_forecast double", ["month_start"]
    ),
}

# CSV headers that downstream planning tools expect, where they differ from the column names.
FILE_HEADERS = {
    "customer_code": "Customer Code",
    "item_code": "Item Code",
    "month_start": "MonthStart",
    "total_net": "Total_Net",
    "total_forecast": "Total_Forecast",
}


class RunFolder:
    """Writes and reads the tables of one run.

    `_STATUS.json` records the run that owns the folder and its state. A writer marks the folder
    started before writing any table and finished after the last, and readers accept only a
    finished folder, so tables from different runs are never mixed. If there is no status file yet,
    part files in a table's folder are treated as an earlier run's output and overwritten; any
    other file there raises `OutputConflictError`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._status = SparkPath(spark, f"{location}/{_STATUS_FILE}")

    def state(self, run_id: str | None = None) -> str | None:
        """Return the owning run's state, or None if there is no owner or it is not `run_id`."""
        return self._status_of(run_id).get("state")

    def kept_series(self, run_id: str) -> str | None:
        """Return the run's series path, if it stopped after validation and the data still exists."""
        location = self._status_of(run_id).get("series")
        return (
            location
            if location and SparkPath(self.spark, location).has_entries()
            else None
        )

    def mark(self, run_id: str, state: str, **metadata: str) -> None:
        """Record that `run_id` owns the folder and has reached `state`."""
        self._claim()
        self._status.write_text(json.dumps({"run": run_id, "state": state, **metadata}))

    def _claim(self) -> None:
        has_unexpected_files = SparkPath.has_other_than_parts
        reserve_outputs(
            self.spark, self.location, OUTPUT_TABLES, _STATUS_FILE, has_unexpected_files
        )

    def _status_of(self, run_id: str | None) -> dict[str, str]:
        status = json.loads(self._status.read_text() or "{}")
        return status if run_id in (None, status.get("run")) else {}

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables. Rows are sorted across part files in file name order."""
        self._claim()
        map_concurrently(
            self.spark, lambda name: self._write_table(name, tables[name]), tables
        )

    def read(self) -> dict[str, DataFrame]:
        """Read all tables with internal column names; raise `IncompleteRunError` if unfinished."""
        missing = [
            name
            for name in OUTPUT_TABLES
            if not SparkPath(self.spark, f"{self.location}/{name}").exists()
        ]
        if missing:
            raise IncompleteRunError(
                f"{self.location} lacks the tables {', '.join(missing)}."
            )
        if self.state() != FINISHED:
            raise IncompleteRunError(f"The run in {self.location} has not finished.")
        return {name: self.read_table(name) for name in OUTPUT_TABLES}

    def read_table(self, name: str) -> DataFrame:
        """Read one table, whether or not the run has finished."""
        schema = StructType.fromDDL(OUTPUT_TABLES[name].columns)
        file_schema = StructType(
            [
                StructField(FILE_HEADERS.get(f.name, f.name), f.dataType)
                for f in schema.fields
            ]
        )
        return read_csv(self.spark, f"{self.location}/{name}", file_schema).toDF(
            *schema.names
        )

    def _write_table(self, name: str, df: DataFrame) -> None:
        spec = OUTPUT_TABLES[name]
        df = df.select(*StructType.fromDDL(spec.columns).names)
        if spec.order:
            df = df.orderBy(*spec.order)
        write_csv(
            df.withColumnsRenamed(FILE_HEADERS), f"{self.location}/{name}", replace=True
        )
