"""The seven Parquet tables of a sales warehouse, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import RAW_COLUMNS

_RAW_LINE_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
_RUN_SERIES_MONTH = (
    "run_id bigint, customer_code string, item_code string, month_start date"
)

TABLE_SCHEMAS = {
    # Raw sales history, with every column stored as a string.
    "route_sales": _RAW_LINE_SCHEMA,
    # Incremental sales lines uploaded from the vans. Rows with the same line_id are duplicates.
    "sales_feed": f"line_id bigint, uploaded_at timestamp_ntz, {_RAW_LINE_SCHEMA}",
    # Whole CSV files from distributors, one row for each time a file was received.
    "sales_exports": (
        "export_id bigint, file_name string, received_at timestamp_ntz, content string"
    ),
    # Registry of previous forecasting runs, one row per run.
    "forecast_runs": "run_id bigint, started_at timestamp_ntz, last_month date, model string",
    # Outputs of those runs. Rows with the same run, series and month are duplicates.
    "forecast_archive": f"{_RUN_SERIES_MONTH}, yhat_monthly double",
    "holdout_predictions": f"{_RUN_SERIES_MONTH}, yhat_base double, yhat_ridge double",
    # Shelf life and case size per item. The row with the highest spec_id is the current one.
    "item_specs": "spec_id bigint, item_code string, shelf_life_days int, case_size int",
}


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read `<warehouse>/<name>.parquet`, which may be one file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")
