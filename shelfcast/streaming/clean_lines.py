"""Streaming job that cleans uploaded sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.cleaning import clean_uploads, dropped_lines
from shelfcast.sources.stored_table import read_or_empty
from shelfcast.sources.warehouse import TABLE_SCHEMAS
from shelfcast.streaming.job import FeedJob

CLEAN_SCHEMA = (
    "line_id bigint, sale_date date, item_code string, route_code string, customer_code string, "
    "sales_qty double, stales_qty double, net_qty double, days_late int"
)
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['sales_feed']}, charged_to string"


class CleanLinesJob(FeedJob):
    """Appends each uploaded line exactly once to either the clean or the quarantine table."""

    def changes(self) -> DataFrame:
        """Return the deduplicated stream of uploaded lines."""
        return self.uploads()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch to its own partition, which is overwritten on replay."""
        tables = {
            "clean": clean_uploads(batch_df).drop("uploaded_at"),
            "set_aside": dropped_lines(batch_df),
        }
        for name, df in tables.items():
            df.write.parquet(f"{self.folder}/{name}/batch={batch_id}", mode="overwrite")

    def result(self) -> DataFrame:
        """Return the clean lines, with the number of days from sale to upload."""
        return read_or_empty(self.spark, f"{self.folder}/clean", CLEAN_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the raw quarantined lines, each with the column that caused its rejection."""
        return read_or_empty(self.spark, f"{self.folder}/set_aside", QUARANTINE_SCHEMA)
