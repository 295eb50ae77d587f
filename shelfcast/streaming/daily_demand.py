"""Streaming job that aggregates daily net demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.cleaning import clean_uploads
from shelfcast.operators.demand import daily_demand
from shelfcast.sources.change_log import ChangeLog
from shelfcast.streaming.job import FeedJob

SCHEMA = (
    "customer_code string, item_code string, sale_date date, n_lines bigint, net_qty double, "
    "n_late bigint"
)


class DailyDemandJob(FeedJob):
    """Maintains net demand per series and day. Late data updates its sale date, however old."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        super().__init__(spark, inbox, folder)
        self._days = ChangeLog(
            spark, f"{folder}/days", SCHEMA, key=[*SERIES_KEY, "sale_date"]
        )

    def changes(self) -> DataFrame:
        """Return the stream of updated totals for the days affected by each micro-batch."""
        n_late = F.count_if(F.col("days_late") > 0).alias("n_late")
        return daily_demand(
            clean_uploads(self.uploads()), F.count("*").alias("n_lines"), n_late
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated daily totals into the change log."""
        self._days.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return one row per series and day."""
        return self._days.read()
