"""Streaming job that monitors routes for elevated stale rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.months import month_start
from shelfcast.functions.stock import pooled_stale_rate
from shelfcast.operators.cleaning import clean_uploads
from shelfcast.operators.profile import delivery_sums
from shelfcast.sources.stored_table import StoredTable, write_once
from shelfcast.streaming.job import FeedJob

# Four-week windows starting every Monday. Spark aligns windows to 1 January 1970, a Thursday.
WINDOW_LENGTH = "28 days"
WINDOW_STEP = "7 days"
FIRST_MONDAY = "4 days"

# A rate must exceed the historical rate by more than floating-point error to raise an alert.
ALERT_MARGIN = 1e-9

SCHEMA = (
    "route_code string, window_start date, n_lines bigint, sales_qty double, stales_qty double, "
    "stale_rate double, history_rate double, is_alert boolean, month_start date"
)


class RouteStaleMonitor(FeedJob):
    """Compares each route's stale rate over sliding sale-date windows with its historical rate.

    The clean `history` lines are read on the first start only.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, history: DataFrame
    ) -> None:
        super().__init__(spark, inbox, folder)
        rates = history.groupBy("route_code").agg(
            pooled_stale_rate().alias("history_rate")
        )
        self._history_rates = write_once(rates, f"{folder}/history_rates")
        self._windows = StoredTable(
            spark, f"{folder}/windows", SCHEMA, partition="month_start"
        )

    def changes(self) -> DataFrame:
        """Return the stream of updated totals for the windows affected by each micro-batch."""
        lines = clean_uploads(self.uploads()).filter(F.col("route_code").isNotNull())
        event_time = F.col("sale_date").cast("timestamp_ntz")
        window = F.window(event_time, WINDOW_LENGTH, WINDOW_STEP, FIRST_MONDAY)
        totals = lines.groupBy("route_code", window).agg(
            F.count("*").alias("n_lines"),
            *delivery_sums(),
            pooled_stale_rate().alias("stale_rate"),
        )
        return totals.withColumn(
            "window_start", F.col("window.start").cast("date")
        ).drop("window")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute the alert flag for the updated windows and upsert them."""
        rate_diff = F.col("stale_rate") - F.col("history_rate")
        flagged = batch_df.join(self._history_rates, "route_code", "left").withColumns(
            {
                "is_alert": F.coalesce(rate_diff > ALERT_MARGIN, F.lit(False)),
                "month_start": month_start("window_start"),
            }
        )
        self._windows.upsert(str(batch_id), flagged, key=["route_code", "window_start"])

    def result(self) -> DataFrame:
        """Return one row per route and window."""
        return self._windows.read().drop("month_start")
