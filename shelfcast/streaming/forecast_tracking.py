"""Streaming job that tracks month-to-date demand against the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_MONTH_KEY
from shelfcast.operators.cleaning import clean_uploads
from shelfcast.operators.demand import aggregate_monthly_demand
from shelfcast.sources.change_log import ChangeLog
from shelfcast.sources.stored_table import write_once
from shelfcast.streaming.job import FeedJob

SCHEMA = (
    "customer_code string, item_code string, month_start date, feed_qty double, "
    "actual_qty double, yhat_monthly double, attainment double"
)


class ForecastTracker(FeedJob):
    """Tracks demand to date as a fraction of the forecast, for each series and month with uploads.

    The historical `panel` and a single run's `forecast` are read on the first start only.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        panel: DataFrame,
        forecast: DataFrame,
    ) -> None:
        super().__init__(spark, inbox, folder)
        # Sort by month so that a micro-batch reads only the row groups for its months.
        baseline = panel.join(forecast, SERIES_MONTH_KEY, "full").hint(
            "rebalance", "month_start"
        )
        self._baseline = write_once(
            baseline.sortWithinPartitions("month_start"), f"{folder}/baseline"
        )
        self._tracking = ChangeLog(
            spark, f"{folder}/tracking", SCHEMA, key=SERIES_MONTH_KEY
        )

    def changes(self) -> DataFrame:
        """Return the stream of updated feed totals for the months affected by each micro-batch."""
        return aggregate_monthly_demand(
            clean_uploads(self.uploads())
        ).withColumnRenamed("y", "feed_qty")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute forecast attainment for the updated months and upsert those rows."""
        months = [
            month for (month,) in batch_df.select("month_start").distinct().collect()
        ]
        baseline = self._baseline.filter(F.col("month_start").isin(months))
        actual = F.col("feed_qty") + F.coalesce("y", F.lit(0.0))
        forecast = F.col("yhat_monthly")
        upserts = batch_df.join(baseline, SERIES_MONTH_KEY, "left").select(
            *batch_df.columns,
            actual.alias("actual_qty"),
            forecast,
            F.when(forecast > 0, F.try_divide(actual, forecast)).alias("attainment"),
        )
        self._tracking.write(batch_id, upserts)

    def result(self) -> DataFrame:
        """Return one row per series and month."""
        return self._tracking.read()
