"""Streaming job that maintains each series' latest lags and rolling means for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import HISTORY_FEATURES, SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.history import history_features
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import aggregate_monthly_demand
from shelfcast.operators.series import as_panel, build_series_table
from shelfcast.sources.change_log import ChangeLog
from shelfcast.streaming.job import FeedJob

SCHEMA = (
    "customer_code string, item_code string, last_month date, n_months bigint, "
    "months array<date>, demand array<double>, "
    + ", ".join(f"{name} double" for name in HISTORY_FEATURES)
)


class SeriesStateJob(FeedJob):
    """Maintains one row per series, with its monthly demand and the features derived from it.

    Late data can update or insert any month, so the row keeps the full history. A micro-batch
    upserts only the affected series. The historical `panel` is read on the first start only.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, panel: DataFrame
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._series = ChangeLog(spark, f"{folder}/series", SCHEMA, key=SERIES_KEY)
        self._series.create(_build_series_states(panel))

    def changes(self) -> DataFrame:
        """Return the deduplicated stream of clean lines."""
        return clean_lines(self.uploads()).select(*SERIES_KEY, "sale_date", "net_qty")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the new lines into their series and recompute the features of those series."""
        delta = aggregate_monthly_demand(batch_df)
        previous = as_panel(self._series.lookup(delta, version=batch_id))
        # Both inputs have one row per series and month, so one shuffle by series key is enough.
        by_month = (
            previous.unionByName(delta)
            .repartition(*SERIES_KEY)
            .groupBy(*SERIES_MONTH_KEY)
        )
        self._series.write(
            batch_id + 1,
            _build_series_states(by_month.sum("y").toDF(*SERIES_MONTH_KEY, "y")),
        )

    def result(self) -> DataFrame:
        """Return one row per series, with the history features for the month after `last_month`."""
        return self._series.read().drop("months", "demand")


def _build_series_states(panel: DataFrame) -> DataFrame:
    series = build_series_table(panel).drop("first_month", "n_feature_rows")
    return series.withColumns(history_features("demand"))
