"""Time-based train/validation splits of feature rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.months import trailing_window_start
from shelfcast.operators.features import build_feature_rows

HOLDOUT_MONTHS = 5


def common_cutoff(series: DataFrame, holdout_months: int = HOLDOUT_MONTHS) -> Column:
    """Return the first month of the holdout ending at the latest feature month across all series."""
    latest_month = series.filter("n_feature_rows > 0").agg(F.max("last_month")).scalar()
    return trailing_window_start(latest_month, holdout_months)


def _split_at_cutoff(series_with_cutoff: DataFrame, leak_free: bool) -> DataFrame:
    feature_rows = build_feature_rows(series_with_cutoff, leak_free=leak_free)
    return feature_rows.withColumn("is_valid", F.expr("month_start >= cutoff"))


def split_by_time(
    series: DataFrame, holdout_months: int = HOLDOUT_MONTHS, *, leak_free: bool = False
) -> DataFrame:
    """Build feature rows with a common `cutoff`; `is_valid` flags validation rows on or after it."""
    return _split_at_cutoff(
        series.withColumn("cutoff", common_cutoff(series, holdout_months)), leak_free
    )


def split_per_series(
    series: DataFrame, holdout_months: int = HOLDOUT_MONTHS, *, leak_free: bool = False
) -> DataFrame:
    """Split like `split_by_time`, but derive each series' cutoff from its own last month.

    Series without feature rows on both sides of their cutoff are excluded.
    """
    series_with_cutoff = series.withColumn(
        "cutoff", trailing_window_start("last_month", holdout_months)
    )
    return _split_at_cutoff(
        series_with_cutoff.filter("get(months, int(n_feature_rows) - 1) < cutoff"),
        leak_free,
    )


def compute_series_holdout_sizes(
    series: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Count the rows on each side of `split_per_series`, and the holdout rows used in training.

    A series that ended early is scored on months in the common split's training set;
    `n_trained_on` measures this leakage.
    """
    feature_rows = split_per_series(series, holdout_months).withColumn(
        "is_trained_on", F.col("month_start") < common_cutoff(series, holdout_months)
    )
    return feature_rows.groupBy(*SERIES_KEY, "cutoff").agg(
        F.count_if(~F.col("is_valid")).alias("n_before"),
        F.count_if("is_valid").alias("n_holdout"),
        F.count_if(F.col("is_valid") & F.col("is_trained_on")).alias("n_trained_on"),
    )
