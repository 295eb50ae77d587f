"""Window-based lags and rolling means over a panel, covering arbitrary lags and warm-up months.

These are intended for exploratory analysis. Model inputs are built in `features`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, ROLLING_SIZES, SERIES_KEY
from shelfcast.functions.months import months_apart


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("month_start")


def add_lags(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `lag_<k>`, the demand k rows earlier. Gaps are skipped; see `fill_gaps`."""
    window = _series_window()
    return panel.withColumns({f"lag_{k}": F.lag("y", k).over(window) for k in lags})


def add_rolling_means(
    panel: DataFrame,
    window_sizes: Sequence[int] = ROLLING_SIZES,
    *,
    leak_free: bool = False,
) -> DataFrame:
    """Add `rolling_<n>`, the mean demand over n rows, or null until the window is full.

    The frame ends at the current row, or at the previous row if `leak_free`. These windows
    share one shuffle and one sort with those of `add_lags`.
    """
    frame_end = -1 if leak_free else 0

    def rolling_mean(n: int) -> Column:
        frame = _series_window().rowsBetween(frame_end - n + 1, frame_end)
        return F.when(F.count("y").over(frame) == n, F.avg("y").over(frame))

    return panel.withColumns({f"rolling_{n}": rolling_mean(n) for n in window_sizes})


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Add a zero-demand row, flagged `is_gap`, for each missing month within a series."""
    months_to_next = months_apart(
        "month_start", F.lead("month_start").over(_series_window())
    )
    spans = panel.withColumn("span", F.coalesce(months_to_next, F.lit(1)))
    exploded = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    is_gap = F.col("offset") > 0
    return exploded.select(
        *SERIES_KEY,
        F.add_months("month_start", F.col("offset")).alias("month_start"),
        is_gap.alias("is_gap"),
        F.when(is_gap, 0.0).otherwise(F.col("y")).alias("y"),
    )
