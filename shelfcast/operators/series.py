"""The series table: one row per customer and item, containing its full demand history.

Building it is the last shuffle of the panel. Feature rows, holdouts and forecast seeds are all
derived from a single series row, and lookups are joined once per series instead of once per month.

A row holds one entry per observed month, regardless of the number of sales lines. The valid date
range caps that at 7,008 entries, or about 84 kB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, WARMUP_MONTHS


def build_series_table(panel: DataFrame) -> DataFrame:
    """Build one row per series with its date range and `months` and `demand` arrays, newest first.

    `n_feature_rows` counts the months after the warm-up, for which every lag exists.
    """
    observations = F.sort_array(F.collect_list(F.struct("month_start", "y")), asc=False)
    series = panel.groupBy(*SERIES_KEY).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.count("*").alias("n_months"),
        observations.alias("observed"),
    )
    return series.selectExpr(
        "* EXCEPT (observed)",
        f"greatest(n_months - {WARMUP_MONTHS}, 0) AS n_feature_rows",
        "observed.month_start AS months",
        "observed.y AS demand",
    )


def explode_latest_months(series: DataFrame, count_col: str) -> DataFrame:
    """Explode each series into its latest N observed months, where N is read from `count_col`.

    Adds `month_start`, that month's demand `y`, and its `age`, which is 0 for the latest month.
    """
    months = F.posexplode(F.slice("months", 1, count_col)).alias("age", "month_start")
    return series.select("*", months).withColumn("y", F.get("demand", "age"))


def as_panel(series: DataFrame) -> DataFrame:
    """Convert a series table back to a panel with one row per series and observed month."""
    return explode_latest_months(series, "n_months").select(
        *SERIES_KEY, "month_start", "y"
    )
