"""Daily and monthly net demand aggregations, with trend and seasonality views.

The monthly table, called the panel, has one row per series and observed month. Each series has at
most twelve rows a year regardless of its sales line count, so window partitions by series stay
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.months import month_index, month_start


def sale_month() -> Column:
    """Truncate `sale_date` to the month, aliased as `month_start`."""
    return month_start("sale_date").alias("month_start")


def daily_demand(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate net quantity and any `extra_aggs` per series and day, across routes."""
    return lines.groupBy(*SERIES_KEY, "sale_date").agg(
        F.sum("net_qty").alias("net_qty"), *extra_aggs
    )


def aggregate_monthly_demand(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the panel: net quantity `y` and any `extra_aggs` per series and month.

    Months without sales lines are not filled in.
    """
    return lines.groupBy(*SERIES_KEY, sale_month()).agg(
        F.sum("net_qty").alias("y"), *extra_aggs
    )


def latest_month(df: DataFrame) -> Column:
    """Return the maximum `month_start` as a scalar subquery."""
    return df.agg(F.max("month_start")).scalar()


def aggregate_total_history(panel: DataFrame) -> DataFrame:
    """Sum net demand across all series per month."""
    return panel.groupBy("month_start").agg(F.sum("y").alias("total_net"))


def aggregate_total_history_from_lines(lines: DataFrame) -> DataFrame:
    """Compute monthly totals directly from clean lines, avoiding the panel's shuffle."""
    return aggregate_total_history(
        lines.select(sale_month(), F.col("net_qty").alias("y"))
    )


def seasonality(history: DataFrame) -> DataFrame:
    """Average the monthly totals by month of the year."""
    return history.groupBy(F.month("month_start").alias("month")).agg(
        F.count("*").alias("n_years"), F.avg("total_net").alias("avg_total_net")
    )


def compute_item_trend(panel: DataFrame) -> DataFrame:
    """Compute each item's monthly demand, customer count and year-over-year demand ratio."""
    monthly = panel.groupBy("item_code", "month_start").agg(
        F.sum("y").alias("net_qty"), F.count("*").alias("n_customers")
    )
    item_window = Window.partitionBy("item_code").orderBy(month_index("month_start"))
    prior_year_qty = F.max("net_qty").over(item_window.rangeBetween(-12, -12))
    return monthly.withColumn("prior_year_qty", prior_year_qty).withColumn(
        "year_ratio", F.try_divide("net_qty", "prior_year_qty")
    )
