"""Seasonal fallbacks: each item's mean demand per customer by calendar month.

They replace the history features of series with too little history to forecast from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.joins import join_salted_lookup
from shelfcast.operators.series import as_panel


def compute_seasonal_fallbacks(panel: DataFrame) -> DataFrame:
    """Return one row per item with its 12 `fallbacks`, ordered January to December.

    A fallback is the item's mean demand in that calendar month. Months with no sales use
    `item_mean`, the unweighted mean of the other monthly means.
    """
    monthly_stats = panel.groupBy(
        "item_code", F.month("month_start").alias("month")
    ).agg(F.expr("struct(avg(y) AS mean, count(*) AS n_rows) AS observed"))
    item_stats = monthly_stats.groupBy("item_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "observed"))).alias(
            "by_month"
        ),
        F.avg("observed.mean").alias("item_mean"),
    )
    fallbacks_expr = (
        "transform(sequence(1, 12), month -> coalesce(by_month[month].mean, item_mean))"
    )
    return item_stats.withColumn("fallbacks", F.expr(fallbacks_expr))


def add_fallbacks(series: DataFrame) -> DataFrame:
    """Join each item's `fallbacks` onto a materialized series table."""
    lookup = compute_seasonal_fallbacks(as_panel(series)).select(
        "item_code", "fallbacks"
    )
    return join_salted_lookup(series, lookup, on=["item_code"], spread_by=SERIES_KEY)


def build_item_seasonal_profile(panel: DataFrame) -> DataFrame:
    """Return 12 rows per item with each month's fallback and its underlying statistics."""
    item_months = compute_seasonal_fallbacks(panel).selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )
    return item_months.selectExpr(
        "item_code",
        "month",
        "coalesce(by_month[month].n_rows, 0) AS n_rows",
        "by_month[month].mean AS month_mean",
        "item_mean",
        "element_at(fallbacks, month) AS fallback",
    )
