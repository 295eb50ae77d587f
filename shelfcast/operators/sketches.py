"""Approximate aggregates from mergeable sketches, whose shuffle size doesn't grow with cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.months import quarter_label
from shelfcast.operators.demand import sale_month
from shelfcast.operators.diagnostics import defined_scores

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

SCORE_PERCENTS = (5, 25, 50, 75, 95)
DEMAND_PERCENTS = (50, 90, 99)


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on update order. Merging it with itself keeps only
    # the registers, so the estimate is deterministic for a given set of codes.
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(sketch_col)


def _approx_quantiles(value_col: str, percents: Sequence[int]) -> Column:
    return F.percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )


def estimate_active_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers, items, routes and series per month, quarter, year and overall.

    Sketches are built once per month and then merged for the longer periods.
    """
    dimensions = {
        "n_customers": F.col("customer_code"),
        "n_items": F.col("item_code"),
        "n_routes": F.col("route_code"),
        "n_series": F.xxhash64(*SERIES_KEY),
    }
    monthly_sketches = lines.groupBy(sale_month()).agg(
        F.count("*").alias("n_lines"),
        *(
            F.hll_sketch_agg(code, REGISTER_BITS).alias(name)
            for name, code in dimensions.items()
        ),
    )
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        quarter_label("month_start"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    by_period = monthly_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(
        F.sum("n_lines").alias("n_lines"), *map(_estimate_distinct_count, dimensions)
    )


def estimate_item_demand_quantiles(
    panel: DataFrame, percents: Sequence[int] = DEMAND_PERCENTS
) -> DataFrame:
    """Compute each item's exact mean and approximate quantiles of monthly demand per customer."""
    quantiles = _approx_quantiles("y", percents)
    return panel.groupBy("item_code").agg(
        F.count("*").alias("n_rows"),
        F.avg("y").alias("mean_y"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def estimate_score_quantiles(
    scores: DataFrame, by: Sequence[str] = (), percents: Sequence[int] = SCORE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of per-series R-squared where defined, with one row per percentile."""
    grouped = defined_scores(scores).groupBy(*by)
    quantiles = grouped.agg(
        F.count("*").alias("n_series"), _approx_quantiles("r2", percents).alias("r2")
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percents)), "r2")).alias(
        "percent", "r2"
    )
    return quantiles.select(*by, "n_series", exploded).select(
        *by, "percent", "n_series", "r2"
    )
