"""Build production, dispatch, route and budget plans from a run's upcoming forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.metrics import GOOD_R2
from shelfcast.functions.stock import dispatch_reduction, pooled_stale_rate
from shelfcast.operators.demand import aggregate_monthly_demand
from shelfcast.operators.joins import join_salted_lookup
from shelfcast.operators.profile import delivery_sums
from shelfcast.operators.ranking import with_running_sums
from shelfcast.operators.rollups import add_periods, roll_up_quarterly, roll_up_yearly

NO_ROUTE = ""
DAYS_IN_MONTH = 30


def build_production_plan(forecast: DataFrame, safety_factor: Column) -> DataFrame:
    """Compute monthly production and quarterly procurement per item, including safety stock."""
    by_item_month = add_periods(forecast).groupBy("item_code", "month_start", "quarter")
    quarter_window = Window.partitionBy("item_code", "quarter")
    return (
        by_item_month.agg(
            F.count("*").alias("n_customers"),
            F.sum("yhat_monthly").alias("forecast_qty"),
        )
        .withColumn(
            "planned_qty", F.greatest("forecast_qty", F.lit(0.0)) * (1 + safety_factor)
        )
        .withColumn("quarter_planned_qty", F.sum("planned_qty").over(quarter_window))
    )


def aggregate_monthly_deliveries(lines: DataFrame) -> DataFrame:
    """Build the panel with monthly delivered units, returned units and `delivery_days`.

    Distinct days are counted with a bitmask, which avoids a shuffle by date.
    """
    day_bit = F.when(F.col("sales_qty") > 0, F.expr("shiftleft(1L, day(sale_date))"))
    delivery_days = F.bit_count(F.bit_or(day_bit)).alias("delivery_days")
    return aggregate_monthly_demand(lines, *delivery_sums(), delivery_days)


def compute_dispatch_sizes(forecast: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute load per delivery: monthly forecast divided by the series' average delivery days."""
    frequency = deliveries.groupBy(*SERIES_KEY).agg(
        F.avg("delivery_days").alias("days_per_month")
    )
    load = F.greatest("yhat_monthly", F.lit(0.0)) / F.col("days_per_month")
    return forecast.join(frequency, SERIES_KEY, "left").select(
        *SERIES_MONTH_KEY, "yhat_monthly", "days_per_month", load.alias("load_qty")
    )


def get_latest_specs(specs: DataFrame) -> DataFrame:
    """Return each item's latest `shelf_life_days` and `case_size`, nulling non-positive values."""
    latest_values = (
        F.max_by(F.when(F.col(name) > 0, F.col(name)), "spec_id").alias(name)
        for name in ("shelf_life_days", "case_size")
    )
    return specs.groupBy("item_code").agg(*latest_values)


def compute_dispatch_adjustments(
    forecast: DataFrame, deliveries: DataFrame, scores: DataFrame, specs: DataFrame
) -> DataFrame:
    """Propose conservative dispatch terms for series with deliveries and `r2` below `GOOD_R2`.

    `dispatch_reduction` is applied once to the monthly forecast, so `coverage` (visits times load
    as a share of the forecast) stays above 75%. The reduction is split equally between visits and
    load, with two constraints: at least one visit a month remains, and visits are not reduced if
    the interval between them would exceed the shelf life.

    The minimum order is the series' lowest monthly demand per proposed visit, capped at the
    proposed load. It is rounded down to whole cases (whole units below one case) and is at least 1.
    """
    days = F.col("days_per_month")
    demand = F.col("forecast_per_month")
    delivery_stats = deliveries.groupBy(*SERIES_KEY).agg(
        pooled_stale_rate().alias("stale_rate"),
        F.avg("delivery_days").alias("days_per_month"),
        F.min("y").alias("quietest_month"),
    )
    avg_forecast = forecast.groupBy(*SERIES_KEY).agg(
        F.avg(F.greatest("yhat_monthly", F.lit(0.0))).alias("forecast_per_month")
    )
    low_r2 = scores.filter(F.col("r2") < GOOD_R2).select(*SERIES_KEY, "r2")
    low_r2 = low_r2.join(delivery_stats.filter(days.isNotNull()), SERIES_KEY).join(
        avg_forecast, SERIES_KEY
    )

    reduction = dispatch_reduction(F.col("stale_rate"), F.col("r2"))
    min_visits = F.least(
        days, F.coalesce(DAYS_IN_MONTH / F.col("shelf_life_days"), F.lit(0.0))
    )
    visits = F.greatest(days * F.sqrt(1 - reduction), min_visits, F.lit(1.0))
    load = demand * (1 - reduction) / visits
    min_order = F.greatest(
        F.floor(F.least(F.col("quietest_month") / visits, load)), F.lit(1)
    )
    remainder = F.when(
        min_order >= F.col("case_size"), min_order % F.col("case_size")
    ).otherwise(0)
    return join_salted_lookup(
        low_r2, specs, on=["item_code"], spread_by=SERIES_KEY
    ).select(
        *low_r2.drop("quietest_month").columns,
        "shelf_life_days",
        "case_size",
        (demand / days).alias("load_qty"),
        reduction.alias("reduction"),
        visits.alias("proposed_days_per_month"),
        load.alias("proposed_load_qty"),
        (min_order - remainder).alias("proposed_min_order_qty"),
        F.try_divide(visits * load, demand).alias("coverage"),
    )


def compute_route_capacity(forecast: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate quarterly forecasts to routes by their historical share of each series' net demand.

    Series with no route history are allocated entirely to `NO_ROUTE`, preserving forecast totals.
    """
    routed = lines.filter(F.col("route_code").isNotNull() & (F.col("net_qty") > 0))
    volumes = routed.groupBy(*SERIES_KEY, "route_code").agg(
        F.sum("net_qty").alias("route_qty")
    )
    totals = volumes.groupBy(*SERIES_KEY).agg(F.sum("route_qty").alias("series_qty"))
    joined = (
        roll_up_quarterly(forecast)
        .join(totals, SERIES_KEY, "left")
        .join(volumes, SERIES_KEY, "left")
    )
    share = F.coalesce(F.col("route_qty") / F.col("series_qty"), F.lit(1.0))
    route = F.coalesce("route_code", F.lit(NO_ROUTE)).alias("route_code")
    return joined.groupBy(route, "quarter").agg(
        F.count("*").alias("n_series"),
        F.sum(share * F.col("yhat_quarterly")).alias("forecast_qty"),
    )


def compute_budget_shares(forecast: DataFrame) -> DataFrame:
    """Rank customers by descending yearly forecast, with their share and cumulative share."""
    customers = (
        roll_up_yearly(forecast)
        .groupBy("year", "customer_code")
        .agg(F.count("*").alias("n_items"), F.sum("yhat_yearly").alias("forecast_qty"))
    )
    sort_order = [F.round("forecast_qty", 6).desc(), "customer_code"]
    return with_running_sums(
        customers, ["year"], sort_order, summed=["forecast_qty"]
    ).select(
        *customers.columns,
        "position",
        F.try_divide("forecast_qty", "total_forecast_qty").alias("share"),
        F.try_divide("running_forecast_qty", "total_forecast_qty").alias(
            "cumulative_share"
        ),
    )
