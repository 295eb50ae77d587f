"""Profiles of the clean sales lines: overall, by month, by customer and by route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import CLEAN_COLUMNS, CODE_COLUMNS, QUANTITY_COLUMNS
from shelfcast.functions.stock import pooled_stale_rate, stale_rate
from shelfcast.operators.demand import sale_month
from shelfcast.operators.grouping import repartition_for_grouping
from shelfcast.operators.ranking import with_rank


def delivery_sums() -> list[Column]:
    """Return aggregate expressions for total delivered and returned units."""
    return [F.sum(name).alias(name) for name in ("sales_qty", "stales_qty")]


def as_subtotals(lines: DataFrame) -> DataFrame:
    """Convert lines to the subtotal schema, with `n_rows` = 1 and `last_date` = `sale_date`."""
    return lines.withColumns(
        {"last_date": F.col("sale_date"), "n_rows": F.lit(1).cast("long")}
    )


def subtotal_measures() -> list[Column]:
    """Return aggregate expressions that roll subtotals up to a coarser grain."""
    return [
        F.min("sale_date").alias("sale_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in ["n_rows", *QUANTITY_COLUMNS]),
    ]


def monthly_subtotals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute subtotals and any `extra_aggs` per series, route and month.

    The result can replace the lines as input to both `build_sales_profile` and
    `aggregate_monthly_demand`, so a job that needs both scans its source only once.
    """
    grouped = as_subtotals(lines).groupBy(*CODE_COLUMNS, sale_month())
    return grouped.agg(*subtotal_measures(), *extra_aggs).drop("month_start")


def build_sales_profile(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with any `extra_aggs`, the date range, exact counts and total quantities."""
    return subtotals.agg(
        *extra_aggs,
        F.min("sale_date").alias("date_min"),
        F.max("last_date").alias("date_max"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count_distinct("customer_code").alias("n_customers"),
        F.count_distinct("item_code").alias("n_items"),
        F.count_distinct("route_code").alias("n_routes"),
        *(
            F.coalesce(F.sum(name), F.lit(0.0)).alias(f"total_{name}")
            for name in QUANTITY_COLUMNS
        ),
    )


def reconcile_quantities(lines: DataFrame, max_lines: int | None = None) -> DataFrame:
    """Report how much monthly net demand comes from flooring at zero and from duplicate lines.

    Triggers a count to size the partitions unless `max_lines` provides an upper bound.
    """
    occurrences = F.col("count")
    sales = F.col("sales_qty")
    stales = F.col("stales_qty")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    n_lines = lines.count() if max_lines is None else max_lines
    repartitioned = repartition_for_grouping(
        lines, ["sale_date", *CODE_COLUMNS], n_lines
    )
    line_counts = repartitioned.groupBy(*CLEAN_COLUMNS).count()
    return line_counts.groupBy(sale_month()).agg(
        F.sum(occurrences).alias("n_lines"),
        *(F.sum(occurrences * F.col(name)).alias(name) for name in QUANTITY_COLUMNS),
        count_lines_where(stales > sales).alias("n_floored"),
        F.sum(occurrences * F.greatest(stales - sales, F.lit(0.0))).alias(
            "floored_qty"
        ),
        count_lines_where((sales < 0) | (stales < 0)).alias("n_negative"),
        F.sum(occurrences - 1).alias("n_repeats"),
        F.sum((occurrences - 1) * F.col("net_qty")).alias("repeated_net_qty"),
    )


def build_customer_profile(lines: DataFrame) -> DataFrame:
    """Summarize each customer's activity, volume and stale rate, ranked by net quantity."""
    customers = lines.groupBy("customer_code").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("n_lines"),
        F.count_distinct("sale_date").alias("n_days"),
        F.count_distinct("item_code").alias("n_items"),
        F.count_distinct("route_code").alias("n_routes"),
        F.sum("net_qty").alias("net_qty"),
        pooled_stale_rate().alias("stale_rate"),
    )
    ranked = with_rank(
        customers, "net_rank", F.round("net_qty", 6), key="customer_code"
    )
    share = F.try_divide("net_qty", ranked.agg(F.sum("net_qty")).scalar())
    return ranked.select(*customers.columns, share.alias("net_share"), "net_rank")


def compute_route_stale_rates(lines: DataFrame) -> DataFrame:
    """Rank routes by stale rate and include the overall rate for comparison.

    Lines without a route count towards the overall rate only.
    """
    routes = lines.groupBy("route_code").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("customer_code").alias("n_customers"),
        *delivery_sums(),
        pooled_stale_rate().alias("stale_rate"),
    )
    has_route = F.col("route_code").isNotNull()
    score = F.when(has_route, F.round("stale_rate", 9))
    ranked = with_rank(routes, "stale_rank", score, key="route_code")
    overall_rate = ranked.agg(pooled_stale_rate()).scalar().alias("overall_rate")
    return ranked.filter(has_route).select(*routes.columns, overall_rate, "stale_rank")


def compute_route_weekday_stales(lines: DataFrame) -> DataFrame:
    """Compare each route's stale rate by `weekday` (1 = Monday) with its rate across all days.

    `excess_stales_qty` is the quantity returned above what the route's overall rate predicts. The
    weekday with the largest excess is the delivery window to investigate first.
    """
    weekday = (F.weekday("sale_date") + 1).alias("weekday")
    by_route_weekday = lines.dropna(subset="route_code").groupBy("route_code", weekday)
    route_window = Window.partitionBy("route_code")
    route_rate = stale_rate(
        F.sum("sales_qty").over(route_window), F.sum("stales_qty").over(route_window)
    )
    weekday_rate = pooled_stale_rate().alias("stale_rate")
    return (
        by_route_weekday.agg(
            F.count("*").alias("n_lines"), *delivery_sums(), weekday_rate
        )
        .withColumn("route_rate", route_rate)
        .withColumn("excess_stales_qty", F.expr("stales_qty - route_rate * sales_qty"))
    )
