"""Queries that clean, aggregate and profile the sales history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.cells import DATE_FORMATS
from shelfcast.operators import demand, profile, sketches, spellings
from shelfcast.plans.ingest import audit_cleaning, load_with_date_formats
from shelfcast.queries.inputs import Inputs
from shelfcast.sources.scratch import create_scratch_folder


def clean_sales_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the valid historical sales lines with typed columns and net quantity."""
    return Inputs(spark, warehouse).lines()


def dropped_line_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count dropped and defaulted values per column, and quarantine the dropped rows for repair."""
    raw_sales = Inputs(spark, warehouse).table("route_sales")
    return audit_cleaning(
        raw_sales, f"{create_scratch_folder(spark, 'audit')}/dropped_lines"
    )


def load_mixed_date_sales(
    spark: SparkSession, warehouse: str, formats: Sequence[str] = tuple(DATE_FORMATS)
) -> DataFrame:
    """Aggregate line counts and demand by date format and day.

    Also report the lines and demand that parsing only the hyphenated format would drop.
    """
    raw_sales = Inputs(spark, warehouse).table("route_sales")
    return load_with_date_formats(
        raw_sales, formats, f"{create_scratch_folder(spark, 'dates')}/clean_lines"
    )


def code_spelling_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find customer, item and route codes that differ only in case, padding or leading zeros."""
    return spellings.group_spelling_variants(Inputs(spark, warehouse).lines())


def quantity_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile monthly net demand against sales minus stales, and count duplicate lines."""
    inputs = Inputs(spark, warehouse)
    return profile.reconcile_quantities(
        inputs.lines(), inputs.table("route_sales").count()
    )


def eda_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize the clean lines in one row: date range, distinct counts and total quantities."""
    return profile.build_sales_profile(
        profile.as_subtotals(Inputs(spark, warehouse).lines())
    )


def daily_demand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate net demand by customer, item and day."""
    return demand.daily_demand(Inputs(spark, warehouse).lines())


def monthly_demand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return net demand by customer, item and month, the input to all features and forecasts."""
    return Inputs(spark, warehouse).panel()


def total_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate total net demand by month."""
    return demand.aggregate_total_history_from_lines(Inputs(spark, warehouse).lines())


def seasonality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Average the monthly demand totals by calendar month."""
    return demand.seasonality(total_history(spark, warehouse))


def customer_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize each customer's activity, volume, stale rate and rank."""
    return profile.build_customer_profile(Inputs(spark, warehouse).lines())


def route_stale_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank routes by stale rate to prioritize cold-chain and delivery-window reviews."""
    return profile.compute_route_stale_rates(Inputs(spark, warehouse).lines())


def route_weekday_stales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute excess stales per route and weekday, relative to the route's overall stale rate."""
    return profile.compute_route_weekday_stales(Inputs(spark, warehouse).lines())


def item_demand_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each item's monthly demand, customer count and year-over-year demand ratio."""
    return demand.compute_item_trend(Inputs(spark, warehouse).panel())


def approx_active_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct customers, items, routes and series by month, quarter, year and overall."""
    return sketches.estimate_active_counts(Inputs(spark, warehouse).lines())


def approx_item_demand_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute approximate quantiles of monthly per-customer demand for each item."""
    return sketches.estimate_item_demand_quantiles(Inputs(spark, warehouse).panel())
