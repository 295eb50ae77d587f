"""Queries for safety stock and for plans based on the latest archived forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import archive, planning, review, safety_stock
from shelfcast.queries.inputs import Inputs
from shelfcast.sources.scratch import materialize


def _materialize_holdout_deliveries(
    inputs: Inputs, predictions: DataFrame
) -> DataFrame:
    return materialize(
        safety_stock.aggregate_holdout_deliveries(inputs.lines(), predictions),
        "deliveries",
    )


def _compute_latest_scores(inputs: Inputs, panel: DataFrame) -> DataFrame:
    return archive.compute_series_scores(
        archive.join_predictions_to_actuals(inputs.latest_predictions(), panel)
    )


def _compute_run_factors(inputs: Inputs, predictions: DataFrame) -> DataFrame:
    deliveries = _materialize_holdout_deliveries(inputs, predictions)
    scores = archive.compute_run_scores(
        inputs.runs(), archive.join_predictions_to_actuals(predictions, deliveries)
    )
    return safety_stock.compute_run_safety_factors(scores, deliveries)


def safety_factor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the overall stale rate and a safety stock factor based on each run's accuracy."""
    inputs = Inputs(spark, warehouse)
    return _compute_run_factors(inputs, inputs.predictions())


def series_safety_stock(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each series' safety stock factor and quantity from its stale rate and accuracy."""
    inputs = Inputs(spark, warehouse)
    deliveries = _materialize_holdout_deliveries(inputs, inputs.latest_predictions())
    scores = _compute_latest_scores(inputs, deliveries)
    return safety_stock.compute_series_safety_stock(
        inputs.latest_forecasts(), deliveries, scores
    )


def safety_stock_backtest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest each run's safety stock to measure the shortages prevented and surplus added."""
    inputs = Inputs(spark, warehouse)
    deliveries = materialize(
        planning.aggregate_monthly_deliveries(inputs.lines()), "deliveries"
    )
    predictions_with_actuals = inputs.scored(deliveries)
    return safety_stock.backtest_safety_stock(
        review.get_due_forecasts(
            inputs.table("forecast_archive"), inputs.runs(), deliveries
        ),
        deliveries,
        archive.compute_run_scores(inputs.runs(), predictions_with_actuals),
        archive.compute_series_scores(predictions_with_actuals),
    )


def weak_series(spark: SparkSession, warehouse: str) -> DataFrame:
    """List series with low validation scores, with their forecast volume and weak-run count."""
    inputs = Inputs(spark, warehouse)
    scores = archive.compute_series_scores(inputs.scored(inputs.panel()))
    return safety_stock.find_weak_series(
        scores, inputs.runs(), inputs.latest_forecasts()
    )


def stale_rate_reestimate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Re-estimate each series' stale rate after every four weeks of uploads."""
    inputs = Inputs(spark, warehouse)
    return safety_stock.reestimate_stale_rates(
        inputs.lines(), inputs.table("sales_feed")
    )


def production_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Plan monthly production and quarterly procurement per item, including safety stock."""
    inputs = Inputs(spark, warehouse)
    run_factors = _compute_run_factors(inputs, inputs.latest_predictions())
    latest_factor = (
        run_factors.filter(archive.is_latest_run(inputs.runs()))
        .select("safety_factor")
        .scalar()
    )
    return planning.build_production_plan(inputs.upcoming_forecasts(), latest_factor)


def dispatch_sizing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the load quantity per delivery for each series and upcoming month."""
    inputs = Inputs(spark, warehouse)
    deliveries = planning.aggregate_monthly_deliveries(inputs.lines())
    return planning.compute_dispatch_sizes(inputs.upcoming_forecasts(), deliveries)


def dispatch_adjustment_advice(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend fewer deliveries, smaller initial loads and new minimum orders for weak series."""
    inputs = Inputs(spark, warehouse)
    deliveries = materialize(
        planning.aggregate_monthly_deliveries(inputs.lines()), "deliveries"
    )
    scores = _compute_latest_scores(inputs, deliveries)
    specs = planning.get_latest_specs(inputs.table("item_specs"))
    return planning.compute_dispatch_adjustments(
        inputs.upcoming_forecasts(), deliveries, scores, specs
    )


def route_capacity_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the required capacity per route and upcoming quarter."""
    inputs = Inputs(spark, warehouse)
    return planning.compute_route_capacity(inputs.upcoming_forecasts(), inputs.lines())


def customer_budget_shares(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each customer's share of the yearly forecast, with rank and cumulative share."""
    return planning.compute_budget_shares(Inputs(spark, warehouse).upcoming_forecasts())
