"""Tests for rollups, safety stock and planning against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.stock import safety_factor, stale_rate
from shelfcast.operators import planning, rollups
from shelfcast.operators.cleaning import clean_lines
from shelfcast.sources.scratch import create_literal_table
from tests.support.compare import assert_same_rows
from tests.support.panels import create_panel_df
from tests.support.warehouses import create_table_df


def create_forecast_df(spark, **values_by_customer):
    rows = [
        (customer, "I", date(2025, month, 1), float(value))
        for customer, values in values_by_customer.items()
        for month, value in enumerate(values, start=1)
    ]
    return create_panel_df(spark, rows).withColumnRenamed("y", "yhat_monthly")


def create_clean_lines_df(spark, *lines):
    return clean_lines(
        create_table_df(spark, "route_sales", [line.split(",") for line in lines])
    )


@pytest.mark.parametrize(
    ("sales", "stales", "r2", "expected"),
    [
        (1000, 50, 0.992, 0.10),
        (1000, 50, 0.7, 0.20),
        (1000, 50, 0.2, 0.25),
        (0, 0, None, 0.05),
    ],
)
def test_safety_factor_applies_error_floor_and_cap(spark, sales, stales, r2, expected):
    factor = safety_factor(
        stale_rate(F.lit(sales), F.lit(stales)), F.lit(r2).cast("double")
    )
    assert spark.range(1).select(factor).first()[0] == pytest.approx(expected)


def test_partial_quarter_is_not_extrapolated(spark):
    quarterly_df = rollups.roll_up_quarterly(
        create_forecast_df(spark, A=[10, 20, -5, 7])
    )
    assert_same_rows(
        quarterly_df, [("A", "I", "2025Q1", 25.0, 3), ("A", "I", "2025Q2", 7.0, 1)]
    )


def test_top_series_breaks_floating_point_ties_by_code(spark):
    totals_df = rollups.compute_series_totals(
        create_forecast_df(spark, b=[0.1, 0.2], a=[0.3], B=[0.3], z=[1])
    )
    top_df = rollups.get_top_series(totals_df, n=3).select("position", "customer_code")
    assert_same_rows(top_df, [(1, "z"), (2, "B"), (3, "a")])


def test_route_allocation_preserves_forecast_total(spark):
    lines_df = create_clean_lines_df(
        spark,
        "01-12-2024,I,R1,A,30,0",
        "02-12-2024,I,R2,A,10,0",
        "03-12-2024,I,,A,500,0",
        "03-12-2024,I,R3,B,5,5",
    )
    capacity_df = planning.compute_route_capacity(
        create_forecast_df(spark, A=[60, 40], B=[7], C=[2]), lines_df
    )
    expected = [
        ("R1", "2025Q1", 1, 75.0),
        ("R2", "2025Q1", 1, 25.0),
        ("", "2025Q1", 2, 9.0),
    ]
    assert_same_rows(capacity_df, expected)


def test_load_quantity_is_forecast_divided_by_average_delivery_days(spark):
    lines_df = create_clean_lines_df(
        spark,
        *(f"{day}-10-2024,I,R1,A,4,0" for day in (1, 1, 15, 31)),
        "05-11-2024,I,R1,A,0,3",
        "05-12-2024,I,R1,A,4,0",
        "05-12-2024,I,R1,B,0,1",
    )
    forecast_df = create_forecast_df(spark, A=[10, -4], B=[6])

    loads_df = planning.compute_dispatch_sizes(
        forecast_df, planning.aggregate_monthly_deliveries(lines_df)
    )

    expected = [(10.0, 2.0, 5.0), (-4.0, 2.0, 0.0), (6.0, None, None)]
    assert_same_rows(
        loads_df.select("yhat_monthly", "days_per_month", "load_qty"), expected
    )


def test_low_r2_forecast_is_reduced_once_by_series_r2_and_stale_rate(spark):
    stales = {"A": 0, "B": 1, "C": 5, "D": 1, "E": 1}
    lines = (
        f"{day}-12-2024,I,R1,{c},10,{n}"
        for day in range(1, 11)
        for c, n in stales.items()
    )
    scores_df = create_literal_table(
        spark,
        [
            ("A", "I", 0.25),
            ("B", "I", -0.5),
            ("C", "I", -3.5),
            ("D", "I", 0.5),
            ("E", "I", None),
        ],
        "customer_code string, item_code string, r2 double",
    )
    forecast_df = create_forecast_df(spark, **dict.fromkeys(stales, [100]))
    deliveries_df = planning.aggregate_monthly_deliveries(
        create_clean_lines_df(spark, *lines)
    )

    def compute_adjustments(*spec_rows):
        specs_df = planning.get_latest_specs(
            create_table_df(spark, "item_specs", spec_rows)
        )
        adjustments_df = planning.compute_dispatch_adjustments(
            forecast_df, deliveries_df, scores_df, specs_df
        )
        return adjustments_df.select("customer_code", *adjustments_df.columns[-5:])

    # Each reduction is the waste exposure (0.1, 0.2, 0.25) times the uncertainty (0.2, 0.5, 0.8).
    reductions = {"A": 0.02, "B": 0.1, "C": 0.2}
    expected_even_split = [
        (
            c,
            reduction,
            10 * (1 - reduction) ** 0.5,
            10 * (1 - reduction) ** 0.5,
            order_qty,
            1 - reduction,
        )
        for (c, reduction), order_qty in zip(reductions.items(), [6, 6, 5])
    ]
    assert_same_rows(
        compute_adjustments((1, "I", 2, 4), (2, "I", 0, 6)), expected_even_split
    )
    # A two-day shelf life rules out fewer deliveries, so the full reduction applies to load size.
    expected_short_shelf_life = [
        (c, reduction, 10.0, 10 * (1 - reduction), order_qty, 1 - reduction)
        for (c, reduction), order_qty in zip(reductions.items(), [9, 9, 5])
    ]
    assert_same_rows(compute_adjustments((1, "I", 2, None)), expected_short_shelf_life)
