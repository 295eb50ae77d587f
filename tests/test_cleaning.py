"""Tests for sales cleaning, profiling and demand aggregation. All invalid lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import daily_demand, aggregate_monthly_demand
from shelfcast.operators.profile import (
    as_subtotals,
    monthly_subtotals,
    build_sales_profile,
)
from tests.support.compare import assert_same_rows
from tests.support.warehouses import create_table_df

VALID_LINES = [
    ("13-01-2022", "I1", "R1", "C1", "10", "2"),
    ("13-01-2022", "I1", "R2", "C1", "5", ""),
    ("03-02-2022", "I1", "R1", "C1", "4", "9"),
    ("04-02-2022", "I1", "NA", "C1", "7", "x"),
    ("04-02-2022", "I2", "R1", "C2", "-3", "0"),
]
INVALID_LINES = {
    ("31-02-2022", None, "R3", "C1", "8", "0"): "sale_date",
    ("05-02-2022", "", "R3", "C1", "8", "0"): "item_code",
    ("05-02-2022", "I1", "R3", "null", "?", "0"): "customer_code",
    ("05-02-2022", "I1", "R3", "C1", "abc", "0"): "sales_quantity",
    ("05-02-2022", "I1", "R3", "C1", "NaN", "0"): "sales_quantity",
}


@pytest.fixture
def raw(spark):
    return create_table_df(spark, "route_sales", [*VALID_LINES, *INVALID_LINES])


def test_net_quantity_is_clipped_at_zero_per_line(raw):
    expected = [
        (date(2022, 1, 13), "I1", "R1", "C1", 10.0, 2.0, 8.0),
        (date(2022, 1, 13), "I1", "R2", "C1", 5.0, 0.0, 5.0),
        (date(2022, 2, 3), "I1", "R1", "C1", 4.0, 9.0, 0.0),
        (date(2022, 2, 4), "I1", None, "C1", 7.0, 0.0, 7.0),
        (date(2022, 2, 4), "I2", "R1", "C2", -3.0, 0.0, 0.0),
    ]
    assert_same_rows(clean_lines(raw), expected)


@pytest.mark.parametrize("subtotals_of", [as_subtotals, monthly_subtotals])
def test_sales_profile_counts_only_valid_lines(raw, subtotals_of):
    expected = (date(2022, 1, 13), date(2022, 2, 4), 5, 2, 2, 2, 23.0, 11.0, 20.0)
    assert_same_rows(build_sales_profile(subtotals_of(clean_lines(raw))), [expected])


def test_monthly_demand_keeps_months_with_zero_net_quantity(raw):
    expected = [
        ("C1", "I1", date(2022, 1, 1), 13.0),
        ("C1", "I1", date(2022, 2, 1), 7.0),
        ("C2", "I2", date(2022, 2, 1), 0.0),
    ]
    assert_same_rows(aggregate_monthly_demand(clean_lines(raw)), expected)


_DAYS = st.dates(date(2023, 11, 1), date(2024, 3, 1)).map("{:%d-%m-%Y}".format)
_CODES = st.sampled_from(["a", "A", "a ", None])
_QUANTITIES = st.integers(-20, 99).map(str) | st.none()
_LINES = st.tuples(_DAYS, _CODES, _CODES, _CODES, _QUANTITIES, _QUANTITIES)


@given(st.lists(_LINES, min_size=60))
def test_daily_and_monthly_demand_preserve_total_net_quantity(spark, rows):
    expected = sum(
        max(int(sales) - int(stales or 0), 0)
        for _, item, _, customer, sales, stales in rows
        if item and customer and sales
    )
    lines_df = clean_lines(create_table_df(spark, "route_sales", rows))

    assert (daily_demand(lines_df).agg(F.sum("net_qty")).first()[0] or 0) == expected
    assert (
        aggregate_monthly_demand(lines_df).agg(F.sum("y")).first()[0] or 0
    ) == expected
