"""Small monthly demand panels whose features and forecasts can be computed by hand."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import create_literal_table
from tests.support.brute_force import PanelRow, add_months
from tests.support.warehouses import HEADER


def make_linear_series(
    customer: str, item: str, start_month: date, n: int, every: int = 1
) -> list[PanelRow]:
    """Build a series with demand 1, 2, ..., `n`, with observations `every` months apart."""
    return [
        (customer, item, add_months(start_month, k * every), k + 1.0) for k in range(n)
    ]


# Series on either side of each history-length threshold (12, 13, 23 and 24 months), one that has
# gaps and ends early, and one whose item has sales in only two calendar months.
BOUNDARY_PANEL = [
    *make_linear_series("C1", "I1", date(2022, 1, 1), 36),
    *make_linear_series("C2", "I1", date(2023, 1, 1), 24),
    *make_linear_series("C3", "I1", date(2023, 2, 1), 23),
    *make_linear_series("C1", "I2", date(2023, 12, 1), 13),
    *make_linear_series("C2", "I2", date(2020, 1, 1), 26, every=2),
    ("C4", "I3", date(2023, 1, 1), 1.0),
    ("C4", "I3", date(2024, 1, 1), 2.0),
    ("C4", "I3", date(2024, 2, 1), 3.0),
    *make_linear_series("C5", "I4", date(2025, 1, 1), 12),
]


def make_seasonal_panel(
    customers: int = 8, items: int = 4, months: int = 40
) -> list[PanelRow]:
    """Build a panel with per-series levels, shared yearly seasonality and small Gaussian noise."""
    rng, rows = random.Random(7), []
    for customer in range(customers):
        for item in range(items):
            for k in range(months):
                level = (50 + 10 * customer + 20 * item) * (
                    1 + 0.3 * math.sin(math.pi * k / 6)
                )
                y = float(round(level + rng.gauss(0, 3)))
                rows.append(
                    (f"C{customer}", f"I{item}", add_months(date(2021, 1, 1), k), y)
                )
    return rows


def create_panel_df(spark: SparkSession, rows: Sequence[PanelRow]) -> DataFrame:
    """Create a panel DataFrame from the given rows."""
    schema = "customer_code string, item_code string, month_start date, y double"
    return create_literal_table(spark, rows, schema)


def write_sales_csv(rows: Sequence[PanelRow], path: Path) -> str:
    """Write a sales CSV with one line for each row of a panel."""
    lines = [
        f"{day:%d-%m-%Y},{item},R1,{customer},{y + 2},2"
        for customer, item, day, y in rows
    ]
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)
