"""Calendar arithmetic on months and quarters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_apart(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_index(end_date) - month_index(start_date)


def trailing_window_start(last_month: Column | str, n_months: int) -> Column:
    """Return the first month of a window of `n_months` months ending at `last_month`, inclusive."""
    return F.add_months(last_month, 1 - n_months)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract the calendar features: year, month (1-12) and quarter (1-4)."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
    }


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, such as `2026Q1`."""
    return F.concat(
        F.year(date_col).cast("string"), F.lit("Q"), F.quarter(date_col).cast("string")
    )
