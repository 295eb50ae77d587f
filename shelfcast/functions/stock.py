"""Waste and safety-stock ratios. All are fractions, not percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.metrics import GOOD_R2

# Safety-stock policy: the minimum assumed forecast error, the fraction of that error held as
# stock, and the maximum uplift applied to a forecast.
MIN_ERROR_FACTOR = 0.1
ERROR_WEIGHT = 0.5
MAX_SAFETY_FACTOR = 0.25


def stale_rate(sales: Column, stales: Column) -> Column:
    """Compute returned units per delivered unit, with the denominator floored at 1."""
    return stales / F.greatest(sales, F.lit(1.0))


def pooled_stale_rate() -> Column:
    """Aggregate total `sales_qty` and `stales_qty` into a stale rate (0 for empty input)."""
    return F.coalesce(stale_rate(F.sum("sales_qty"), F.sum("stales_qty")), F.lit(0.0))


def error_factor(r2: Column) -> Column:
    """Return the unexplained variance, floored at `MIN_ERROR_FACTOR` (also used for null `r2`)."""
    return F.greatest(F.lit(MIN_ERROR_FACTOR), 1 - r2)


def safety_factor(rate: Column, r2: Column) -> Column:
    """Return the safety stock as a fraction of the forecast, covering waste and forecast error."""
    return F.least(F.lit(MAX_SAFETY_FACTOR), rate + ERROR_WEIGHT * error_factor(r2))


def dispatch_reduction(rate: Column, r2: Column) -> Column:
    """Return the fraction of a low-accuracy forecast to hold at the depot, always below 0.25.

    This is the series' exposure (minimum assumed error plus stale rate, capped) times an accuracy
    penalty: 0 at an R-squared of 0.5, 1/3 at 0, 1/2 at -0.5, and approaching 1 below that.
    """
    shortfall = GOOD_R2 - r2
    exposure = F.least(
        F.lit(MAX_SAFETY_FACTOR), MIN_ERROR_FACTOR + F.greatest(rate, F.lit(0.0))
    )
    return exposure * shortfall / (1 + shortfall)
