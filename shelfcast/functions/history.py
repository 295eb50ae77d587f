"""Lag and rolling mean features from an array of a series' monthly demand, ordered newest first.

Training, forecasting and the streaming state share these definitions to keep their features
consistent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, ROLLING_SIZES

NEXT_MONTH = -1


def history_features(
    demand_col: str, target_index: str | int = NEXT_MONTH, *, leak_free: bool = True
) -> dict[str, Column]:
    """Build the seven history features for a month; each is null if the array is too short for it.

    Args:
        demand_col: the name of the array column.
        target_index: the target month's index in the array, or the name of a column containing it.
        leak_free: exclude the target month, ending the rolling windows at the previous month.
    """

    def lag_sql(k: int) -> str:
        return f"get({demand_col}, {target_index} + {k})"

    def rolling_mean_sql(n: int) -> str:
        first_lag = 1 if leak_free else 0
        return f"({' + '.join(map(lag_sql, range(first_lag, first_lag + n)))}) / {n}"

    lags = {f"lag_{k}": F.expr(lag_sql(k)) for k in LAGS}
    return lags | {f"rolling_{n}": F.expr(rolling_mean_sql(n)) for n in ROLLING_SIZES}


def next_month_history(demand: np.ndarray) -> list[np.ndarray]:
    """Compute next month's `history_features` from a matrix with one row per previous month."""
    return [
        *(demand[k - 1] for k in LAGS),
        *(sum(demand[:n]) / n for n in ROLLING_SIZES),
    ]
