"""Plain-Python reference implementations that process one value or series at a time."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from statistics import fmean
from typing import NamedTuple

import numpy as np

Series = tuple[str, str]
PanelRow = tuple[str, str, date, float]
Predictor = Callable[[Sequence[float]], float]


def read_date(text: str | None) -> date | None:
    """Parse a day-month-year string, returning None if it is invalid or out of range."""
    parts = (text or "").strip(" ").split("-")
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    day, month, year = parts
    if (
        len(day) > 2
        or len(month) > 2
        or len(year) != 4
        or not 1678 <= int(year) <= 2261
    ):
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def read_quantity(text: str | None) -> float | None:
    """Parse a decimal string, returning None if it is invalid or not finite."""
    text = (text or "").strip(" ")
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def split_csv(text: str) -> tuple[list[list[str]], bool]:
    """Return the complete CSV records and whether the text ends in an unterminated quoted field."""
    text = text.removeprefix("\N{BYTE ORDER MARK}") + "\n"
    records, fields, pos = [], [], 0
    while pos < len(text):
        start, quoted = pos, ""
        if text[pos] == '"':
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text[pos + 1] == '"'):
                quoted += text[pos]
                pos += 2 if text[pos] == '"' else 1
            if pos >= len(text):
                return records, True
            pos += 1
        end = min(i for i in (text.find(",", pos), text.find("\n", pos)) if i >= 0)
        ends_record = text[end] == "\n"
        fields.append(
            quoted
            + (text[pos:end].removesuffix("\r") if ends_record else text[pos:end])
        )
        if ends_record:
            if len(fields) > 1 or text[start:end] not in ("", "\r"):
                records.append(fields)
            fields = []
        pos = end + 1
    return records, False


def add_months(month: date, n: int) -> date:
    """Return the first day of the month `n` months after `month`."""
    year, index = divmod(month.year * 12 + month.month - 1 + n, 12)
    return date(year, index + 1, 1)


class FeatureRow(NamedTuple):
    """One row of the training table."""

    series: Series
    month: date
    y: float
    inputs: list[float]


def _group_by_series(panel: Iterable[PanelRow]) -> dict[Series, dict[date, float]]:
    histories = defaultdict(dict)
    for customer, item, month, y in sorted(panel):
        histories[customer, item][month] = y
    return histories


def _compute_shares(
    histories: dict[Series, dict[date, float]],
) -> dict[Series, list[float]]:
    rows = [series for series, months in histories.items() for _ in list(months)[12:]]
    customer_counts = Counter(c for c, _ in rows)
    item_counts = Counter(i for _, i in rows)
    total = max(len(rows), 1)
    return {
        (c, i): [customer_counts[c] / total, item_counts[i] / total]
        for c, i in histories
    }


def _compute_history_features(
    lag_values: list[float], rolling_values: list[float]
) -> list[float]:
    return [
        *(lag_values[-k] for k in (1, 2, 3, 6, 12)),
        fmean(rolling_values[-3:]),
        fmean(rolling_values[-6:]),
    ]


def _compute_calendar_features(month: date) -> list[int]:
    return [month.year, month.month, (month.month + 2) // 3]


def build_feature_rows(
    panel: Iterable[PanelRow], *, leak_free: bool
) -> list[FeatureRow]:
    """Build the training table from a panel."""
    histories = _group_by_series(panel)
    shares, rows = _compute_shares(histories), []
    for series, months in histories.items():
        values = list(months.values())
        for n, month in list(enumerate(months))[12:]:
            history = _compute_history_features(
                values[:n], values[: n if leak_free else n + 1]
            )
            features = history + _compute_calendar_features(month) + shares[series]
            rows.append(FeatureRow(series, month, values[n], features))
    return rows


def fit_ridge(rows: Sequence[FeatureRow]) -> tuple[np.ndarray, float]:
    """Fit ridge regression by augmented least squares and return the weights and intercept."""
    features = np.array([row.inputs for row in rows])
    y = np.array([row.y for row in rows])
    augmented = np.vstack([features - features.mean(axis=0), np.eye(12)])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(12)), rcond=None
    )[0]
    return weights, float(y.mean() - features.mean(axis=0) @ weights)


def make_linear_predictor(weights: Sequence[float], intercept: float) -> Predictor:
    """Return a linear predictor with the given weights and intercept."""
    return lambda features: float(np.dot(weights, features) + intercept)


def r2(actual: Sequence[float], predicted: Sequence[float]) -> float | None:
    """Return the coefficient of determination, or None for fewer than two observations."""
    if len(actual) < 2:
        return None
    if len(set(actual)) == 1:
        return float(list(actual) == list(predicted))
    errors = np.subtract(actual, predicted)
    return float(1 - np.mean(errors**2) / np.var(actual))


def mae(actual: Sequence[float], predicted: Sequence[float]) -> float:
    """Return the mean absolute error."""
    return float(np.abs(np.subtract(actual, predicted)).mean())


def evaluate_ridge(
    train: Sequence[FeatureRow], valid: Sequence[FeatureRow]
) -> tuple[float, float | None]:
    """Fit ridge regression on `train` and return its `mae` and `r2` on `valid`."""
    predict = make_linear_predictor(*fit_ridge(train))
    pairs = [row.y for row in valid], [predict(row.inputs) for row in valid]
    return mae(*pairs), r2(*pairs)


def forecast(
    panel: Sequence[PanelRow],
    predict: Predictor,
    horizon: int = 12,
    skip_months: int = 12,
) -> list[tuple]:
    """Forecast recursively, returning `(customer, item, step, month, is_fallback, yhat)` rows."""
    histories = _group_by_series(panel)
    shares = _compute_shares(histories)
    item_sales = defaultdict(lambda: defaultdict(list))
    rows = []
    for _, item, month, y in panel:
        item_sales[item][month.month].append(y)
    for series, months in histories.items():
        monthly_means = {
            month: fmean(values) for month, values in item_sales[series[1]].items()
        }
        demand = list(months.values())[skip_months:]
        for step in range(1, horizon + 1):
            month, is_fallback = add_months(max(months), step), len(demand) < 12
            fallback_value = monthly_means.get(
                month.month, fmean(monthly_means.values())
            )
            history = (
                [fallback_value] * 7
                if is_fallback
                else _compute_history_features(demand, demand)
            )
            demand.append(
                predict(history + _compute_calendar_features(month) + shares[series])
            )
            rows.append((*series, step, month, is_fallback, demand[-1]))
    return rows


def ridge_forecast(panel: Sequence[PanelRow]) -> list[tuple]:
    """Run `forecast` with a ridge regression fitted on all leak-free feature rows."""
    return forecast(
        panel,
        make_linear_predictor(*fit_ridge(build_feature_rows(panel, leak_free=True))),
    )


def backtest(panel: Sequence[PanelRow]) -> list[tuple]:
    """Evaluate `ridge_forecast` on a 12-month holdout, grouped by step and fallback flag."""
    origin = add_months(max(row[2] for row in panel), -12)
    observed = {row[:3]: row[3] for row in panel}
    groups = defaultdict(list)
    rows = []
    train = [row for row in panel if row[2] <= origin]
    for *series, step, month, is_fallback, yhat in ridge_forecast(train):
        groups[step, is_fallback].append((observed.get((*series, month)), yhat))
    for key, pairs in groups.items():
        actual = [y for y, _ in pairs if y is not None]
        predicted = [yhat for y, yhat in pairs if y is not None]
        metrics = (
            (sum(actual), sum(predicted), mae(actual, predicted))
            if actual
            else [None] * 3
        )
        rows.append((*key, len(pairs), len(actual), *metrics))
    return rows


def rolling_validation(panel: Sequence[PanelRow]) -> list[tuple]:
    """Evaluate ridge regression on every three-month window that has earlier rows to train on."""
    rows = build_feature_rows(panel, leak_free=True)
    results = []
    for end in {row.month for row in rows}:
        start = add_months(end, -2)
        if train := [row for row in rows if row.month < start]:
            valid = [row for row in rows if start <= row.month <= end]
            results.append((end, len(train), len(valid), *evaluate_ridge(train, valid)))
    return results
