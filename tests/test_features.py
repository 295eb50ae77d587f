"""Tests for the feature table and its train/validation splits."""

from __future__ import annotations

from datetime import date

import pytest

from shelfcast.columns import HISTORY_FEATURES, SERIES_MONTH_KEY
from shelfcast.operators import lags, splits
from shelfcast.operators.features import build_frequency_lookup, build_feature_table
from shelfcast.operators.series import as_panel
from shelfcast.plans.forecasting import prepare_series
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.panels import BOUNDARY_PANEL, make_linear_series, create_panel_df


@pytest.fixture(scope="module")
def encoded(spark):
    return prepare_series(create_panel_df(spark, BOUNDARY_PANEL))


def test_series_table_round_trips_to_panel(encoded):
    assert_same_rows(as_panel(encoded), BOUNDARY_PANEL)


@pytest.mark.parametrize("leak_free", [False, True])
def test_feature_table_matches_brute_force(encoded, leak_free):
    rows = brute_force.build_feature_rows(BOUNDARY_PANEL, leak_free=leak_free)
    expected = [(*row.series, row.month, row.y, *row.inputs) for row in rows]

    assert len(expected) == 62
    assert_same_rows(build_feature_table(encoded, leak_free=leak_free), expected)


@pytest.mark.parametrize(
    ("leak_free", "means"), [(False, (12.0, 10.5)), (True, (11.0, 9.5))]
)
def test_rolling_means_include_label_unless_leak_free(encoded, leak_free, means):
    features_df = build_feature_table(encoded, leak_free=leak_free)
    month_13_df = features_df.filter(
        "customer_code = 'C1' AND item_code = 'I1' AND y = 13"
    )
    assert month_13_df.select(*HISTORY_FEATURES).first() == (12, 11, 10, 7, 1, *means)


@pytest.mark.parametrize("leak_free", [False, True])
def test_window_features_match_feature_table(spark, encoded, leak_free):
    windowed_df = lags.add_lags(create_panel_df(spark, BOUNDARY_PANEL))
    windowed_df = lags.add_rolling_means(windowed_df, leak_free=leak_free).dropna()
    features_df = build_feature_table(encoded, leak_free=leak_free)
    assert_same_rows(
        windowed_df, features_df.select(*SERIES_MONTH_KEY, "y", *HISTORY_FEATURES)
    )


def test_lags_count_calendar_months_after_gap_filling(spark):
    panel_df = create_panel_df(
        spark, make_linear_series("C", "I", date(2023, 11, 1), 2, every=3)
    )
    lagged_df = lags.add_lags(lags.fill_gaps(panel_df), [3]).select(
        "month_start", "is_gap", "y", "lag_3"
    )
    expected = [
        (date(2023, 11, 1), False, 1.0, None),
        (date(2023, 12, 1), True, 0.0, None),
        (date(2024, 1, 1), True, 0.0, None),
        (date(2024, 2, 1), False, 2.0, 1.0),
    ]
    assert_same_rows(lagged_df, expected)


def test_codes_without_feature_rows_have_zero_frequency(encoded):
    frequencies = dict(build_frequency_lookup(encoded).select("code", "freq").collect())
    row_counts = {
        "C1": 25,
        "C2": 26,
        "C3": 11,
        "C4": 0,
        "C5": 0,
        "I1": 47,
        "I2": 15,
        "I3": 0,
        "I4": 0,
    }
    assert frequencies == {code: n / 62 for code, n in row_counts.items()}


@pytest.mark.parametrize(
    ("months", "cutoff", "n_valid"),
    [(5, date(2024, 8, 1), 16), (3, date(2024, 10, 1), 10)],
)
def test_holdout_ends_at_latest_feature_month(encoded, months, cutoff, n_valid):
    split_counts_df = (
        splits.split_by_time(encoded, months).groupBy("cutoff", "is_valid").count()
    )
    assert_same_rows(
        split_counts_df, [(cutoff, False, 62 - n_valid), (cutoff, True, n_valid)]
    )


def test_series_ending_before_cutoff_is_scored_on_training_rows(encoded):
    expected = [
        ("C1", "I1", date(2024, 8, 1), 19, 5, 0),
        ("C2", "I1", date(2024, 8, 1), 7, 5, 0),
        ("C3", "I1", date(2024, 8, 1), 6, 5, 0),
        ("C2", "I2", date(2023, 11, 1), 11, 3, 3),
    ]
    assert_same_rows(splits.compute_series_holdout_sizes(encoded), expected)
