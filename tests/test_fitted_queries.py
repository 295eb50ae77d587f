"""Tests for queries that fit models or run end-to-end jobs, using the sample data."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from shelfcast.columns import FEATURES, SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.queries import features_sql, jobs, loading_sql, modelling, sales_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql

VALIDATIONS = [
    modelling.gbt_validation,
    modelling.gbt_deep_validation,
    modelling.forest_validation,
]
BRUTE_FORCE = {
    modelling.recursive_forecast_ridge: brute_force.ridge_forecast,
    modelling.recursive_backtest: brute_force.backtest,
    modelling.rolling_validation: brute_force.rolling_validation,
}
SLOWEST_FIRST = [
    jobs.forecast_run,
    jobs.forecast_run_restart,
    jobs.monthly_retrain,
    modelling.learner_comparison,
    modelling.validation_leak_gap,
    modelling.forecast_reproducibility,
    *VALIDATIONS,
    modelling.validate_with_blend,
    modelling.series_holdout_r2,
    modelling.refit_and_score,
    modelling.recursive_forecast_leak_free,
    *BRUTE_FORCE,
    modelling.ridge_fit,
]


@pytest.fixture(scope="module")
def result(spark, medium_warehouse):
    """Yield a query result getter. Queries run concurrently since small fits leave cores idle."""
    pool = ThreadPoolExecutor(max_workers=7)
    futures = {
        query: pool.submit(
            lambda query_fn: query_fn(spark, medium_warehouse).toArrow(), query
        )
        for query in SLOWEST_FIRST
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sql(medium_warehouse):
    return lambda query: run_sql(medium_warehouse, query)


@pytest.fixture(scope="module")
def panel(sql):
    return sorted(to_sorted_rows(sql(sales_sql.MONTHLY_DEMAND)))


def by_series(rows):
    values = defaultdict(list)
    for customer, item, *_, value in rows:
        values[customer, item].append(value)
    return values


def correlation_with_recent_demand(forecast, value_column, panel, n_months):
    """Correlate forecast totals with recent demand for series with enough history of their own."""
    forecasts = by_series(to_sorted_rows(forecast.select([*SERIES_KEY, value_column])))
    pairs = [
        (sum(forecasts[series]), sum(demand[-n_months:]))
        for series, demand in by_series(panel).items()
        if len(demand) >= 24
    ]
    return np.corrcoef(np.transpose(pairs))[0, 1]


def compute_r2(predictions):
    return brute_force.r2(predictions["y"].to_pylist(), predictions["yhat"].to_pylist())


@pytest.mark.parametrize("query", VALIDATIONS)
def test_tree_models_cover_holdout_and_exceed_r2_threshold(result, sql, query):
    columns = [*SERIES_MONTH_KEY, "y"]
    holdout = sql(f"SELECT * FROM ({features_sql.TIME_SPLIT}) WHERE is_valid")

    assert_same_rows(result(query).select(columns), holdout.select(columns))
    assert compute_r2(result(query)) > 0.7


def test_reported_r2_matches_holdout_predictions(result):
    expected = compute_r2(result(modelling.gbt_validation))
    assert result(modelling.validate_with_blend)["value"].to_pylist() == [
        pytest.approx(expected)
    ]
    assert result(jobs.forecast_run_restart)["r2_overall"].to_pylist() == [
        pytest.approx(expected)
    ]


def test_series_scores_use_model_before_refit(result, sql):
    split = sql(features_sql.SERIES_HOLDOUT_SPLIT)
    predictions = to_sorted_rows(result(modelling.gbt_validation))
    squared_errors = by_series(
        (*series, (y - yhat) ** 2) for *series, _, y, yhat in predictions
    )
    scores = result(modelling.series_holdout_r2)
    reported_sse = by_series(to_sorted_rows(scores.select([*SERIES_KEY, "sse"])))

    assert_same_rows(
        scores.select([*SERIES_KEY, "n_holdout"]),
        split.select([*SERIES_KEY, "n_holdout"]),
    )
    for customer, item, n_trained_on in to_sorted_rows(
        split.select([*SERIES_KEY, "n_trained_on"])
    ):
        if n_trained_on == 0:
            assert reported_sse[customer, item] == [
                pytest.approx(sum(squared_errors[customer, item]))
            ]


def test_all_learners_exceed_r2_threshold_without_leakage(result):
    scores = result(modelling.learner_comparison).to_pylist()
    assert sorted(row["model"] for row in scores) == [
        "gbt",
        "gbt_deep",
        "random_forest",
        "ridge",
    ]
    assert all(row["r2"] > 0.7 for row in scores)
    assert [row for row in scores if row["is_best"]] == [
        max(scores, key=lambda row: row["r2"])
    ]


def test_target_leakage_inflates_gbt_validation_r2(result):
    scores = result(modelling.validation_leak_gap).to_pylist()
    r2 = {(row["trained_on"], row["scored_on"]): row["r2"] for row in scores}
    assert r2["leaky", "leaky"] == pytest.approx(
        compute_r2(result(modelling.gbt_validation))
    )
    assert r2["leaky", "leak_free"] < r2["leaky", "leaky"]


def test_ridge_coefficients_match_least_squares(result, panel):
    rows = brute_force.build_feature_rows(panel, leak_free=False)
    cutoff = brute_force.add_months(max(row.month for row in rows), -4)
    train_rows = [row for row in rows if row.month < cutoff]
    weights, intercept = brute_force.fit_ridge(train_rows)

    terms = zip([*FEATURES, "intercept"], [*weights.tolist(), intercept], strict=True)
    expected = [(*term, len(train_rows)) for term in terms]
    assert_same_rows(result(modelling.ridge_fit), expected, tolerance=1e-6)


@pytest.mark.parametrize("query", BRUTE_FORCE)
def test_ridge_query_matches_brute_force(result, panel, query):
    assert_same_rows(result(query), BRUTE_FORCE[query](panel), tolerance=1e-7)


@pytest.mark.parametrize(
    "query", [jobs.forecast_run, modelling.recursive_forecast_leak_free]
)
def test_gbt_forecast_covers_all_series_and_correlates_with_demand(
    result, sql, panel, query
):
    expected_keys = sql(features_sql.FORECAST_HORIZON).select(SERIES_MONTH_KEY)

    assert_same_rows(result(query).select(SERIES_MONTH_KEY), expected_keys)
    assert np.isfinite(result(query)["yhat_monthly"].to_numpy()).all()
    assert (
        correlation_with_recent_demand(result(query), "yhat_monthly", panel, 12) > 0.8
    )


def test_forecast_is_independent_of_row_order_and_partition_count(result, sql):
    comparison = result(modelling.forecast_reproducibility)
    n_rows = sql(features_sql.TIME_SPLIT).num_rows

    distinct_outcomes = set(
        to_sorted_rows(comparison.select(["is_same", "n_trees", "fit_rows"]))
    )
    assert distinct_outcomes == {(True, 1200, n_rows)}
    forecast_from_csv = result(jobs.forecast_run).select(
        [*SERIES_MONTH_KEY, "yhat_monthly"]
    )
    assert_same_rows(
        comparison.select([*SERIES_MONTH_KEY, "yhat_second"]), forecast_from_csv
    )


def test_seeding_all_months_uses_fallback_only_below_twelve_months(result, panel):
    steps = result(modelling.recursive_forecast_leak_free).select(
        [*SERIES_KEY, "is_fallback"]
    )
    fallback_counts = {
        series: sum(flags) for series, flags in by_series(to_sorted_rows(steps)).items()
    }
    assert fallback_counts == {
        series: max(0, 12 - len(y)) for series, y in by_series(panel).items()
    }


def test_saved_model_predicts_next_month(result, sql, panel):
    predictions = result(modelling.refit_and_score)
    columns = [*SERIES_MONTH_KEY, "is_fallback"]

    assert_same_rows(
        predictions.select(columns),
        sql(features_sql.FIRST_STEP_FEATURES).select(columns),
    )
    assert set(predictions["fit_rows"].to_pylist()) == {
        sql(features_sql.TIME_SPLIT).num_rows
    }
    assert correlation_with_recent_demand(predictions, "yhat", panel, 3) > 0.8


def test_restarted_run_has_expected_row_counts(result, sql, panel):
    is_valid = sql(features_sql.TIME_SPLIT)["is_valid"].to_pylist()
    row_counts = is_valid.count(False), is_valid.count(True), len(is_valid)
    n_scored = sql(features_sql.SERIES_HOLDOUT_SPLIT).num_rows

    summary = result(jobs.forecast_run_restart).drop_columns("r2_overall")

    assert_same_rows(
        summary, [("gbt", *row_counts, n_scored, 12 * len(by_series(panel)))]
    )


def test_retraining_uses_history_merged_with_uploads(result, sql):
    upsert_sql = loading_sql.MONTHLY_DEMAND_UPSERT
    expected = sql(f"""
        SELECT customer_code, item_code, count(*), bool_and(status = 'inserted'),
            (max(month_start) + INTERVAL 1 MONTH)::DATE, 12
        FROM ({upsert_sql}) GROUP BY 1, 2""")
    panel = sorted(to_sorted_rows(sql(upsert_sql).select([*SERIES_MONTH_KEY, "y"])))

    retrained = result(jobs.monthly_retrain)

    assert_same_rows(retrained.drop_columns("forecast_total"), expected)
    assert correlation_with_recent_demand(retrained, "forecast_total", panel, 12) > 0.8
