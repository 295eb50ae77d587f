"""End-to-end tests for the forecast job, from a sales CSV to its nine output tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast import run_forecast
from shelfcast.errors import (
    IncompleteRunError,
    MissingColumnsError,
    NoTrainingRowsError,
    NoValidRowsError,
)
from shelfcast.plans import forecast_job
from shelfcast.sources.run_folder import OUTPUT_TABLES, RunFolder
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.faults import InjectedFailure, cut_power
from tests.support.panels import (
    BOUNDARY_PANEL,
    make_linear_series,
    make_seasonal_panel,
    write_sales_csv,
)

PANEL = [
    *make_seasonal_panel(customers=2, items=2),
    *make_linear_series("short", "I0", date(2022, 1, 1), 15),
]
SETTINGS = {"learner": "ridge", "leak_free": True}


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    return write_sales_csv(PANEL, tmp_path_factory.mktemp("input") / "sales.csv")


@pytest.fixture(scope="module")
def finished(spark, sales, tmp_path_factory):
    return run_forecast(spark, sales, str(tmp_path_factory.mktemp("run")), **SETTINGS)


def test_written_forecast_uses_model_refit_on_all_rows(finished):
    expected = [
        (*series, month, yhat, f"{month.year}Q{(month.month + 2) // 3}", month.year)
        for *series, _, month, _, yhat in brute_force.ridge_forecast(PANEL)
    ]
    assert_same_rows(finished.read_table("forecast_monthly"), expected, tolerance=1e-7)


def test_forecast_totals_match_across_tables(finished):
    value_columns = {
        "forecast_monthly": "yhat_monthly",
        "forecast_quarterly": "yhat_quarterly",
        "forecast_yearly": "yhat_yearly",
        "viz_total_forecast": "total_forecast",
    }
    tables = finished.read()
    totals = [
        tables[name].agg(F.sum(column)).first()[0]
        for name, column in value_columns.items()
    ]
    assert totals == pytest.approx([totals[0]] * 4)


def test_run_failing_after_validation_resumes_without_rereading_sales(
    spark, sales, finished, tmp_path, monkeypatch
):
    stale_file = tmp_path / "forecast_monthly" / "part-of-an-older-run.csv"
    stale_file.parent.mkdir()
    stale_file.write_text("Customer Code,Item")

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(forecast_job, "refit_and_forecast", cut_power)
        run_forecast(spark, sales, str(tmp_path), **SETTINGS)
    with pytest.raises(IncompleteRunError):
        RunFolder(spark, str(tmp_path)).read()

    monkeypatch.setattr(forecast_job, "read_sales_csv", cut_power)
    resumed_tables = run_forecast(spark, sales, str(tmp_path), **SETTINGS).read()

    for name, expected_df in finished.read().items():
        assert_same_rows(resumed_tables[name], expected_df, tolerance=1e-7)


def test_validated_run_is_not_resumed_when_input_or_settings_change(
    spark, tmp_path, monkeypatch
):
    sales_path = write_sales_csv(BOUNDARY_PANEL, tmp_path / "sales.csv")
    output_dir = str(tmp_path / "run")
    run_forecast(spark, sales_path, output_dir, "ridge", validate_only=True)
    monkeypatch.setattr(forecast_job, "read_sales_csv", cut_power)

    with pytest.raises(InjectedFailure):
        run_forecast(spark, sales_path, output_dir, "ridge", holdout_months=3)
    write_sales_csv(PANEL, tmp_path / "sales.csv")
    with pytest.raises(InjectedFailure):
        run_forecast(spark, sales_path, output_dir, "ridge")


def test_invalid_input_preserves_previous_run(spark, finished, tmp_path):
    rows_before = to_sorted_rows(finished.read_table("forecast_yearly"))
    short_history_path = write_sales_csv(
        make_linear_series("C", "I", date(2024, 1, 1), 12), tmp_path / "short.csv"
    )
    (tmp_path / "other.csv").write_text("Date,Amount\n")

    with pytest.raises(NoTrainingRowsError):
        run_forecast(spark, short_history_path, finished.location)
    with pytest.raises(MissingColumnsError):
        run_forecast(spark, str(tmp_path / "other.csv"), finished.location)

    assert to_sorted_rows(finished.read()["forecast_yearly"]) == rows_before


def test_slash_dates_require_opt_in_and_runs_leave_no_temp_files(
    spark, sales, finished, tmp_path
):
    slash_dates_path = tmp_path / "slashed.csv"
    run_dir = tmp_path / "run"
    slash_dates_path.write_text(Path(sales).read_text().replace("-", "/"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    with pytest.raises(
        NoValidRowsError, match=f"Date is missing or unreadable in {len(PANEL)}"
    ):
        run_forecast(spark, str(slash_dates_path), str(run_dir), **SETTINGS)
    tables = run_forecast(
        spark, str(slash_dates_path), str(run_dir), date_formats=["slash"], **SETTINGS
    ).read()

    assert_same_rows(
        tables["forecast_monthly"], finished.read()["forecast_monthly"], 1e-7
    )
    assert {entry.name for entry in run_dir.glob("[!.]*")} == {
        *OUTPUT_TABLES,
        "_STATUS.json",
    }
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
